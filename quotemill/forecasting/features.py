"""Build model features and training rows with time-series validation folds from clean bars."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.forecasting.inputs import (
    INPUTS,
    LAGS,
    RETURN_PERIODS,
    ROLLING_WINDOWS,
    WARM_UP_BARS,
)
from quotemill.functions.rules import first_matching_label
from quotemill.functions.windows import BY_DATE, date_ordered_window, symbol_window
from quotemill.operators import checks
from quotemill.operators.merge import get_latest_per_key
from quotemill.operators.rolling import with_rolling_stats
from quotemill.operators.selection import Symbols, filter_symbols
from quotemill.operators.smoothing import with_bar_number
from quotemill.schemas import BAR_KEY

# One bar matching any rule makes its whole series ineligible. The first matching rule is reported.
SERIES_QUALITY_RULES = (
    ("close_not_positive", "close <= 0"),
    ("adj_close_zero", "adj_close = 0"),
    ("value_missing", "date IS NULL OR close IS NULL OR volume IS NULL"),
    (
        "price_not_finite",
        "NOT (greatest(abs(close), abs(adj_close)) < double('infinity'))",
    ),
    ("volume_negative", "volume < 0"),
)


@dataclass(frozen=True)
class ValidationConfig:
    """Cross-validation settings: number of expanding-window folds and minimum training rows."""

    folds: int = 5
    min_train_rows: int = 250

    def __post_init__(self) -> None:
        if not 1 <= self.folds < self.min_train_rows:
            raise ValueError(
                "There must be at least one fold, and more training rows than folds"
            )

    @property
    def min_bars(self) -> int:
        """Minimum series length: warm-up bars, training rows and one bar for the final target."""
        return WARM_UP_BARS + self.min_train_rows + 1


def prepare_model_series(bars: DataFrame, symbols: Symbols = None) -> DataFrame:
    """Select the modelling columns and keep the latest ingested bar per symbol and date."""
    if "adj_close" not in bars.columns:
        bars = bars.withColumn("adj_close", F.col("close"))
    order_cols = [
        name for name in ("ingestion_ts", "ingestion_run_id") if name in bars.columns
    ]
    selected = filter_symbols(bars, symbols).select(
        *BAR_KEY, "close", "adj_close", "volume", *order_cols
    )
    return get_latest_per_key(
        selected.filter("symbol IS NOT NULL"), BAR_KEY, order_cols
    ).drop(*order_cols)


def fill_adjusted_close(series: DataFrame) -> DataFrame:
    """Fill null ``adj_close`` values with ``close``."""
    return series.withColumn("adj_close", F.coalesce("adj_close", "close"))


def check_series(
    series: DataFrame,
    validation: ValidationConfig = ValidationConfig(),
    enforce: bool = False,
) -> DataFrame:
    """Check each symbol's eligibility for modelling. With ``enforce``, raise on any failure."""
    price = F.coalesce("adj_close", "close")
    is_trainable = F.lead("close").over(date_ordered_window()).isNotNull() & (
        F.col("bar_number") > WARM_UP_BARS
    )
    for period in RETURN_PERIODS:
        is_trainable &= F.lag(price, period).over(date_ordered_window()) != 0
    counts = (
        with_bar_number(series)
        .withColumn("trainable", is_trainable)
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS bar_count"),
            F.expr("count_if(adj_close IS NULL) AS filled_adj_close"),
            F.expr("count_if(trainable) AS train_rows"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in SERIES_QUALITY_RULES
            ),
        )
    )
    failure_rules = [(name, f"{name} > 0") for name, _ in SERIES_QUALITY_RULES]
    failure_rules.append(("short_history", f"train_rows < {validation.min_train_rows}"))
    results = counts.withColumn(
        "failed_check", first_matching_label(failure_rules)
    ).selectExpr(
        "symbol",
        "bar_count",
        "filled_adj_close",
        "adj_close_zero AS zero_adj_close",
        "close_not_positive AS non_positive_close",
        "train_rows",
        "failed_check",
        "failed_check IS NULL AS passed",
    )
    return checks.enforce(results, "the model inputs") if enforce else results


def filter_eligible_series(
    series: DataFrame, min_bars: int = ValidationConfig().min_bars
) -> DataFrame:
    """Keep bars of symbols that pass ``check_series``, adding ``bar_number`` and ``bar_count``.

    The check uses the same window partitioning as the features, so it adds no shuffle.
    """
    is_invalid = F.expr(
        " OR ".join(f"({condition})" for _, condition in SERIES_QUALITY_RULES)
    )
    with_counts = with_bar_number(series).withColumns(
        {
            "bar_count": F.count("*").over(symbol_window()),
            "_faults": F.count_if(is_invalid).over(symbol_window()),
        }
    )
    eligible = with_counts.filter(f"_faults = 0 AND bar_count >= {min_bars}").drop(
        "_faults"
    )
    return fill_adjusted_close(eligible)


def with_model_inputs(series: DataFrame) -> DataFrame:
    """Add ``target`` (the next unadjusted close) and the model features.

    Price features use the adjusted close so that a stock split does not look like a crash. Unlike
    the reported moving averages, rolling statistics exclude the current bar and are null until
    their window is full.
    """
    rolling_df = with_rolling_stats(
        fill_adjusted_close(series), "adj_close", ROLLING_WINDOWS
    )
    lag_exprs = {
        k: f"lag(adj_close, {k}) OVER ({BY_DATE})" for k in (*LAGS, *RETURN_PERIODS)
    }
    feature_exprs = {
        **{f"lag_close_{k}": lag_exprs[k] for k in LAGS},
        **{
            f"ret_{k}": f"try_divide(adj_close, {lag_exprs[k]}) - 1"
            for k in RETURN_PERIODS
        },
        "dow": "weekday(date)",
        "month": "month(date)",
        "log_volume": "log1p(volume)",
    }
    return rolling_df.selectExpr(
        *(f"`{name}`" for name in series.columns if name not in ("target", *INPUTS)),
        f"lead(close) OVER ({BY_DATE}) AS target",
        *(f"{feature_exprs.get(name, name)} AS {name}" for name in INPUTS),
    )


def build_model_features(series: DataFrame) -> DataFrame:
    """Return the target and features for every bar."""
    return with_model_inputs(series).select(*BAR_KEY, "target", *INPUTS)


def build_training_rows(
    series: DataFrame, validation: ValidationConfig = ValidationConfig()
) -> DataFrame:
    """Return eligible symbols' bars that have all features and a target, with their ``fold``.

    For a symbol with n rows, the validation folds are the last blocks of ``n // (folds + 1)`` rows,
    numbered chronologically. Earlier rows have a null fold and are used only for training.
    """
    num_folds = validation.folds
    complete_rows = with_model_inputs(
        filter_eligible_series(series, validation.min_bars)
    ).filter(f"bar_number > {WARM_UP_BARS} AND bar_number < bar_count")
    train_rows_expr = f"(bar_count - {WARM_UP_BARS + 1})"
    blocks_from_end = (
        f"((bar_count - 1 - bar_number) div ({train_rows_expr} div {num_folds + 1}))"
    )
    return complete_rows.selectExpr(
        *BAR_KEY,
        "target",
        *INPUTS,
        f"{train_rows_expr} AS train_rows",
        f"if({blocks_from_end} < {num_folds}, int({num_folds - 1} - {blocks_from_end}), NULL) AS fold",
    )


def build_training_matrix(training_df: DataFrame) -> DataFrame:
    """Assemble the features into a single array column for use with other ML libraries."""
    return training_df.select(
        *BAR_KEY, F.array(*INPUTS).alias("features"), "target", "fold"
    )


def expand_folds(training_df: DataFrame, folds: range) -> DataFrame:
    """Replicate each row for every fold that uses it for training or validation (``held_out``)."""
    first_fold, last_fold = folds[0], folds[-1]
    return (
        training_df.withColumnRenamed("fold", "_own_fold")
        .filter(f"_own_fold IS NULL OR _own_fold <= {last_fold}")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(_own_fold, {first_fold}), {last_fold})) AS fold",
        )
        .selectExpr("* EXCEPT (_own_fold)", "fold <=> _own_fold AS held_out")
    )


def compute_fold_bounds(
    training_df: DataFrame, validation: ValidationConfig = ValidationConfig()
) -> DataFrame:
    """Return training and validation row counts and date ranges per symbol and fold."""
    block_stats = training_df.groupBy("symbol", "fold").agg(
        F.expr("count(*) AS size"),
        F.expr("min(date) AS first"),
        F.expr("max(date) AS last"),
    )
    return (
        expand_folds(block_stats, range(validation.folds))
        .groupBy("symbol", "fold")
        .agg(
            F.expr("sum(size) FILTER (WHERE NOT held_out) AS train_rows"),
            F.expr("sum(size) FILTER (WHERE held_out) AS validation_rows"),
            F.expr("min(first) FILTER (WHERE NOT held_out) AS train_start"),
            F.expr("max(last) FILTER (WHERE NOT held_out) AS train_end"),
            F.expr("min(first) FILTER (WHERE held_out) AS validation_start"),
            F.expr("max(last) FILTER (WHERE held_out) AS validation_end"),
        )
    )
