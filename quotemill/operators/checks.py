"""Data-quality checks on bars and across layers.

Checks return per-symbol results instead of raising, so one bad symbol does not block the rest.
Use ``enforce`` and ``require_non_empty`` to raise an error where a job must fail.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.errors import EmptyInputError, QualityError
from quotemill.functions.rules import first_matching_label
from quotemill.functions.windows import date_ordered_window, preceding_window
from quotemill.operators.clean import PRICE_NOT_POSITIVE
from quotemill.operators.joins import count_per_symbol
from quotemill.operators.sessions import with_session_count, with_session_flag
from quotemill.schemas import BAR_KEY

MAX_ERROR_EXAMPLES = 5
VOLUME_WINDOW = 20
VOLUME_Z_THRESHOLD = 3.0


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Return ``df``, or raise ``EmptyInputError`` if it is empty."""
    if df.isEmpty():
        raise EmptyInputError(f"No rows in {description}")
    return df


def enforce(
    results: DataFrame, description: str, condition: str = "passed"
) -> DataFrame:
    """Return ``results``, or raise with sample failures unless all meet the SQL ``condition``."""
    failures = results.filter(f"({condition}) IS NOT TRUE").take(MAX_ERROR_EXAMPLES)
    if failures:
        examples = "; ".join(str(failure.asDict()) for failure in failures)
        raise QualityError(
            f"The check of {description} failed, for example for {examples}"
        )
    return results


def with_volume_profile(
    bars: DataFrame,
    window_size: int = VOLUME_WINDOW,
    z_threshold: float = VOLUME_Z_THRESHOLD,
) -> DataFrame:
    """Add the preceding bars' volume mean and standard deviation, and ``is_volume_anomaly``."""
    profiled = bars.withColumns(
        {
            "mean_volume": F.avg("volume").over(preceding_window(window_size)),
            "std_volume": F.stddev_samp("volume").over(preceding_window(window_size)),
            "_has_history": F.row_number().over(date_ordered_window()) > window_size,
        }
    )
    is_anomaly = f"_has_history AND abs(volume - mean_volume) > {float(z_threshold)}D * std_volume"
    return profiled.withColumn("is_volume_anomaly", F.expr(is_anomaly)).drop(
        "_has_history"
    )


def find_volume_anomalies(
    bars: DataFrame,
    window_size: int = VOLUME_WINDOW,
    z_threshold: float = VOLUME_Z_THRESHOLD,
) -> DataFrame:
    """Return the bars whose volume is an outlier relative to the preceding ``window_size`` bars.

    If the preceding volumes are constant, any other volume is an anomaly with a null ``z_score``.
    """
    return (
        with_volume_profile(bars, window_size, z_threshold)
        .filter("is_volume_anomaly")
        .select(*BAR_KEY, "volume", "mean_volume", "std_volume")
        .withColumn("z_score", F.expr("try_divide(volume - mean_volume, std_volume)"))
    )


def build_quality_scorecard(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Count the price, continuity and volume issues per symbol."""
    totals = (
        with_session_flag(with_volume_profile(bars), holidays)
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS bar_count"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            F.expr("count_if(NOT is_session) AS off_calendar_bars"),
            F.expr(f"count_if({PRICE_NOT_POSITIVE}) AS non_positive_bars"),
            F.expr("count_if(adj_close IS NULL) AS null_adj_close_bars"),
            F.expr("count_if(is_volume_anomaly) AS volume_anomalies"),
        )
    )
    return with_session_count(totals, holidays, "first_date", "last_date").selectExpr(
        "symbol",
        "bar_count",
        "first_date",
        "last_date",
        "session_count - (bar_count - off_calendar_bars) AS missing_sessions",
        "off_calendar_bars",
        "non_positive_bars",
        "null_adj_close_bars",
        "volume_anomalies",
    )


def compute_layer_coverage(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Count each symbol's rows per layer and report the first layer in which it is missing."""
    counts = count_per_symbol(
        {f"{layer}_rows": df.select("symbol") for layer, df in layers.items()}
    )
    first_empty = first_matching_label((layer, f"{layer}_rows = 0") for layer in layers)
    return counts.withColumn("first_empty_layer", first_empty).withColumn(
        "passed", F.isnull("first_empty_layer")
    )
