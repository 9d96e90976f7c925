"""Build serving table rows from a forecast batch and run data quality checks on both."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import finite_or_null, is_finite
from quotemill.functions.rules import first_matching_label
from quotemill.operators import checks
from quotemill.operators.joins import count_per_symbol, join_summary
from quotemill.operators.selection import get_top_n_per_group
from quotemill.runs import Run, to_utc

# A forecast path with a standard deviation below this is flat, indicating a degenerate model.
FLAT_THRESHOLD = 0.0001
# A prediction is implausible if its ratio to the last close is above this or below its reciprocal.
MAX_PLAUSIBLE_RATIO = 2.0
MICROSECONDS_PER_HOUR = 3_600_000_000

# (label, failure condition) pairs for auditing a symbol's serving rows, in evaluation order.
AUDIT_RULES = (
    ("latest_empty", "latest_rows = 0"),
    ("history_empty", "history_rows = 0"),
    ("metrics_empty", "metrics_rows = 0"),
    ("status_empty", "status_rows = 0"),
    ("exposed_ts_null", "exposed_ts IS NULL"),
    ("history_invalid", "bad_rows > 0"),
)


def is_valid_forecast() -> Column:
    """Return whether a forecast row has a positive prediction and ordered bounds, all finite.

    A negative lower bound or a prediction outside its interval is still valid: the interval is
    derived from residuals, which may all have the same sign.
    """
    all_finite = (
        is_finite("pred_close") & is_finite("pred_low_80") & is_finite("pred_high_80")
    )
    is_valid = all_finite & F.expr("pred_close > 0 AND pred_low_80 <= pred_high_80")
    return F.coalesce(is_valid, F.lit(False))


def summarize_forecast_paths(
    forecasts: DataFrame, flat_threshold: float = FLAT_THRESHOLD, *extra_aggs: Column
) -> DataFrame:
    """Aggregate forecasts by symbol.

    Returns total and invalid row counts, the maximum horizon, the standard deviation of the
    predictions, an ``is_flat`` flag and any ``extra_aggs``.
    """
    summary = forecasts.groupBy("symbol").agg(
        F.count("*").alias("forecast_rows"),
        F.count_if(~is_valid_forecast()).alias("bad_rows"),
        F.max("horizon_day").alias("forecast_horizon"),
        F.stddev_samp(finite_or_null("pred_close")).alias("pred_std"),
        *extra_aggs,
    )
    is_flat = F.coalesce(F.col("pred_std") < flat_threshold, F.lit(False))
    return summary.withColumn("is_flat", is_flat)


def check_batch(
    batch: DataFrame,
    metrics: DataFrame,
    flat_threshold: float = FLAT_THRESHOLD,
    enforce: bool = False,
) -> DataFrame:
    """Validate each symbol's staged forecast.

    If ``enforce`` is set, raise on invalid rows or a flat forecast path.
    """
    symbols_with_metrics = metrics.selectExpr("symbol", "true AS has_metrics")
    check_results = (
        summarize_forecast_paths(batch, flat_threshold)
        .join(symbols_with_metrics, "symbol", "full")
        .fillna(
            {"forecast_rows": 0, "bad_rows": 0, "is_flat": False, "has_metrics": False}
        )
        .selectExpr(
            "symbol",
            "forecast_rows",
            "bad_rows",
            "forecast_rows > 0 AND bad_rows = 0 AS rows_ok",
            "pred_std",
            "is_flat",
            "has_metrics",
        )
    )
    if enforce:
        checks.enforce(
            check_results, "the forecast batch", "bad_rows = 0 AND NOT is_flat"
        )
    return check_results


def check_plausibility(
    batch: DataFrame,
    bars: DataFrame,
    limit: float = MAX_PLAUSIBLE_RATIO,
    enforce: bool = False,
) -> DataFrame:
    """Compare each symbol's staged forecast with its last close.

    A recursive forecast can diverge or decay towards zero even when every row is valid. A finite
    prediction is implausible if its ratio to the close is above ``limit`` or below ``1 / limit``.
    If ``enforce`` is set, raise on any failed check.
    """
    if limit < 1:
        raise ValueError("The limit is a ratio of at least 1")
    last_closes = bars.groupBy("symbol").agg(
        F.max_by("close", "date").alias("last_close")
    )
    ratio = F.when(
        F.col("last_close") > 0, finite_or_null("pred_close") / F.col("last_close")
    )
    is_implausible = (ratio > limit) | (ratio < 1 / limit)
    failure_rules = [
        ("no_usable_close", "(last_close > 0) IS NOT TRUE"),
        ("no_prediction", "checked_rows = 0"),
        ("implausible", "implausible_rows > 0"),
    ]
    check_results = (
        join_summary(batch, last_closes, ["symbol"], "left")
        .groupBy("symbol")
        .agg(
            F.max("last_close").alias("last_close"),
            F.count(ratio).alias("checked_rows"),
            F.min(ratio).alias("min_ratio"),
            F.max(ratio).alias("max_ratio"),
            F.count_if(is_implausible).alias("implausible_rows"),
            F.min(F.when(is_implausible, F.col("horizon_day"))).alias(
                "first_implausible_horizon"
            ),
        )
        .withColumn("failed_check", first_matching_label(failure_rules))
        .withColumn("passed", F.isnull("failed_check"))
    )
    return (
        checks.enforce(check_results, "the forecasts' plausibility")
        if enforce
        else check_results
    )


def get_rejected_symbols(batch: DataFrame) -> DataFrame:
    """Return the symbols with any invalid row, which are excluded from publishing entirely."""
    return batch.filter(~is_valid_forecast()).select("symbol").distinct()


def get_accepted_forecasts(batch: DataFrame) -> DataFrame:
    """Return the forecasts for symbols with no invalid rows."""
    return join_summary(batch, get_rejected_symbols(batch), ["symbol"], "left_anti")


def history_rows(accepted_forecasts: DataFrame, run: Run) -> DataFrame:
    """Add the publish run's timestamp and run ID to the forecast rows."""
    return accepted_forecasts.withColumns(run.stamp("forecast_ts"))


def build_latest_rows(accepted_forecasts: DataFrame, run: Run) -> DataFrame:
    """Return each symbol's shortest-horizon prediction with consumer-facing column names."""
    next_day_forecasts = get_top_n_per_group(
        accepted_forecasts, ["symbol"], ["horizon_day"], 1
    )
    return next_day_forecasts.selectExpr(
        "symbol",
        "forecast_date AS next_trading_day",
        "pred_close AS predicted_close",
        "pred_low_80 AS predicted_low_80",
        "pred_high_80 AS predicted_high_80",
        "model_name",
        "cv_mae",
    ).withColumns(run.stamp("exposed_ts"))


def metrics_rows(
    accepted_forecasts: DataFrame, metrics: DataFrame, run: Run
) -> DataFrame:
    """Return the model metrics and prediction standard deviation for each accepted symbol."""
    return (
        summarize_forecast_paths(accepted_forecasts)
        .join(metrics.drop("pred_std"), "symbol")
        .select("symbol", "selected_model", "best_cv_mae", "pred_std", "train_rows")
        .withColumns(run.stamp("loaded_ts"))
    )


def build_status_rows(
    accepted_forecasts: DataFrame, metrics: DataFrame, run: Run
) -> DataFrame:
    """Return the number of history and metrics rows this run writes for each accepted symbol."""
    counts = count_per_symbol(
        {
            "history_rows": accepted_forecasts.select("symbol"),
            "metrics_rows": metrics.select("symbol"),
        }
    )
    published_counts = counts.filter("history_rows > 0")
    return published_counts.withColumns(
        {"status": F.lit("OK"), **run.stamp("updated_ts")}
    )


def audit_serving_tables(
    latest: DataFrame,
    history: DataFrame,
    metrics: DataFrame,
    status: DataFrame,
    run: Run,
) -> DataFrame:
    """Audit every symbol in any serving table and report its first failure in ``AUDIT_RULES``."""
    counts = count_per_symbol(
        {
            "latest_rows": latest.select("symbol", "exposed_ts"),
            "history_rows": history.select(
                "symbol", is_valid_forecast().alias("is_sound")
            ),
            "metrics_rows": metrics.select("symbol"),
            "status_rows": status.select("symbol"),
        },
        F.expr("max(exposed_ts) AS exposed_ts"),
        F.expr("count_if(NOT is_sound) AS bad_rows"),
    )
    return (
        counts.withColumn("failed_check", first_matching_label(AUDIT_RULES))
        .withColumn(
            "quality_status", F.expr("if(failed_check IS NULL, 'PASS', 'FAIL')")
        )
        .withColumns(run.stamp("report_ts"))
        .drop("exposed_ts", "bad_rows")
    )


def check_freshness(
    latest: DataFrame,
    bars: DataFrame,
    as_of: datetime,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Return each served forecast's age in hours and its count of bars on or after the target date.

    A forecast passes if ``exposed_ts`` is not null and its age does not exceed ``max_age``, if set.
    """
    new_bar_counts = (
        bars.join(latest.select("symbol", "next_trading_day"), "symbol")
        .filter("date >= next_trading_day")
        .groupBy("symbol")
        .agg(F.count("*").alias("bars_since"))
    )
    as_of = to_utc(as_of)
    age_hours = (
        F.unix_micros(F.lit(as_of)) - F.unix_micros("exposed_ts")
    ) / MICROSECONDS_PER_HOUR
    passed = F.isnotnull("exposed_ts")
    if max_age is not None:
        passed &= F.col("exposed_ts") >= F.lit(as_of - max_age)
    return latest.join(new_bar_counts, "symbol", "left").select(
        "symbol",
        "exposed_ts",
        age_hours.alias("age_hours"),
        F.expr("coalesce(bars_since, 0) AS bars_since"),
        passed.alias("passed"),
    )


def interrupted_publishes(
    history: DataFrame, latest: DataFrame, metrics: DataFrame, status: DataFrame
) -> DataFrame:
    """Return the (symbol, table) pairs that lag the history table, which is written first."""
    write_timestamps = {
        "forecast_history": history.selectExpr("symbol", "forecast_ts AS written_ts"),
        "forecast_latest": latest.selectExpr("symbol", "exposed_ts AS written_ts"),
        "serving_metrics": metrics.selectExpr("symbol", "loaded_ts AS written_ts"),
        "serving_status": status.selectExpr("symbol", "updated_ts AS written_ts"),
    }
    max_ts_aggs = (
        F.expr(f"max(if({name}, written_ts, NULL)) AS {name}_ts")
        for name in write_timestamps
    )
    _, *downstream_tables = write_timestamps
    stack_args = ", ".join(f"'{name}', {name}, {name}_ts" for name in downstream_tables)
    problem = first_matching_label(
        [
            ("missing", "row_count = 0"),
            ("undated", "written_ts IS NULL"),
            ("stale", "written_ts < published_ts"),
        ]
    )
    return (
        count_per_symbol(write_timestamps, *max_ts_aggs)
        .filter("forecast_history > 0")
        .selectExpr(
            "symbol",
            "forecast_history_ts AS published_ts",
            f"stack({len(downstream_tables)}, {stack_args}) AS (table_name, row_count, written_ts)",
        )
        .select(
            "symbol",
            "table_name",
            problem.alias("problem"),
            "published_ts",
            "written_ts",
        )
        .filter("problem IS NOT NULL")
    )
