"""Data quality checks for the clean table, pending forecasts and serving tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from quotemill.forecasting import features
from quotemill.operators import checks, reconcile, serving, sessions
from quotemill.plans import publishing
from quotemill.queries.snapshot import (
    SNAPSHOT_TIME,
    load,
    create_run,
    create_seeded_warehouse,
)


def serving_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the serving tables, append per-symbol results to the report, and return them."""
    warehouse = create_seeded_warehouse(spark, data_dir, *publishing.SERVING_TABLES)
    return publishing.report_quality(warehouse, create_run(spark))


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading sessions on which a symbol has no bar, grouping consecutive ones into gaps."""
    return sessions.missing_sessions(
        load(spark, data_dir, "daily_bars"), load(spark, data_dir, "holidays")
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with volume over three standard deviations from the previous 20 bars' mean."""
    return checks.find_volume_anomalies(load(spark, data_dir, "daily_bars"))


def bar_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price, continuity and volume check failures for each symbol."""
    return checks.build_quality_scorecard(
        load(spark, data_dir, "daily_bars"), load(spark, data_dir, "holidays")
    )


def find_stale_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols whose stored adjusted closes omit a split or dividend applied in the source."""
    return reconcile.stale_adjustments(
        load(spark, data_dir, "source_bars"), load(spark, data_dir, "daily_bars")
    )


def reconcile_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that minute and hourly bars stay within their daily bar's price range and volume."""
    return reconcile.reconcile_intraday_with_daily(load(spark, data_dir, "raw_bars"))


def check_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each symbol's series is eligible for training and report any failed check."""
    return features.check_series(load(spark, data_dir, "daily_bars"))


def check_forecast_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the pending forecast batch for invalid rows, flat forecasts and missing metrics."""
    return serving.check_batch(
        load(spark, data_dir, "forecast_batch"), load(spark, data_dir, "batch_metrics")
    )


def check_forecast_plausibility(
    spark: SparkSession, data_dir: str, limit: float = serving.MAX_PLAUSIBLE_RATIO
) -> DataFrame:
    """Check that pending forecasts are within a factor of ``limit`` of the symbol's last close."""
    return serving.check_plausibility(
        load(spark, data_dir, "forecast_batch"),
        load(spark, data_dir, "daily_bars"),
        limit,
    )


def check_forecast_freshness(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = SNAPSHOT_TIME,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Report the age of each currently served forecast, in hours and in bars received since."""
    latest_forecasts = load(spark, data_dir, "forecast_latest")
    bars = load(spark, data_dir, "daily_bars")
    return serving.check_freshness(latest_forecasts, bars, clock, max_age)


def check_layer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's rows per layer and report the first layer in which it has none."""
    return checks.compute_layer_coverage(
        {
            "source": load(spark, data_dir, "source_bars"),
            "raw": load(spark, data_dir, "raw_bars").withColumnRenamed(
                "source_symbol", "symbol"
            ),
            "clean": load(spark, data_dir, "daily_bars"),
            "forecast": load(spark, data_dir, "forecast_batch"),
            "latest": load(spark, data_dir, "forecast_latest"),
        }
    )


def find_interrupted_publishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols whose last publish updated only some serving tables and must be rerun."""
    table_names = (
        "forecast_history",
        "forecast_latest",
        "serving_metrics",
        "serving_status",
    )
    return serving.interrupted_publishes(
        *(load(spark, data_dir, name) for name in table_names)
    )
