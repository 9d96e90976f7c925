"""Queries for publishing forecasts, reading the serving tables and evaluating accuracy."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.forecasting.run_log import run_log_entries
from quotemill.operators import accuracy, serving
from quotemill.operators.selection import Symbols
from quotemill.plans import consumers, forecasting, publishing
from quotemill.queries.snapshot import load, create_run, create_seeded_warehouse
from quotemill.sources import catalog
from quotemill.sources.warehouse import Warehouse


def publish_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid pending forecasts to all serving tables and return the updated history."""
    batch_tables = (catalog.FORECAST_BATCH, catalog.BATCH_METRICS)
    warehouse = create_seeded_warehouse(
        spark, data_dir, *batch_tables, *publishing.SERVING_TABLES
    )
    publishing.publish(warehouse, create_run(spark))
    return warehouse.read(catalog.FORECAST_HISTORY)


def publish_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each accepted symbol's next-day forecast and return the updated consumer view."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, catalog.FORECAST_BATCH, catalog.FORECAST_LATEST
    )
    publishing.publish_latest(
        warehouse, _load_accepted_forecasts(warehouse), create_run(spark)
    )
    return consumers.get_latest_forecasts(warehouse)


def publish_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the published symbols' model metrics and return the updated metrics table."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, catalog.FORECAST_BATCH, catalog.SERVING_METRICS
    )
    metrics = load(spark, data_dir, "batch_metrics")
    publishing.publish_metrics(
        warehouse, _load_accepted_forecasts(warehouse), metrics, create_run(spark)
    )
    return warehouse.read(catalog.SERVING_METRICS)


def publish_serving_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each symbol's publish status and row counts, and return the updated status table."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, catalog.FORECAST_BATCH, catalog.SERVING_STATUS
    )
    metrics = load(spark, data_dir, "batch_metrics")
    publishing.publish_status(
        warehouse, _load_accepted_forecasts(warehouse), metrics, create_run(spark)
    )
    return warehouse.read(catalog.SERVING_STATUS)


def _load_accepted_forecasts(warehouse: Warehouse) -> DataFrame:
    return serving.get_accepted_forecasts(publishing.waiting_batch(warehouse))


def log_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each pending forecast's parameters, metrics and selected model to the run log."""
    entries = run_log_entries(
        load(spark, data_dir, "forecast_batch"), load(spark, data_dir, "batch_metrics")
    )
    return forecasting.append_run_log(
        create_seeded_warehouse(spark, data_dir), create_run(spark), entries
    )


def query_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently served next-day forecasts from the consumer view."""
    return consumers.get_latest_forecasts(
        create_seeded_warehouse(spark, data_dir, catalog.FORECAST_LATEST)
    )


def query_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's currently served model and its validation error."""
    return consumers.get_forecast_metrics(
        create_seeded_warehouse(spark, data_dir, catalog.SERVING_METRICS)
    )


def query_serving_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status record of each symbol's last completed publish."""
    return consumers.serving_status(
        create_seeded_warehouse(spark, data_dir, catalog.SERVING_STATUS)
    )


def query_earliest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 published forecasts by forecast date as a preview of the history."""
    return consumers.get_earliest_forecasts(
        create_seeded_warehouse(spark, data_dir, catalog.FORECAST_HISTORY)
    )


def query_forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all published forecasts, ordered by forecast date."""
    return consumers.forecast_history(
        create_seeded_warehouse(spark, data_dir, catalog.FORECAST_HISTORY)
    )


def query_forecast_paths(
    spark: SparkSession, data_dir: str, symbols: Symbols = None
) -> DataFrame:
    """Return the first 30 steps of each symbol's current forecast, with prediction intervals."""
    warehouse = create_seeded_warehouse(spark, data_dir, catalog.FORECAST_BATCH)
    return consumers.get_forecast_paths(warehouse, symbols)


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors and interval coverage of published forecasts by model and horizon."""
    return accuracy.accuracy_by_horizon(*_load_history_and_bars(spark, data_dir))


def forecast_skill_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's forecast error with a naive baseline that repeats the last close."""
    return accuracy.skill_by_symbol(*_load_history_and_bars(spark, data_dir))


def approx_forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate relative error quantiles per horizon, for calibrating prediction intervals."""
    return accuracy.relative_error_quantiles(*_load_history_and_bars(spark, data_dir))


def calibrate_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending forecasts with intervals that widen by horizon based on historical errors."""
    batch = load(spark, data_dir, "forecast_batch")
    return accuracy.calibrate_bands(batch, *_load_history_and_bars(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each forecast date's prediction between consecutive publishes."""
    return accuracy.compute_forecast_revisions(
        load(spark, data_dir, "forecast_history")
    )


def _load_history_and_bars(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "forecast_history"), load(
        spark, data_dir, "daily_bars"
    )
