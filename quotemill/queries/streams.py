"""Run the streaming jobs to completion by replaying snapshot data in micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.operators import lineage
from quotemill.queries.snapshot import load, get_table_path, create_seeded_warehouse
from quotemill.schemas import BAR_VALUE_COLUMNS
from quotemill.session import default_settings
from quotemill.sources import catalog, feeds, landing
from quotemill.sources.specs import TableSpec
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming import clean_bars, raw_log
from quotemill.streaming.runner import StreamRunner

NUM_BATCHES = 3
# The columns that the streaming jobs read from each source table.
SOURCE_SCHEMAS = {
    "raw_bars": schemas.RAW_BARS,
    "daily_bars": StructType(
        [
            schemas.DAILY_BARS[name]
            for name in ("symbol", "date", "close", "volume", "ingestion_ts")
        ]
    ),
}

StreamingJob = Callable[[Warehouse, DataFrame, StreamRunner], StreamingQuery]


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV and JSON downloads as they land and return a per-file audit of the raw log."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    downloads_df = load(spark, data_dir, "landed_files")
    landing_dir = str(warehouse.root / "landing")
    landing.write_landing_files(downloads_df, landing_dir)
    lines_df = landing.stream_lines(
        spark, landing_dir, max(1, math.ceil(downloads_df.count() / NUM_BATCHES))
    )
    with landing.small_file_settings(spark):
        _run_to_completion(raw_log.ingest_landed_lines, warehouse, lines_df)
    return lineage.audit_landed_files(warehouse.read(catalog.RAW_BARS))


def stream_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log into the clean and rejected tables and return the clean table."""
    warehouse = _replay_stream(spark, data_dir, "raw_bars", raw_log.upsert_clean_bars)
    return warehouse.read(catalog.DAILY_BARS)


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct readings of each bar, dropping duplicates from overlapping downloads."""
    warehouse = _replay_stream(
        spark, data_dir, "raw_bars", raw_log.append_distinct_readings
    )
    return warehouse.read(catalog.DISTINCT_READINGS).select(
        *lineage.RAW_BAR_KEY, *BAR_VALUE_COLUMNS
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of valid rows and of each quality issue in the raw log stream."""
    warehouse = _replay_stream(
        spark, data_dir, "raw_bars", raw_log.count_quality_issues
    )
    return warehouse.read(catalog.QUALITY_COUNTS)


def stream_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw log stream into monthly bars, updating them when a day is restated."""
    warehouse = _replay_stream(spark, data_dir, "raw_bars", raw_log.upsert_monthly_bars)
    return warehouse.read(catalog.MONTHLY_BARS)


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators for each symbol's latest bar, updated as clean bars stream in."""
    warehouse = _replay_stream(
        spark, data_dir, "daily_bars", clean_bars.upsert_latest_indicators
    )
    return warehouse.read(catalog.LATEST_INDICATORS).drop("recent_bars")


def stream_price_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for daily moves over 10% that remain active after all bars arrive."""
    warehouse = _replay_stream(
        spark, data_dir, "daily_bars", clean_bars.upsert_price_alerts
    )
    return (
        warehouse.read(catalog.PRICE_ALERTS).filter("NOT withdrawn").drop("withdrawn")
    )


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the published forecasts against a stream of actual closing prices."""
    job = clean_bars.upsert_forecast_scores
    warehouse = _replay_stream(
        spark, data_dir, "daily_bars", job, catalog.FORECAST_HISTORY
    )
    return warehouse.read(catalog.FORECAST_SCORES).drop("ingestion_ts")


def _replay_stream(
    spark: SparkSession, data_dir: str, name: str, job: StreamingJob, *stored: TableSpec
) -> Warehouse:
    warehouse = create_seeded_warehouse(spark, data_dir, *stored)
    path = get_table_path(data_dir, name)
    scratch_dir = str(warehouse.root / "feed")
    _run_to_completion(
        job,
        warehouse,
        feeds.replay_as_stream(
            spark, path, SOURCE_SCHEMAS[name], NUM_BATCHES, scratch_dir
        ),
    )
    return warehouse


def _run_to_completion(
    job: StreamingJob, warehouse: Warehouse, stream_df: DataFrame
) -> None:
    # Each shuffle partition gets its own state store, and small partitions are not coalesced.
    num_cores = str(warehouse.spark.sparkContext.defaultParallelism)
    with default_settings(warehouse.spark, {"spark.sql.shuffle.partitions": num_cores}):
        query = job(
            warehouse, stream_df, StreamRunner(str(warehouse.root / "checkpoint"))
        )
    query.awaitTermination()
