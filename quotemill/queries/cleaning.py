"""Queries that validate raw bars and merge them into the clean table."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import clean, lineage
from quotemill.plans import cleaning
from quotemill.queries.snapshot import (
    load,
    create_run,
    get_table_path,
    create_seeded_warehouse,
)
from quotemill.sources import catalog


def clean_and_merge_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid raw bars, quarantine invalid rows and return the clean table."""
    warehouse = create_seeded_warehouse(spark, data_dir, catalog.DAILY_BARS)
    # The raw table keeps its source files' column names; the cleaning step normalizes them.
    warehouse.table(catalog.RAW_BARS).attach(get_table_path(data_dir, "raw_bars"))
    cleaning.clean_and_merge(warehouse)
    return warehouse.read(catalog.DAILY_BARS)


def quarantine_rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid daily rows, each labeled with the first rule it fails."""
    warehouse = create_seeded_warehouse(spark, data_dir, catalog.RAW_BARS)
    cleaning.quarantine_rejects(warehouse)
    return warehouse.read(catalog.REJECTED_BARS)


def replay_log_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table from the raw log in weekly batches and return per-batch counts."""
    warehouse = create_seeded_warehouse(spark, data_dir, catalog.RAW_BARS)
    return cleaning.replay_by_week(warehouse, create_run(spark))


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, valid and rejected raw rows per source system and interval."""
    return clean.validation_counts(load(spark, data_dir, "raw_bars"))


def check_positive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that fail only the optional positive-price rule."""
    rejected_rows = clean.find_rows_rejected_only_by(
        load(spark, data_dir, "raw_bars"), clean.POSITIVE_PRICES_RULE
    )
    return rejected_rows.select(
        "symbol",
        "date",
        "open",
        "high",
        "low",
        "close",
        "ingestion_run_id",
        "quality_issue",
    )


def bars_as_of(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2026, 1, 28, 12, tzinfo=timezone.utc),
) -> DataFrame:
    """Return a point-in-time snapshot of the clean bars as of ``instant``."""
    return clean.bars_as_of(load(spark, data_dir, "raw_bars"), instant)


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each daily bar with its validity interval (SCD Type 2)."""
    return lineage.build_version_history(load(spark, data_dir, "raw_bars"))


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates the next merge would apply, with old and new values."""
    return lineage.build_change_feed(
        load(spark, data_dir, "raw_bars"), load(spark, data_dir, "daily_bars")
    )


def unrepaired_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected bars that have no valid version and need to be re-ingested."""
    return lineage.find_unrepaired_rejects(
        load(spark, data_dir, "raw_bars"), load(spark, data_dir, "daily_bars")
    )
