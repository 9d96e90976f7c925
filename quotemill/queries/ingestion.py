"""Queries for ingesting bars into the raw table and auditing ingestion runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import ingest, lineage
from quotemill.plans import consumers, ingestion
from quotemill.queries.snapshot import (
    load,
    create_run,
    get_table_path,
    create_seeded_warehouse,
)
from quotemill.schemas import BAR_VALUE_COLUMNS
from quotemill.sources import catalog, landing, price_files


def ingest_incremental_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new source bars plus a one-week overlap to the raw table; return the added rows."""
    warehouse = create_seeded_warehouse(spark, data_dir, catalog.RAW_BARS)
    source_bars = price_files.read_bars(spark, get_table_path(data_dir, "source_bars"))
    return ingestion.ingest_source(warehouse, source_bars, create_run(spark)).drop(
        "file_id"
    )


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV downloads to a landing directory, ingest them and return the raw rows."""
    return _ingest_files(spark, data_dir, "csv")


def ingest_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSONL downloads to a landing directory, ingest them and return the raw rows."""
    return _ingest_files(spark, data_dir, "json")


def _ingest_files(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    warehouse = create_seeded_warehouse(spark, data_dir)
    landing_dir = str(warehouse.root / "landing")
    landing.write_landing_files(
        load(spark, data_dir, "landed_files"), landing_dir, (file_format,)
    )
    ingested_rows = ingestion.ingest_landed_files(
        warehouse, landing_dir, create_run(spark), (file_format,)
    )
    return ingested_rows.select(
        "file_id",
        *lineage.RAW_BAR_KEY,
        *BAR_VALUE_COLUMNS,
        "ingestion_ts",
        "ingestion_date"
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark and next fetch start date for each symbol and interval."""
    return ingest.high_water_marks(
        load(spark, data_dir, "raw_bars"), load(spark, data_dir, "source_bars")
    )


def corrections_outside_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or restated source bars that are too old for an incremental load to pick up."""
    return ingest.corrections_outside_overlap(
        load(spark, data_dir, "source_bars"), load(spark, data_dir, "raw_bars")
    )


def ingestion_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, symbol and bar counts and the date range of each ingestion run."""
    return lineage.audit_ingestion_runs(load(spark, data_dir, "raw_bars"))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and bars per ingestion date, plus the cumulative bar count."""
    return lineage.approx_daily_growth(load(spark, data_dir, "raw_bars"))


def query_recent_raw_bars(
    spark: SparkSession, data_dir: str, ingested_since: date = date(2026, 1, 1)
) -> DataFrame:
    """Return each symbol's latest 100 raw bars ingested on or after ``ingested_since``."""
    warehouse = create_seeded_warehouse(spark, data_dir, catalog.RAW_BARS)
    return consumers.get_recent_raw_bars(warehouse, ingested_since)


def most_recent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently ingested rows as a preview of the last load."""
    return consumers.get_last_ingested_rows(
        create_seeded_warehouse(spark, data_dir, catalog.RAW_BARS)
    )
