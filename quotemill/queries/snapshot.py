"""Helpers for snapshots: directories with one ``<table>.parquet`` per input or stored table."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.runs import Run
from quotemill.sources.specs import TableSpec
from quotemill.sources.warehouse import Warehouse

SNAPSHOT_TIME = datetime(2026, 2, 20, 23, tzinfo=timezone.utc)
"""Run timestamp for jobs on a snapshot, fixed so that results are reproducible."""

TABLE_SCHEMAS = {
    "source_bars": schemas.SOURCE_BARS,
    "landed_files": schemas.LANDED_FILES,
    "holidays": schemas.HOLIDAYS,
    "raw_bars": schemas.RAW_BARS,
    "daily_bars": schemas.DAILY_BARS,
    "forecast_batch": schemas.FORECAST_BATCH,
    "batch_metrics": schemas.BATCH_METRICS,
    "forecast_history": schemas.FORECAST_HISTORY,
    "forecast_latest": schemas.FORECAST_LATEST,
    "serving_metrics": schemas.SERVING_METRICS,
    "serving_status": schemas.SERVING_STATUS,
    "stored_models": schemas.STORED_MODELS,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a snapshot table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *table_specs: TableSpec
) -> Warehouse:
    """Create a scratch warehouse with the given tables seeded from the snapshot."""
    warehouse = Warehouse.scratch(spark)
    for spec in table_specs:
        warehouse.table(spec).attach(get_table_path(data_dir, spec.name), spec.schema)
    return warehouse


def create_run(spark: SparkSession) -> Run:
    """Start a run with its clock fixed at ``SNAPSHOT_TIME``."""
    return Run.start(spark, clock=SNAPSHOT_TIME)
