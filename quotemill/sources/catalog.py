"""Warehouse table definitions, including each table's layer, key and storage layout.

Tables that grow over time are partitioned by date, so a nightly write touches only the latest
partitions. Symbol cardinality is too high for partitioning, so files are range-clustered by symbol.
Tables that are overwritten per symbol are partitioned into symbol hash buckets.
"""

from datetime import date

from quotemill import schemas
from quotemill.schemas import BAR_KEY
from quotemill.sources.specs import TableSpec

SYMBOL_BUCKETS = 16
# Earlier years are sparse and only change during backfills, so each gets a single partition.
FIRST_MONTHLY_YEAR = 2024


def month_of(day: date) -> int:
    """Return the partition value for a date in month-partitioned tables."""
    return day.year * 100 + (day.month if day.year >= FIRST_MONTHLY_YEAR else 0)


def _monthly_partitioning(partition_column: str, day: str) -> dict[str, str]:
    month_expr = f"if(year({day}) >= {FIRST_MONTHLY_YEAR}, month({day}), 0)"
    return {
        "partition_by": partition_column,
        "partition_sql": f"year({day}) * 100 + {month_expr}",
    }


_SYMBOL_KEY = ("symbol",)
_FORECAST_KEY = ("symbol", "forecast_date", "horizon_day")
_BAR_MONTH_PARTITIONING = _monthly_partitioning("bar_month", "date")
_FORECAST_MONTH_PARTITIONING = _monthly_partitioning("forecast_month", "forecast_date")
_BAR_YEAR_PARTITIONING = {"partition_by": "bar_year", "partition_sql": "year(date)"}
_BUCKET_PARTITIONING = {
    "partition_by": "bucket",
    "partition_sql": f"pmod(hash(symbol), {SYMBOL_BUCKETS})",
}

RAW_BARS = TableSpec(
    "raw",
    "raw_bars",
    schemas.RAW_LOG,
    cluster_by=("source_symbol",),
    partition_by="ingestion_date",
)
REFUSED_DOWNLOADS = TableSpec(
    "raw", "refused_downloads", schemas.REFUSED_DOWNLOADS, cluster_by=("file_id",)
)
LOADED_FILES = TableSpec("raw", "loaded_files", schemas.LOADED_FILES)
LOAD_MARKS = TableSpec(
    "raw", "load_marks", schemas.LOAD_MARKS, key=("symbol", "source_interval")
)
DISTINCT_READINGS = TableSpec("raw", "distinct_readings", schemas.DISTINCT_READINGS)
FINISHED_STAGES = TableSpec("raw", "finished_stages", schemas.FINISHED_STAGES)

DAILY_BARS = TableSpec(
    "clean", "daily_bars", schemas.DAILY_BARS, key=BAR_KEY, **_BAR_MONTH_PARTITIONING
)
REJECTED_BARS = TableSpec(
    "clean",
    "rejected_bars",
    schemas.REJECTED_BARS,
    cluster_by=("quality_issue", "ingestion_date"),
    **_monthly_partitioning("ingestion_month", "ingestion_date"),
)
CLEANED_APPENDS = TableSpec("clean", "cleaned_appends", schemas.CLEANED_APPENDS)
REPLAYED_WEEKS = TableSpec("clean", "replayed_weeks", schemas.REPLAYED_WEEKS)
QUALITY_COUNTS = TableSpec(
    "clean",
    "quality_counts",
    schemas.QUALITY_COUNTS,
    key=("window_start", "quality_issue"),
)

DAILY_INDICATORS = TableSpec(
    "analytics",
    "daily_indicators",
    schemas.DAILY_INDICATORS,
    key=BAR_KEY,
    **_BAR_MONTH_PARTITIONING,
)
MONTHLY_BARS = TableSpec(
    "analytics", "monthly_bars", schemas.MONTHLY_BARS, key=("symbol", "month_start")
)
TECHNICAL_FEATURES = TableSpec(
    "analytics", "technical_features", schemas.TECHNICAL_FEATURES, key=BAR_KEY
)
LATEST_INDICATORS = TableSpec(
    "analytics", "latest_indicators", schemas.LATEST_INDICATORS, key=_SYMBOL_KEY
)
YEARLY_CLOSES = TableSpec(
    "analytics",
    "yearly_closes",
    schemas.YEARLY_CLOSES,
    key=("symbol", "year"),
    partition_by="year",
)
PRICE_ALERTS = TableSpec(
    "analytics",
    "price_alerts",
    schemas.PRICE_ALERTS,
    key=BAR_KEY,
    **_BAR_YEAR_PARTITIONING,
)
MODEL_SCORES = TableSpec(
    "analytics",
    "model_scores",
    schemas.MODEL_SCORES,
    ("symbol", "model_name"),
    **_BUCKET_PARTITIONING,
)
STORED_MODELS = TableSpec(
    "analytics",
    "stored_models",
    schemas.STORED_MODELS,
    key=_SYMBOL_KEY,
    **_BUCKET_PARTITIONING,
)
FORECAST_BATCH = TableSpec(
    "analytics",
    "forecast_batch",
    schemas.FORECAST_BATCH,
    ("symbol", "horizon_day"),
    **_BUCKET_PARTITIONING,
)
BATCH_METRICS = TableSpec(
    "analytics", "batch_metrics", schemas.BATCH_METRICS, key=_SYMBOL_KEY
)
SKIPPED_SYMBOLS = TableSpec(
    "analytics", "skipped_symbols", schemas.SKIPPED_SYMBOLS, key=_SYMBOL_KEY
)
RUN_LOG = TableSpec("analytics", "run_log", schemas.RUN_LOG, cluster_by=_SYMBOL_KEY)

FORECAST_HISTORY = TableSpec(
    "serving",
    "forecast_history",
    schemas.FORECAST_HISTORY,
    key=_FORECAST_KEY,
    **_FORECAST_MONTH_PARTITIONING,
)
FORECAST_LATEST = TableSpec(
    "serving", "forecast_latest", schemas.FORECAST_LATEST, key=_SYMBOL_KEY
)
SERVING_METRICS = TableSpec(
    "serving", "serving_metrics", schemas.SERVING_METRICS, key=_SYMBOL_KEY
)
SERVING_STATUS = TableSpec(
    "serving", "serving_status", schemas.SERVING_STATUS, key=_SYMBOL_KEY
)
REFUSED_FORECASTS = TableSpec(
    "serving", "refused_forecasts", schemas.SKIPPED_SYMBOLS, cluster_by=_SYMBOL_KEY
)
FORECAST_SCORES = TableSpec(
    "serving",
    "forecast_scores",
    schemas.FORECAST_SCORES,
    key=_FORECAST_KEY,
    **_FORECAST_MONTH_PARTITIONING,
)
QUALITY_REPORT = TableSpec(
    "serving", "quality_report", schemas.QUALITY_REPORT, cluster_by=_SYMBOL_KEY
)

ALL_TABLES = tuple(
    spec for spec in list(globals().values()) if isinstance(spec, TableSpec)
)
LATEST_VIEW = "current_forecasts"
