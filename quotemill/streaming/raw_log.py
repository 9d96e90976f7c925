"""Streaming jobs that write to or read from the raw log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.dates import month_start
from quotemill.operators import clean, downloads, resample
from quotemill.operators.ingest import DEFAULT_SOURCE_SYSTEM
from quotemill.operators.lineage import RAW_BAR_KEY
from quotemill.plans.ingestion import append_lines
from quotemill.schemas import BAR_VALUE_COLUMNS
from quotemill.sources import catalog
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import StreamRunner

MAX_DAYS_IN_MONTH = 31


def ingest_landed_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    runner: StreamRunner,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
) -> StreamingQuery:
    """Append the rows of each landed file to the raw log exactly once."""

    def append_batch(batch_df: DataFrame, batch_id: str) -> None:
        append_lines(
            warehouse,
            downloads.with_line_order(batch_df),
            batch_id,
            source_system=source_system,
        )

    warehouse.table(catalog.RAW_BARS).create()
    return runner.for_each_batch(lines, append_batch)


def upsert_clean_bars(
    warehouse: Warehouse, raw: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Upsert valid bars into the clean table and append invalid rows to the rejects table.

    Versions are compared on all ordering columns, not just the timestamp, so tie-breaking does not
    depend on batch boundaries.
    """
    bars_table = warehouse.table(catalog.DAILY_BARS).create()
    rejects_table = warehouse.table(catalog.REJECTED_BARS).create()

    def process_batch(classified_df: DataFrame, batch_id: str) -> None:
        bars_table.upsert(
            clean.get_latest_valid_versions(classified_df),
            version=F.struct(*clean.VERSION_ORDER),
        )
        rejects_table.append(clean.rejected_rows(classified_df), once=batch_id)

    return runner.for_each_batch(clean.classify_log(raw), process_batch)


def append_distinct_readings(
    warehouse: Warehouse, raw: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Append each distinct reading of a bar once, no matter how late its duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate of a reading to one task, whereas an aggregation
    combines them map-side. A reading is new if it has appeared in only one batch so far.
    """
    readings_df = clean.conform_readings(raw).withColumnRenamed(
        "symbol", "source_symbol"
    )
    new_readings_df = (
        readings_df.dropna(subset=RAW_BAR_KEY)
        # In a streaming query this is the batch timestamp, which is stable across replays.
        .withColumn("batch_ts", F.current_timestamp())
        .groupBy(*RAW_BAR_KEY, *BAR_VALUE_COLUMNS)
        .agg(F.expr("min(batch_ts) = max(batch_ts) AS is_new"))
        .filter("is_new")
    )
    return runner.append_to(new_readings_df, warehouse.table(catalog.DISTINCT_READINGS))


def count_quality_issues(
    warehouse: Warehouse, raw: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Maintain counts of valid rows and of each quality issue per UTC ingestion day."""
    counts_df = (
        clean.classify_log(raw)
        .fillna({"quality_issue": "valid"})
        .groupBy(F.window("ingestion_ts", "1 day"), "quality_issue")
        .count()
        .selectExpr(
            "window.start AS window_start", "quality_issue", "count AS row_count"
        )
    )
    return runner.upsert_into(counts_df, warehouse.table(catalog.QUALITY_COUNTS))


def upsert_monthly_bars(
    warehouse: Warehouse, raw: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Aggregate daily bars by month and upsert the results.

    A running maximum or sum cannot be corrected when a day is restated. Each month's state therefore
    holds the latest version of every day, and the month is reaggregated whenever one changes.
    """
    version_fields = ", ".join(
        ["ingestion_ts", "ingestion_run_id", *BAR_VALUE_COLUMNS, "date"]
    )
    latest_per_day = (
        f"max(version) FILTER (WHERE day = {day})"
        for day in range(1, MAX_DAYS_IN_MONTH + 1)
    )
    monthly_state_df = (
        clean.filter_valid_rows(clean.classify_log(raw))
        .selectExpr(
            "symbol", "date", "day(date) AS day", f"struct({version_fields}) AS version"
        )
        .groupBy("symbol", month_start("date"))
        .agg(F.expr(f"array_compact(array({', '.join(latest_per_day)})) AS days"))
    )

    def aggregate_months(updated_df: DataFrame) -> DataFrame:
        return resample.monthly_bars(updated_df.selectExpr("symbol", "inline(days)"))

    return runner.upsert_into(
        monthly_state_df, warehouse.table(catalog.MONTHLY_BARS), aggregate_months
    )
