"""Lineage queries over the raw log: ingestion audits, bar version history and pending changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import to_utc_date
from quotemill.operators import clean
from quotemill.operators.merge import get_latest_per_key
from quotemill.schemas import BAR_KEY, BAR_VALUE_COLUMNS

RAW_BAR_KEY = ("source_symbol", "source_interval", "date")
# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
SKETCH_BITS = 14


def audit_ingestion_runs(raw: DataFrame) -> DataFrame:
    """Return the row, distinct symbol and distinct bar counts and date range per ingestion run.

    Rolling up from bars to symbols to runs shrinks the data at each shuffle, whereas two distinct
    counts in one aggregation would triple it.
    """

    def build_rollup_aggs() -> list[Column]:
        return [
            F.sum("row_count").alias("row_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.max("ingestion_ts").alias("ingestion_ts"),
        ]

    bar_stats = (
        raw.groupBy("ingestion_run_id", *RAW_BAR_KEY)
        .agg(
            F.count("*").alias("row_count"), F.max("ingestion_ts").alias("ingestion_ts")
        )
        .withColumns(dict.fromkeys(["first_date", "last_date"], to_utc_date("date")))
    )
    has_complete_key = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in RAW_BAR_KEY)
    )
    symbol_stats = bar_stats.groupBy("ingestion_run_id", "source_symbol").agg(
        F.count_if(has_complete_key).alias("bar_count"), *build_rollup_aggs()
    )
    row_count, *time_aggs = build_rollup_aggs()
    return symbol_stats.groupBy("ingestion_run_id").agg(
        row_count,
        F.count("source_symbol").alias("symbol_count"),
        F.sum("bar_count").alias("bar_count"),
        *time_aggs,
    )


def audit_landed_files(raw: DataFrame) -> DataFrame:
    """Return the row count, null close count and date range for each landed file in the log."""
    return (
        raw.filter("file_id IS NOT NULL")
        .groupBy("file_id", "source_symbol")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(close IS NULL) AS null_close_rows"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
        )
    )


def approx_daily_growth(raw: DataFrame) -> DataFrame:
    """Estimate distinct symbols, distinct bars and cumulative distinct bars per ingestion date.

    The log is scanned once to build daily HyperLogLog sketches. The cumulative union then sorts
    only those sketches, which take a few kilobytes per day of history.
    """
    daily_sketches = (
        raw.dropna(subset=["ingestion_date", *RAW_BAR_KEY])
        .groupBy("ingestion_date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("source_symbol"), SKETCH_BITS).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64(*RAW_BAR_KEY), SKETCH_BITS).alias("bars"),
        )
    )
    cumulative_window = Window.orderBy("ingestion_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_sketches.select(
        "ingestion_date",
        "row_count",
        F.hll_sketch_estimate("symbols").alias("approx_symbols"),
        F.hll_sketch_estimate("bars").alias("approx_bars"),
        F.hll_sketch_estimate(F.hll_union_agg("bars").over(cumulative_window)).alias(
            "approx_bars_to_date"
        ),
    )


def build_version_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each daily bar, with a validity period per version.

    A frequently polled bar can have an unbounded number of records, so no window spans them all.
    Changes are detected within each ingestion day, then linked across days using a daily summary.
    """
    valid_df = _get_timestamped_valid_rows(raw)
    dedup_key = [*BAR_KEY, "ingestion_ts"]
    tiebreakers = ["ingestion_run_id", *BAR_VALUE_COLUMNS]
    deduplicated_df = get_latest_per_key(
        valid_df.select(*dedup_key, *tiebreakers), dedup_key, tiebreakers
    )
    day_key = [*BAR_KEY, "day"]
    intraday_window = Window.partitionBy(*day_key).orderBy("valid_from")
    changes = (
        deduplicated_df.select(
            *BAR_KEY,
            to_utc_date("ingestion_ts").alias("day"),
            F.col("ingestion_ts").alias("valid_from"),
            F.struct(*BAR_VALUE_COLUMNS).alias("reading"),
        )
        # Otherwise the join below infers this filter on one side only, preventing scan reuse.
        .filter("symbol IS NOT NULL AND date IS NOT NULL AND day IS NOT NULL")
        .withColumn("previous", F.lag("reading").over(intraday_window))
        .filter("reading IS DISTINCT FROM previous")
        .withColumns(
            {
                "change": F.row_number().over(intraday_window),
                "next_ts": F.lead("valid_from").over(intraday_window),
            }
        )
    )
    return (
        changes.join(_build_daily_version_summary(changes), day_key)
        .filter("change > repeats")
        .selectExpr(
            *BAR_KEY,
            "earlier_versions + change - repeats AS version",
            "reading.*",
            "valid_from",
            "coalesce(next_ts, next_day_ts) AS valid_to",
        )
    )


def _build_daily_version_summary(changes: DataFrame) -> DataFrame:
    """Return the prior version count and the next version's start time per bar and ingestion day.

    ``repeats`` is 1 if the day's first record has the same values as the previous day's last.
    """
    day_window = Window.partitionBy(*BAR_KEY).orderBy("day")
    daily_stats = changes.groupBy(*BAR_KEY, "day").agg(
        F.expr("count(*) AS changes"),
        F.expr("min_by(reading, change) AS opening"),
        F.expr("max_by(reading, change) AS closing"),
        F.expr("min(valid_from) AS first_ts"),
        F.expr("min(next_ts) AS second_ts"),
    )
    repeat_flag = (
        F.col("opening").eqNullSafe(F.lag("closing").over(day_window)).cast("int")
    )
    new_version_count = F.expr("changes - repeats")
    first_new_ts = F.expr("if(repeats = 1, second_ts, first_ts)")
    later_days_window = Window.partitionBy(*BAR_KEY).orderBy(F.desc("day"))
    later_days_window = later_days_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily_stats.withColumn("repeats", repeat_flag).select(
        *BAR_KEY,
        "day",
        "repeats",
        (F.sum(new_version_count).over(day_window) - new_version_count).alias(
            "earlier_versions"
        ),
        F.min(first_new_ts).over(later_days_window).alias("next_day_ts"),
    )


def build_change_feed(raw: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the bars that merging the log would insert or update, with old and new values.

    A newer record with identical values changes only lineage columns and is omitted.
    """

    def pack_values(bars: DataFrame, alias: str) -> DataFrame:
        return bars.select(
            *BAR_KEY, F.struct(*BAR_VALUE_COLUMNS, "ingestion_ts").alias(alias)
        )

    source_df = clean.get_latest_valid_versions(clean.classify_log(raw))
    joined_df = pack_values(source_df, "new").join(
        pack_values(target_df, "old"), list(BAR_KEY), "left"
    )
    diff_conditions = {
        name: f"new.{name} IS DISTINCT FROM old.{name}" for name in BAR_VALUE_COLUMNS
    }
    is_update = f"new.ingestion_ts >= old.ingestion_ts AND ({' OR '.join(diff_conditions.values())})"
    changed_columns_sql = ", ".join(
        f"if(old IS NOT NULL AND {condition}, '{name}', NULL)"
        for name, condition in diff_conditions.items()
    )
    return joined_df.filter(f"old IS NULL OR {is_update}").selectExpr(
        *BAR_KEY,
        "if(old IS NULL, 'insert', 'update') AS change_type",
        f"array_compact(array({changed_columns_sql})) AS changed_columns",
        "old.close AS old_close",
        "new.close AS new_close",
        "old.volume AS old_volume",
        "new.volume AS new_volume",
        "new.ingestion_ts AS ingestion_ts",
    )


def find_unrepaired_rejects(raw: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Find daily bars that have only invalid records and are missing from the clean table."""
    labels = sorted(label for label, _ in clean.STANDARD_RULES)
    # One flag per rule keeps the aggregation buffers fixed-size, unlike collect_set.
    issue_flags = (
        F.expr(f"bool_or(quality_issue = '{label}') AS {label}") for label in labels
    )
    issues_sql = ", ".join(f"if({label}, '{label}', NULL)" for label in labels)
    return (
        clean.classify_log(raw)
        .dropna(subset=BAR_KEY)
        .groupBy(*BAR_KEY)
        .agg(
            *clean.validity_count_exprs(),
            F.max("ingestion_ts").alias("last_attempt_ts"),
            *issue_flags,
        )
        .filter("valid_rows = 0")
        .join(clean_df, list(BAR_KEY), "left_anti")
        .selectExpr(
            *BAR_KEY,
            "total_rows AS attempts",
            f"array_compact(array({issues_sql})) AS issues",
            "last_attempt_ts",
        )
    )


def get_weekly_versions(raw: DataFrame) -> DataFrame:
    """Return the latest version of each bar per ingestion week (UTC, starting on Monday).

    ``deliveries`` counts the bar's valid rows in that week.
    """
    return get_latest_per_key(
        _get_timestamped_valid_rows(raw).withColumn(
            "week_start", F.trunc(to_utc_date("ingestion_ts"), "week")
        ),
        [*BAR_KEY, "week_start"],
        clean.VERSION_ORDER,
        F.count("*").alias("deliveries"),
    )


def count_weekly_changes(versions: DataFrame) -> DataFrame:
    """Count ingested rows, inserted keys and updated keys per week of ``get_weekly_versions``."""
    first_week = F.min("week_start").over(Window.partitionBy(*BAR_KEY))
    flagged_df = versions.withColumn("is_new", F.col("week_start") == first_week)
    return flagged_df.groupBy("week_start").agg(
        F.expr("sum(deliveries) AS batch_rows"),
        F.expr("count_if(is_new) AS inserted_keys"),
        F.expr("count_if(NOT is_new) AS updated_keys"),
    )


def _get_timestamped_valid_rows(raw: DataFrame) -> DataFrame:
    return clean.filter_valid_rows(clean.classify_log(raw)).filter(
        "ingestion_ts IS NOT NULL"
    )
