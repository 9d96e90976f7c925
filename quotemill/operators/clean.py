"""Turn raw rows into clean bars: conform the schema, apply quality rules and deduplicate."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from quotemill import schemas
from quotemill.functions.dates import to_utc_date, parse_utc_timestamp
from quotemill.functions.numbers import finite_or_null
from quotemill.functions.rules import Rule, first_matching_label
from quotemill.operators.joins import union_all
from quotemill.operators.merge import get_latest_per_key
from quotemill.runs import to_utc
from quotemill.schemas import BAR_KEY, BAR_VALUE_COLUMNS, DAILY_INTERVAL

# Accepted raw column names for each clean column, in order of preference.
COLUMN_ALIASES = {
    "symbol": ("source_symbol",),
    "date": ("Date", "date"),
    "open": ("Open", "open"),
    "high": ("High", "high"),
    "low": ("Low", "low"),
    "close": ("Close", "close"),
    "adj_close": ("Adj Close", "adj_close", "adj close"),
    "volume": ("Volume", "volume"),
}

# Rejection rules, in evaluation order.
STANDARD_RULES: tuple[Rule, ...] = (
    ("symbol_null", "symbol IS NULL"),
    ("date_null", "date IS NULL"),
    ("open_null", "open IS NULL"),
    ("high_null", "high IS NULL"),
    ("low_null", "low IS NULL"),
    ("close_null", "close IS NULL"),
    ("volume_null", "volume IS NULL"),
    ("high_lt_low", "high < low"),
    ("volume_negative", "volume < 0"),
)
PRICE_NOT_POSITIVE = "least(open, high, low, close) <= 0"
POSITIVE_PRICES_RULE: Rule = ("price_not_positive", PRICE_NOT_POSITIVE)

# Keep the most recently ingested version of a bar; the other columns break ties deterministically.
VERSION_ORDER = (
    "ingestion_ts",
    "ingestion_run_id",
    *BAR_VALUE_COLUMNS,
    "source_system",
    "ingestion_date",
)


def resolve_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Select each column from its first alias present in the schema, or null if there is none.

    Matching is case-sensitive and is done once for the whole table, not per row.
    """
    # Rename by position, since Spark would treat ``Close`` and ``close`` as ambiguous.
    positional_names = {name: f"_{index}" for index, name in enumerate(df.columns)}
    source_exprs = {
        column: next(
            (positional_names[name] for name in names if name in positional_names),
            "NULL",
        )
        for column, names in aliases.items()
    }
    renamed = df.toDF(*positional_names.values())
    return renamed.selectExpr(
        *(f"{expr} AS `{column}`" for column, expr in source_exprs.items())
    )


def safe_cast(field: StructField, target_type: DataType) -> Column:
    """Cast a column to ``target_type``, or null on failure. Timestamps without a zone are UTC."""
    column = F.col(field.name)
    if field.dataType == target_type:
        return column
    if target_type == schemas.TIMESTAMP:
        return parse_utc_timestamp(column.cast("string"))
    return column.try_cast(target_type)


def conform_readings(raw: DataFrame) -> DataFrame:
    """Rename and cast raw columns to the clean schema, but keep ``date`` as a full timestamp.

    Unparseable values and non-finite prices become null.
    """
    aliases = {
        name: COLUMN_ALIASES.get(name, (name,)) for name in schemas.DAILY_BARS.names
    }
    resolved = resolve_columns(raw, aliases)
    target_types = {field.name: field.dataType for field in schemas.DAILY_BARS}
    target_types["date"] = schemas.TIMESTAMP
    fields_to_cast = (
        field for field in resolved.schema if field.dataType != target_types[field.name]
    )
    typed = resolved.withColumns(
        {
            field.name: safe_cast(field, target_types[field.name])
            for field in fields_to_cast
        }
    )
    return typed.withColumns(
        {name: finite_or_null(name) for name in schemas.PRICE_COLUMNS}
    )


def conform_bars(raw: DataFrame) -> DataFrame:
    """Conform raw rows to the clean schema, in which ``date`` is the bar's UTC date."""
    return conform_readings(raw).withColumn("date", to_utc_date("date"))


def conform_layouts(tables: Iterable[DataFrame]) -> DataFrame:
    """Conform raw tables with different schemas individually, then union them."""
    return union_all(conform_bars(table) for table in tables)


def classify(bars: DataFrame, extra_rules: Sequence[Rule] = ()) -> DataFrame:
    """Add ``quality_issue``, the first rule that a conformed row violates, and ``is_valid``."""
    labelled = bars.withColumn(
        "quality_issue", first_matching_label([*STANDARD_RULES, *extra_rules])
    )
    return labelled.withColumn("is_valid", F.isnull("quality_issue"))


def classify_log(
    raw: DataFrame, interval: str = DAILY_INTERVAL, extra_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Conform and classify the log rows for one interval, so weekly and daily bars never mix."""
    return classify(
        conform_bars(raw).filter(F.col("source_interval") == interval), extra_rules
    )


def filter_valid_rows(classified: DataFrame) -> DataFrame:
    """Return the valid rows, dropping the ``quality_issue`` and ``is_valid`` columns."""
    return classified.filter("is_valid").drop("quality_issue", "is_valid")


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Return the rows that violate a rule, including duplicates."""
    return classified.filter("NOT is_valid")


def get_latest_valid_versions(classified: DataFrame) -> DataFrame:
    """Return the latest valid version of each bar, ignoring any newer invalid rows."""
    return get_latest_per_key(filter_valid_rows(classified), BAR_KEY, VERSION_ORDER)


def deduplicate_with_rejects(classified: DataFrame) -> DataFrame:
    """Return the latest valid bars and the distinct rejected rows in a single pass and shuffle.

    ``deliveries`` counts the input rows that each output row represents. Each partition is sorted
    by ``is_valid``, so writing valid and rejected rows separately needs no additional sort.
    """
    keyed = classified.withColumn("_reject", F.when(~F.col("is_valid"), F.struct("*")))
    dedup_key = ("is_valid", *BAR_KEY, "_reject")
    delivery_count = F.count("*").alias("deliveries")
    return get_latest_per_key(keyed, dedup_key, VERSION_ORDER, delivery_count).drop(
        "_reject"
    )


def bars_as_of(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the clean bars at ``as_of``, for reproducible research."""
    ingested = classify_log(raw).filter(F.col("ingestion_ts") <= F.lit(to_utc(as_of)))
    return get_latest_valid_versions(ingested)


def validity_count_exprs() -> list[Column]:
    """Return aggregate expressions for the total, valid and rejected counts of classified rows."""
    return [
        F.expr("count(*) AS total_rows"),
        F.expr("count(*) - count(quality_issue) AS valid_rows"),
        F.expr("count(quality_issue) AS rejected_rows"),
    ]


def validation_counts(raw: DataFrame) -> DataFrame:
    """Count total, valid and rejected rows per source system and interval, before deduplication."""
    classified = classify(conform_bars(raw))
    return classified.groupBy("source_system", "source_interval").agg(
        *validity_count_exprs()
    )


def find_rows_rejected_only_by(raw: DataFrame, rule: Rule) -> DataFrame:
    """Return daily rows that pass the standard rules but fail ``rule``, to assess its impact."""
    label, _ = rule
    return classify_log(raw, extra_rules=[rule]).filter(F.col("quality_issue") == label)
