"""Read bulk Parquet, CSV or JSON price files as a source for the raw log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.functions.dates import utc_midnight
from quotemill.operators.clean import safe_cast, resolve_columns
from quotemill.operators.ingest import normalize_columns
from quotemill.operators.selection import Symbols, filter_symbols

# Read text formats as strings so that one malformed value cannot change a column's inferred type.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true", "enforceSchema": "false"},
    "json": {"primitivesAsString": "true"},
}
FILE_FORMATS = tuple(_READ_OPTIONS)


def read_bars(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    symbols: Symbols = None,
    start_date: date | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Read files with a common schema as source bars, optionally from ``start_date`` onward.

    Column names are normalized. Missing columns and unparseable values become null, except that a
    missing interval column defaults to the daily interval.
    """
    raw_df = spark.read.options(**_READ_OPTIONS[file_format]).load(path, file_format)
    normalized_df = normalize_columns(raw_df)
    if not {"source_interval", "interval"} & set(normalized_df.columns):
        normalized_df = normalized_df.withColumn(
            "interval", F.lit(schemas.DAILY_INTERVAL)
        )
    column_aliases = {name: (name,) for name in schemas.SOURCE_BARS.names}
    column_aliases["source_interval"] = ("source_interval", "interval")
    resolved_df = resolve_columns(normalized_df, column_aliases)
    bars_df = resolved_df.withColumns(
        {
            field.name: safe_cast(field, schemas.SOURCE_BARS[field.name].dataType)
            for field in resolved_df.schema
        }
    )
    if start_date is not None:
        bars_df = bars_df.filter(F.col("date") >= utc_midnight(F.lit(start_date)))
    if interval is not None:
        bars_df = bars_df.filter(F.col("source_interval") == interval)
    return filter_symbols(bars_df, symbols)
