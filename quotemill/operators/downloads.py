"""Parse downloaded CSV and JSON files with inconsistent field names into typed rows.

Spark's built-in readers apply one schema to all files, but here field names and order vary by file.
Files are therefore read as text lines, and fields are looked up by normalised name. Each parser
returns one row per data line; ``refusal`` holds the reason a line or file was rejected.

The file name encodes the request and its arrival time. Interval and symbol are URL-encoded, and
``*`` is written as ``%2A``::

    <file id>,<arrival in microseconds since 1970>,<interval>,<symbol>.<csv or json>

A file whose name does not match this pattern is rejected entirely.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import field_name, read_price, read_timestamp, read_volume
from quotemill.operators.joins import join_summary, union_all
from quotemill.schemas import PRICE_COLUMNS

FORMATS = ("csv", "json")
FIELD_PARSERS = {
    "date": read_timestamp,
    **dict.fromkeys(PRICE_COLUMNS, read_price),
    "volume": read_volume,
}
_FILE_NAME_PATTERN = rf"^([^,]*),([^,]*),([^,]*),([^,]*)\.(?:{'|'.join(FORMATS)})$"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_HAS_DUPLICATE_NAMES = "size(array_distinct(names)) < size(names)"


def build_landing_file_name() -> Column:
    """Build the landing file name for a row of archived downloads."""
    parts = ("file_id", "unix_micros(landed_ts)", "source_interval", "symbol")
    encoded = ", ".join(f"url_encode(string({part}))" for part in parts)
    return F.expr(
        f"replace(concat_ws(',', {encoded}), '*', '%2A') || '.' || file_format"
    )


def _parse_file_name() -> dict[str, Column]:
    """Extract metadata columns from ``file_name``; unparseable parts are null."""

    def extract_group(index: int) -> Column:
        return F.regexp_extract("file_name", _FILE_NAME_PATTERN, index)

    return {
        "file_id": extract_group(1).try_cast("long"),
        "landed_ts": F.timestamp_micros(extract_group(2).try_cast("long")),
        "source_interval": F.try_url_decode(extract_group(3)),
        "symbol": F.try_url_decode(extract_group(4)),
    }


def matches_formats(formats: tuple[str, ...]) -> Column:
    """Match all files except those with a supported extension that is not in ``formats``."""
    excluded_formats = [name for name in FORMATS if name not in formats]
    return ~F.substring_index("file_name", ".", -1).isin(excluded_formats)


def with_line_order(lines: DataFrame) -> DataFrame:
    """Add ``line_order``, which increases within a file. Apply directly after the file scan."""
    # IDs increase within each split, and a retried task reads its split in the same order.
    return lines.withColumn(
        "line_order", F.struct("split_start", F.monotonically_increasing_id())
    )


def parse_csv(lines: DataFrame) -> DataFrame:
    """Parse CSV lines that have ``line_order``.

    A file with duplicate header names yields only its header row, marked as rejected. Headers are
    joined to the data lines, so the splits of a large file are parsed in parallel.
    """
    headers = (
        lines.groupBy("file_name")
        .agg(F.min(F.struct("line_order", "line")).alias("header"))
        .select(
            "file_name",
            F.col("header.line_order").alias("header_order"),
            F.transform(F.split("header.line", ","), field_name).alias("names"),
        )
        .withColumn(
            "refusal", F.expr(f"if({_HAS_DUPLICATE_NAMES}, 'colliding_names', NULL)")
        )
    )
    lines_to_parse = join_summary(lines, headers, ["file_name"]).filter(
        "if(refusal IS NULL, line_order != header_order, line_order = header_order)"
    )
    return _cast_fields(lines_to_parse.withColumn("fields", F.split("line", ",")))


def parse_json(lines: DataFrame) -> DataFrame:
    """Parse JSON lines, rejecting any that is not exactly one object with unique keys."""
    # from_json ignores anything after the first value, so wrap the line in an array that ends with
    # a sentinel. The parser reaches the sentinel only if the line is exactly one value, and the
    # line cannot spoof it because it contains the line's own hash.
    sentinel = "string(xxhash64(line))"
    wrapped = F.expr(f"""'[' || line || ',{{"seal":"' || {sentinel} || '"}}]'""")
    objects = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    is_object = (
        f"size(objects) = 2 AND objects[0] IS NOT NULL AND objects[1].seal = {sentinel}"
    )
    entries_df = lines.withColumn("objects", objects).withColumn(
        "entries", F.expr(f"if({is_object}, objects[0], NULL)")
    )
    reject_reason = f"""CASE
        WHEN entries IS NULL THEN 'not_an_object'
        WHEN {_HAS_DUPLICATE_NAMES} THEN 'colliding_names'
    END"""
    fields_df = entries_df.withColumns(
        {
            "names": F.transform(F.map_keys("entries"), field_name),
            "fields": F.map_values("entries"),
        }
    )
    return _cast_fields(fields_df.withColumn("refusal", F.expr(reject_reason)))


def parse_downloads(lines: DataFrame, formats: tuple[str, ...] = FORMATS) -> DataFrame:
    """Parse lines that have ``line_order``, choosing the parser by file extension.

    A file with an invalid name yields a single rejected row.
    """
    parsers = {"csv": parse_csv, "json": parse_json}
    has_valid_name = F.array_min(
        F.array(*map(F.isnotnull, _parse_file_name().values()))
    )
    valid_lines = lines.filter(has_valid_name)
    invalid_files = lines.filter(~has_valid_name).select("file_name").distinct()
    parsed_dfs = (
        parsers[fmt](valid_lines.filter(F.col("file_name").endswith(f".{fmt}")))
        for fmt in formats
    )
    return union_all(
        [*parsed_dfs, invalid_files.withColumn("refusal", F.lit("bad_file_name"))]
    )


def filter_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted bars, with nulls for missing or unparseable values."""
    return parsed_df.filter("refusal IS NULL").drop("refusal", "line")


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines and headers with their source file and rejection reason."""
    rejected_df = parsed_df.filter("refusal IS NOT NULL")
    return rejected_df.selectExpr("file_id", "file_name", "refusal AS reason", "line")


def _cast_fields(df: DataFrame) -> DataFrame:
    def get_raw_field(name: str) -> Column:
        return F.expr(f"get(fields, int(array_position(names, '{name}')) - 1)")

    raw_fields_df = df.withColumns(
        {name: get_raw_field(name) for name in FIELD_PARSERS}
    )
    typed_columns = (
        parser(F.col(name)).alias(name) for name, parser in FIELD_PARSERS.items()
    )
    rejected_line = F.expr("if(refusal IS NULL, NULL, line) AS line")
    metadata_columns = (
        column.alias(name) for name, column in _parse_file_name().items()
    )
    return raw_fields_df.select(
        "file_name", *metadata_columns, *typed_columns, "refusal", rejected_line
    )
