"""Strict parsers for headers and values in downloaded text files.

Spark casts accept strings that are invalid in a price feed (``NaN``, ``1f``, ``2024-1``), so each
parser validates the format first. Malformed values become null and are caught by downstream
quality rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.numbers import finite_or_null

WHITESPACE = " \t\r\n\f\v"
LEVEL_SEPARATOR = "|"

_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER = r"^\s*[+-]?\d+\s*$"
_DATE_AND_OPTIONAL_TIME = r"^\s*(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\s*$"
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def field_name(header: Column) -> Column:
    """Normalise a header: ``" Adj Close|ABC"`` becomes ``adj_close``."""
    first_level = F.substring_index(header, LEVEL_SEPARATOR, 1)
    return F.replace(F.lower(trim_whitespace(first_level)), F.lit(" "), F.lit("_"))


def read_price(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def read_volume(text: Column) -> Column:
    """Parse a string of digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def read_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp."""
    with_time = F.substring(
        F.concat(trim_whitespace(text), F.lit(" 00:00:00")), 1, _TIMESTAMP_LENGTH
    )
    timestamp = F.concat(with_time, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(_DATE_AND_OPTIONAL_TIME), timestamp)
