"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY))


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * SECONDS_PER_DAY)


def month_start(date_col: Column | str) -> Column:
    """Return midnight UTC on the first day of a date's month."""
    return utc_midnight(F.trunc(date_col, "month"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a date or timestamp string, assuming UTC if it has no time zone; null if invalid."""
    trimmed = F.trim(text)
    candidates = (
        F.concat(trimmed, F.lit(suffix)) for suffix in (" 00:00:00Z", "Z", "")
    )
    return F.coalesce(*(candidate.try_cast("timestamp") for candidate in candidates))


def is_weekday(date_col: Column | str) -> Column:
    """Return whether a date falls on Monday to Friday."""
    return F.weekday(date_col) < 5


def count_weekdays_before(date_col: Column | str) -> Column:
    """Return a cumulative weekday count; subtract two counts to get the weekdays between dates."""
    # The Unix epoch was a Thursday, so offset by three days to align weeks to Monday.
    whole_weeks = F.floor((F.unix_date(date_col) + 3) / 7)
    return whole_weeks * 5 + F.least(F.weekday(date_col), F.lit(5))
