"""Window specifications over each symbol's daily bars.

Frames count rows, not calendar days. Use them on tables with one row per symbol and date, where
partition size is bounded: a century of bars is under 37,000 rows, regardless of table size or how
often the symbol was downloaded. Do not use them on the raw log, where partitions are unbounded.
"""

from pyspark.sql import Window, WindowSpec

BY_DATE = "PARTITION BY symbol ORDER BY date"
"""SQL equivalent of ``date_ordered_window``."""


def symbol_window() -> WindowSpec:
    """Return an unordered window partitioned by symbol."""
    return Window.partitionBy("symbol")


def date_ordered_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending date."""
    return symbol_window().orderBy("date")


def trailing_window(num_bars: int) -> WindowSpec:
    """Return a window over the last ``num_bars`` bars, including the current row."""
    return date_ordered_window().rowsBetween(1 - num_bars, Window.currentRow)


def preceding_window(num_bars: int) -> WindowSpec:
    """Return a window over the previous ``num_bars`` bars, excluding the current row."""
    return date_ordered_window().rowsBetween(-num_bars, -1)


def expanding_window() -> WindowSpec:
    """Return a window over all bars up to and including the current row."""
    return date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
