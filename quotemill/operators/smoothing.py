"""Exponential smoothing expressed as cumulative sums, which Spark windows compute in one pass.

The recurrence ``s[t] = decay * s[t - 1] + term[t]`` unrolls to
``s[t] = decay ** t * sum(term[i] / decay ** i for i <= t)``. The scaled terms are unbounded, so
the sum is reset for each block of bars to avoid overflow, and each block carries forward the
previous block's final sum. Older blocks are ignored, having decayed by over 200 orders of magnitude.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.windows import date_ordered_window

MAX_SCALE_FACTOR = 1e200


def with_bar_number(bars: DataFrame) -> DataFrame:
    """Add ``bar_number``, a 1-based row number per symbol in date order."""
    return bars.withColumn("bar_number", F.row_number().over(date_ordered_window()))


def with_decayed_sums(
    numbered_bars: DataFrame, terms: Mapping[str, Column], decay: float
) -> DataFrame:
    """Add a column for each named term, computed as ``s[t] = decay * s[t - 1] + term[t]``."""
    if decay == 0:
        return numbered_bars.withColumns(dict(terms))
    block_size = int(math.log(MAX_SCALE_FACTOR) / -math.log(decay))
    block_window = Window.partitionBy("symbol", "_block").orderBy("date")
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Blocks are already in date order; ordering by _block too lets both windows share one sort.
    preceding_window = Window.partitionBy("symbol").orderBy("_block", "date")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    scale = F.col("_shrink")
    block_sums = numbered_bars.selectExpr(
        "*",
        f"(bar_number - 1) div {block_size} AS _block",
        f"pow({decay!r}D, (bar_number - 1) % {block_size}) AS _shrink",
    ).withColumns(
        {
            name: F.sum(term / scale).over(block_window) * scale
            for name, term in terms.items()
        }
    )

    def add_carry(name: str) -> Column:
        block_end_sum = F.expr(f"if(bar_number % {block_size} = 0, {name}, NULL)")
        carry = F.last(block_end_sum, ignorenulls=True).over(preceding_window)
        return F.col(name) + F.coalesce(carry, F.lit(0.0)) * scale * decay

    return block_sums.withColumns({name: add_carry(name) for name in terms}).drop(
        "_block", "_shrink"
    )


def with_exponential_average(
    numbered_bars: DataFrame, output_col: str, input_col: str, span: int
) -> DataFrame:
    """Add an exponential moving average (``alpha = 2 / (span + 1)``) seeded with the first value."""
    alpha = 2 / (span + 1)
    term = F.expr(f"if(bar_number = 1, {input_col}, {alpha!r}D * {input_col})")
    return with_decayed_sums(numbered_bars, {output_col: term}, 1 - alpha)
