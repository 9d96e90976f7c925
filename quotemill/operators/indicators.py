"""Technical indicators over clean daily bars.

All indicators use unadjusted prices and have no look-ahead. They all partition by symbol, so any
number of them can be chained with a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import month_start
from quotemill.functions.numbers import percent_change
from quotemill.functions.windows import (
    date_ordered_window,
    expanding_window,
    trailing_window,
    symbol_window,
)
from quotemill.operators.layout import bounded_shuffle
from quotemill.operators.quantiles import approx_quantiles
from quotemill.operators.selection import get_top_n_per_group
from quotemill.operators.smoothing import (
    with_bar_number,
    with_decayed_sums,
    with_exponential_average,
)
from quotemill.schemas import BAR_KEY, TECHNICAL_FEATURES

SHORT_WINDOW = 20
LONG_WINDOW = 50
# Averages within this relative tolerance are treated as equal, as the gap may be rounding error.
LEVEL_TOLERANCE = 1e-9

_CALENDAR_PARTS = {
    "dow": F.weekday,
    "month": F.month,
    "quarter": F.quarter,
    "year": F.year,
}


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add ``daily_return_pct``, which is null on the first bar and after a zero close."""
    previous_close = F.lag("close").over(date_ordered_window())
    return bars.withColumn("daily_return_pct", percent_change("close", previous_close))


def with_moving_averages(
    bars: DataFrame, windows: Sequence[int] = (SHORT_WINDOW, LONG_WINDOW)
) -> DataFrame:
    """Add ``sma_<n>``, the mean close of the last n bars, allowing partial windows."""
    return bars.withColumns(
        {f"sma_{n}": F.avg("close").over(trailing_window(n)) for n in windows}
    )


def with_average_volume(bars: DataFrame, window: int = SHORT_WINDOW) -> DataFrame:
    """Add ``avg_volume_<window>``, the rolling mean volume, allowing partial windows."""
    return bars.withColumn(
        f"avg_volume_{window}", F.avg("volume").over(trailing_window(window))
    )


def with_volatility(returns: DataFrame, window: int = SHORT_WINDOW) -> DataFrame:
    """Add the rolling sample standard deviation of ``daily_return_pct``, not annualised."""
    stddev = F.stddev_samp("daily_return_pct").over(trailing_window(window))
    return returns.withColumn(f"volatility_{window}d_pct", stddev)


def with_calendar(
    bars: DataFrame, parts: Sequence[str] = tuple(_CALENDAR_PARTS)
) -> DataFrame:
    """Add the requested date parts: ``dow`` (Monday is 0), ``month``, ``quarter`` or ``year``."""
    return bars.withColumns({part: _CALENDAR_PARTS[part]("date") for part in parts})


def with_momentum(bars: DataFrame, period: int = 10) -> DataFrame:
    """Add the absolute and the percentage change of the close over ``period`` bars."""
    lagged_df = bars.withColumn(
        "_base", F.lag("close", period).over(date_ordered_window())
    )
    return lagged_df.withColumns(
        {
            f"momentum_{period}": F.expr("close - _base"),
            f"momentum_{period}_pct": percent_change("close", "_base"),
        }
    ).drop("_base")


def with_vwap(bars: DataFrame, window: int = SHORT_WINDOW) -> DataFrame:
    """Add the typical price, rolling volume and rolling volume-weighted average price (VWAP)."""
    turnover = F.sum(F.expr("typical_price * volume")).over(trailing_window(window))
    return (
        bars.withColumn("typical_price", F.expr("(high + low + close) / 3"))
        .withColumn(f"volume_{window}", F.sum("volume").over(trailing_window(window)))
        .withColumn(f"vwap_{window}", F.try_divide(turnover, f"volume_{window}"))
    )


def with_relative_strength(bars: DataFrame, period: int = 14) -> DataFrame:
    """Add Wilder's ``avg_gain``, ``avg_loss`` and relative strength index ``rsi_<period>``.

    The averages are seeded with the simple mean of the first ``period`` changes, and are null
    until then.
    """
    seed_bar = period + 1
    changes_df = with_bar_number(bars).withColumn(
        "_change", F.col("close") - F.lag("close").over(date_ordered_window())
    )
    bar_number = F.col("bar_number")

    def build_term(move: Column) -> Column:
        seed = F.sum(move).over(expanding_window())
        return (
            F.when(bar_number > seed_bar, move)
            .when(bar_number == seed_bar, seed)
            .otherwise(0.0)
            / period
        )

    move_exprs = {
        "avg_gain": "greatest(_change, 0D)",
        "avg_loss": "greatest(0 - _change, 0D)",
    }
    terms_df = changes_df.withColumns(
        {name: build_term(F.expr(move)) for name, move in move_exprs.items()}
    )
    smoothed_df = with_decayed_sums(
        terms_df, {name: F.col(name) for name in move_exprs}, 1 - 1 / period
    )
    return (
        smoothed_df.withColumns(
            {name: F.when(bar_number >= seed_bar, F.col(name)) for name in move_exprs}
        )
        .withColumn(
            f"rsi_{period}", F.expr("100 * try_divide(avg_gain, avg_gain + avg_loss)")
        )
        .drop("bar_number", "_change")
    )


def with_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Add the fast and slow EMAs, their difference ``macd``, and its signal line and histogram."""
    df = with_bar_number(bars)
    for span in (fast, slow):
        df = with_exponential_average(df, f"ema_{span}", "close", span)
    df = df.withColumn("macd", F.expr(f"ema_{fast} - ema_{slow}"))
    df = with_exponential_average(df, "macd_signal", "macd", signal)
    return df.withColumn("macd_histogram", F.expr("macd - macd_signal")).drop(
        "bar_number"
    )


def daily_indicators(bars: DataFrame) -> DataFrame:
    """Add the daily return, moving averages, average volume, volatility, year and month."""
    averages_df = with_average_volume(with_moving_averages(with_daily_return(bars)))
    return with_calendar(with_volatility(averages_df), ["year", "month"])


def technical_features(bars: DataFrame) -> DataFrame:
    """Compute RSI, MACD, momentum, VWAP and calendar features for each bar."""
    features = with_macd(with_relative_strength(with_vwap(with_momentum(bars))))
    return with_calendar(features).select(*TECHNICAL_FEATURES.names)


def get_latest_bars(bars: DataFrame, n: int, position: str | None = None) -> DataFrame:
    """Return the latest ``n`` bars per symbol, ranked newest first in ``position`` if given."""
    return get_top_n_per_group(bars, ["symbol"], [F.desc("date")], n, position)


def compute_recent_indicators(bars: DataFrame, n: int = 50) -> DataFrame:
    """Compute daily indicators for each symbol's latest ``n`` bars, using minimal lookback."""
    lookback_df = get_latest_bars(bars, n + LONG_WINDOW - 1, position="_age")
    return daily_indicators(lookback_df).filter(F.col("_age") <= n).drop("_age")


def compute_affected_indicators(
    bars: DataFrame, is_changed: Column, row_count: int | None = None
) -> DataFrame:
    """Recompute daily indicators for changed bars and all bars whose windows include one.

    Only bars within one window length of a changed bar go through the rolling aggregations. All
    bars with a non-null symbol are shuffled, so filter out symbols known to be unchanged first.
    Pass the number of bars as ``row_count`` to avoid a count action.
    """
    lookback = LONG_WINDOW - 1
    partitioned_df = bounded_shuffle(
        bars.filter("symbol IS NOT NULL"), ["symbol"], row_count
    )
    counted_df = partitioned_df.withColumn(
        "_fresh", F.count_if(is_changed).over(expanding_window())
    )
    count_before_window = F.lag("_fresh", LONG_WINDOW, 0).over(date_ordered_window())
    symbol_total = F.max("_fresh").over(symbol_window())
    lookahead_count = F.coalesce(
        F.lead("_fresh", lookback).over(date_ordered_window()), symbol_total
    )
    flagged_df = counted_df.withColumns(
        {
            "_affected": F.col("_fresh") > count_before_window,
            "_needed": lookahead_count > count_before_window,
        }
    )
    recomputed_df = daily_indicators(flagged_df.filter("_needed")).filter("_affected")
    return recomputed_df.drop("_fresh", "_affected", "_needed")


def find_moving_average_crossovers(
    bars: DataFrame, short_window: int = SHORT_WINDOW, long_window: int = LONG_WINDOW
) -> DataFrame:
    """Find bars where the short SMA crosses the long SMA, once the long window is full."""
    short_col = f"sma_{short_window}"
    long_col = f"sma_{long_window}"
    averages_df = with_moving_averages(
        with_bar_number(bars), [short_window, long_window]
    )
    return (
        averages_df.filter(f"bar_number >= {long_window}")
        .filter(f"abs({short_col} - {long_col}) > {LEVEL_TOLERANCE} * abs({long_col})")
        .withColumn("direction", F.expr(f"if({short_col} > {long_col}, 'up', 'down')"))
        .withColumn("_previous", F.lag("direction").over(date_ordered_window()))
        .filter("direction != _previous")
        .select(*BAR_KEY, "direction", "close", short_col, long_col)
    )


def monthly_return_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate the 5%, 50% and 95% quantiles of daily returns per month, across all symbols."""
    returns = with_daily_return(bars).withColumn("month_start", month_start("date"))
    quantiles = {"q05": 0.05, "q50": 0.5, "q95": 0.95}
    return approx_quantiles(
        returns, "month_start", "daily_return_pct", quantiles, "return_count"
    )
