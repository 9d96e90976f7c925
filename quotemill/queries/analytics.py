"""Queries for technical indicators and resampled bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import indicators, portfolio, resample
from quotemill.operators.layout import bounded_shuffle
from quotemill.operators.selection import Symbols, filter_symbols
from quotemill.plans import analytics, consumers
from quotemill.queries.snapshot import load, create_seeded_warehouse
from quotemill.schemas import BAR_KEY, INDICATOR_COLUMNS
from quotemill.sources import catalog


def build_daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the table of returns, moving averages, average volume and volatility."""
    return analytics.build_daily_indicators(
        create_seeded_warehouse(spark, data_dir, catalog.DAILY_BARS)
    )


def build_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the table of monthly bars."""
    return analytics.build_monthly_bars(
        create_seeded_warehouse(spark, data_dir, catalog.DAILY_BARS)
    )


def build_technical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the wide table of technical and calendar features."""
    return analytics.build_technical_features(
        create_seeded_warehouse(spark, data_dir, catalog.DAILY_BARS)
    )


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) and its average gain and loss."""
    bars_with_rsi = indicators.with_relative_strength(
        _load_bars_by_symbol(spark, data_dir)
    )
    return bars_with_rsi.select(*BAR_KEY, "avg_gain", "avg_loss", "rsi_14")


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs, MACD line, signal line and histogram."""
    bars_with_macd = indicators.with_macd(_load_bars_by_symbol(spark, data_dir))
    return bars_with_macd.select(
        *BAR_KEY, "ema_12", "ema_26", "macd", "macd_signal", "macd_histogram"
    )


def price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute and percentage change in close over 10 bars."""
    bars_with_momentum = indicators.with_momentum(_load_bars_by_symbol(spark, data_dir))
    return bars_with_momentum.select(
        *BAR_KEY, "close", "momentum_10", "momentum_10_pct"
    )


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 20-bar volume-weighted average price (VWAP)."""
    bars_with_vwap = indicators.with_vwap(_load_bars_by_symbol(spark, data_dir))
    return bars_with_vwap.select(*BAR_KEY, "typical_price", "volume_20", "vwap_20")


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a symbol's 20-bar SMA crosses its 50-bar SMA."""
    return indicators.find_moving_average_crossovers(
        _load_bars_by_symbol(spark, data_dir)
    )


def monthly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 10 and bottom 10 symbols by monthly return."""
    return resample.top_movers(
        resample.monthly_bars(load(spark, data_dir, "daily_bars"))
    )


def intraday_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample raw minute and hourly bars to daily bars, separately for each interval."""
    return resample.intraday_to_daily(load(spark, data_dir, "raw_bars"))


def track_equal_weight_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily return, value and drawdown for an equal-weight portfolio of all symbols."""
    return portfolio.compute_equal_weight_portfolio(
        load(spark, data_dir, "daily_bars"), load(spark, data_dir, "holidays")
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily returns across all symbols for each month."""
    return indicators.monthly_return_quantiles(load(spark, data_dir, "daily_bars"))


def query_recent_indicators(
    spark: SparkSession, data_dir: str, count: int = 50, symbols: Symbols = None
) -> DataFrame:
    """Compute daily indicators for each symbol's latest ``count`` bars."""
    bars = filter_symbols(load(spark, data_dir, "daily_bars"), symbols)
    recent_indicators = indicators.compute_recent_indicators(bars, count)
    return recent_indicators.select(*BAR_KEY, "close", "volume", *INDICATOR_COLUMNS)


def query_price_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 1, 1),
    last: date = date(2026, 1, 1),
    symbols: Symbols = None,
) -> DataFrame:
    """Return close, volume and adjusted close for an inclusive date range."""
    warehouse = create_seeded_warehouse(spark, data_dir, catalog.DAILY_BARS)
    return consumers.get_prices_in_range(warehouse, first, last, symbols)


def most_recent_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest clean bars by date, to spot-check the last merge."""
    return consumers.get_latest_clean_bars(
        create_seeded_warehouse(spark, data_dir, catalog.DAILY_BARS)
    )


def _load_bars_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounded_shuffle(load(spark, data_dir, "daily_bars"), ["symbol"])
