"""Reconciliation of bars against a second source of data for the same dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import to_utc_date
from quotemill.functions.numbers import is_finite
from quotemill.functions.rules import first_matching_label
from quotemill.operators import clean, resample
from quotemill.schemas import BAR_KEY, DAILY_INTERVAL

# Differences in adjusted close within this relative tolerance are treated as rounding error.
ADJUSTMENT_TOLERANCE = 0.001

# Intraday bars may cover only part of a day, so they conflict only if they exceed the daily bar.
INTRADAY_RULES = (
    ("no_daily_bar", "daily_volume IS NULL"),
    ("high_exceeded", "high > daily_high"),
    ("low_exceeded", "low < daily_low"),
    ("volume_exceeded", "volume > daily_volume"),
)


def stale_adjustments(source_df: DataFrame, bars: DataFrame) -> DataFrame:
    """Find symbols that need a full reload because their adjusted closes miss a split or dividend.

    A corporate action restates a symbol's whole history at the source, but an incremental load
    fetches only the last week. It is detected on dates where the close matches the stored value but
    the adjusted close does not. Returns the latest such date, the ratio of source to stored
    adjusted close, and the number of stored bars with an adjusted close up to that date.
    """
    source_prices = source_df.filter(
        (F.col("source_interval") == DAILY_INTERVAL) & is_finite("adj_close")
    ).select(
        "symbol",
        to_utc_date("date").alias("date"),
        "close",
        F.col("adj_close").alias("offered"),
    )
    restatements = (
        source_prices.distinct()
        .join(bars, [*BAR_KEY, "close"])
        .withColumn("ratio", F.try_divide("offered", "adj_close"))
        .filter(f"ratio > 0 AND abs(ratio - 1) > {ADJUSTMENT_TOLERANCE}")
        .groupBy("symbol")
        .agg(
            F.expr(
                "max(struct(date AS restated_date, ratio AS adjustment_ratio)) AS latest"
            )
        )
        .select("symbol", "latest.*")
    )
    return (
        bars.join(restatements, "symbol")
        .filter("date <= restated_date")
        .groupBy(*restatements.columns)
        .agg(F.count("adj_close").alias("stale_bars"))
    )


def reconcile_intraday_with_daily(raw: DataFrame) -> DataFrame:
    """Compare resampled intraday bars with the log's daily bars, labelling the first conflict."""
    resampled_df = resample.intraday_to_daily(raw).drop("open", "close")
    daily_df = clean.get_latest_valid_versions(clean.classify_log(raw)).selectExpr(
        *BAR_KEY, "high AS daily_high", "low AS daily_low", "volume AS daily_volume"
    )
    joined_df = resampled_df.join(daily_df, list(BAR_KEY), "left")
    return joined_df.withColumn("conflict", first_matching_label(INTRADAY_RULES))
