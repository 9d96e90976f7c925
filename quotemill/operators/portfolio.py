"""An equal-weight portfolio of all symbols, used as a market benchmark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.windows import date_ordered_window
from quotemill.operators.sessions import only_sessions

START_VALUE = 100.0


def compute_equal_weight_portfolio(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute holdings, return, value and drawdown for each trading session with any holdings.

    Only positive adjusted closes on trading sessions count as prices. A symbol is held from after
    its first price through its last, and the portfolio is rebalanced every session with no
    transaction costs. A holding with no price has a return of 0, so a move across a gap counts
    once. Bars are aggregated by date first, so the single-partition windows process only one row
    per session.
    """
    returns = only_sessions(bars.filter("adj_close > 0"), holidays).select(
        "date",
        (F.col("adj_close") / F.lag("adj_close").over(date_ordered_window()) - 1).alias(
            "change"
        ),
        F.lead("date").over(date_ordered_window()).alias("next_date"),
    )
    daily_totals = returns.groupBy("date").agg(
        F.count("change").alias("priced"),
        F.coalesce(F.sum("change"), F.lit(0.0)).alias("changes"),
        (F.count("next_date") - F.count("change")).alias("bought_less_sold"),
    )
    date_window = Window.orderBy("date")
    fill_start_date = F.coalesce(F.date_add(F.lag("date").over(date_window), 1), "date")
    holdings = F.sum("bought_less_sold").over(date_window) - F.col("bought_less_sold")
    # Fill date gaps: expand each priced day to cover the preceding days with no prices at all.
    gap_filled_df = (
        daily_totals.withColumns({"holdings": holdings, "since": fill_start_date})
        .filter("holdings > 0")
        .withColumn(
            "day", F.explode(F.sequence(F.unix_date("since"), F.unix_date("date")))
        )
        .selectExpr(
            "date_from_unix_date(day) AS date",
            "holdings",
            "holdings - if(day = unix_date(date), priced, 0) AS unpriced_holdings",
            "if(day = unix_date(date), 100 * changes / holdings, 0) AS return_pct",
        )
    )
    portfolio_value = START_VALUE * F.product(1 + F.col("return_pct") / 100).over(
        date_window
    )
    running_peak = F.greatest(
        F.max("portfolio_value").over(date_window), F.lit(START_VALUE)
    )
    portfolio_df = only_sessions(gap_filled_df, holidays).withColumn(
        "portfolio_value", portfolio_value
    )
    return portfolio_df.withColumn(
        "drawdown_pct", (F.col("portfolio_value") / running_peak - 1) * 100
    )
