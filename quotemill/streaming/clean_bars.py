"""Streaming jobs over clean bars, which may arrive out of order and be restated later."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.numbers import percent_change
from quotemill.functions.windows import date_ordered_window
from quotemill.operators import indicators
from quotemill.operators.accuracy import score_forecasts
from quotemill.operators.merge import get_latest_per_key
from quotemill.schemas import BAR_KEY, INDICATOR_COLUMNS
from quotemill.sources import catalog
from quotemill.sources.scratch import written_out
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import StreamRunner

ALERT_THRESHOLD_PCT = 10.0
# Prevents floating-point error from triggering an alert on a move exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


def upsert_latest_indicators(
    warehouse: Warehouse, bars: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Upsert the indicators for each symbol's latest bar.

    Each row also stores the bars in the longest indicator window, to avoid rereading history.
    """
    table = warehouse.table(catalog.LATEST_INDICATORS).create()
    bar_cols = ("date", "ingestion_ts", "close", "volume")

    def process_batch(batch_df: DataFrame, _: str) -> None:
        merged_df = _merge_batch(
            table.read().selectExpr("symbol", "inline(recent_bars)"), batch_df
        )
        recent_df = indicators.get_latest_bars(merged_df, indicators.LONG_WINDOW)
        latest_aggs = (
            F.max_by(name, "date").alias(name)
            for name in ("date", "close", *INDICATOR_COLUMNS)
        )
        recent_bars_agg = F.sort_array(F.collect_list(F.struct(*bar_cols))).alias(
            "recent_bars"
        )
        table.upsert(
            indicators.daily_indicators(recent_df)
            .groupBy("symbol")
            .agg(*latest_aggs, recent_bars_agg)
        )

    return runner.for_each_batch(bars.select("symbol", *bar_cols), process_batch)


def upsert_price_alerts(
    warehouse: Warehouse,
    bars: DataFrame,
    runner: StreamRunner,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
) -> StreamingQuery:
    """Upsert an alert for each daily price move that exceeds the threshold.

    A late bar changes the next bar's return, so that bar's alert is updated or marked
    ``withdrawn``. Closes are stored by symbol and year. Each batch reads the affected years in
    full, but only the first and last close of other years, which may be adjacent to an incoming bar.
    """
    closes_table = warehouse.table(catalog.YEARLY_CLOSES).create()
    alerts_table = warehouse.table(catalog.PRICE_ALERTS).create()

    def process_batch(batch_df: DataFrame, _: str) -> None:
        years = closes_table.spec.partitions_of(batch_df)
        if not years:
            return
        is_affected = F.col("year").isin(years)
        existing_df = closes_table.read()
        full_years_df = existing_df.filter(is_affected).selectExpr(
            "symbol", "year", "inline(closes)"
        )
        boundary_df = existing_df.filter(~is_affected).selectExpr(
            "symbol", "year", "inline(outer_closes)"
        )
        closes_df = _merge_batch(full_years_df.unionByName(boundary_df), batch_df)
        with written_out(
            _summarize_affected_years(closes_df, is_affected, threshold_pct)
        ) as summary_df:
            alerts_df = alerts_table.read().filter(
                F.col("date") >= date(min(years), 1, 1)
            )
            alerts_table.upsert(_compute_alert_changes(summary_df, alerts_df))
            closes_table.upsert(summary_df.filter(is_affected))

    bars_with_year = bars.selectExpr(
        "symbol", "year(date) AS year", "date", "ingestion_ts", "close"
    )
    return runner.for_each_batch(bars_with_year, process_batch)


def _merge_batch(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the latest version of each existing or incoming bar for the symbols in the batch."""
    matched_df = existing_df.join(
        batch_df.select("symbol").distinct(), "symbol", "left_semi"
    )
    return get_latest_per_key(
        matched_df.unionByName(batch_df), BAR_KEY, ["ingestion_ts"]
    )


def _summarize_affected_years(
    closes_df: DataFrame, is_affected: Column, threshold_pct: float
) -> DataFrame:
    """Collect the affected closes, the next close and their large moves by symbol and year."""
    lag_cols = {
        "previous_date": F.lag("date").over(date_ordered_window()),
        "previous_close": F.lag("close").over(date_ordered_window()),
        "follows_touched": F.lag(is_affected).over(date_ordered_window()),
    }
    exceeds_threshold = F.abs("daily_return_pct") - threshold_pct > _ROUNDING_TOLERANCE
    price_move = F.struct(
        "date", "previous_date", "close", "previous_close", "daily_return_pct"
    )
    return (
        closes_df.withColumns(lag_cols)
        .filter(is_affected | F.col("follows_touched"))
        .withColumn("daily_return_pct", percent_change("close", "previous_close"))
        .groupBy("symbol", "year")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(date, ingestion_ts, close))) AS closes"
            ),
            F.collect_list(F.when(exceeds_threshold, price_move)).alias("large_moves"),
        )
        .selectExpr("*", "array(closes[0], element_at(closes, -1)) AS outer_closes")
    )


def _compute_alert_changes(summary_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Return alerts for large moves, plus withdrawals for affected bars that no longer qualify."""
    active_df = summary_df.selectExpr(
        "symbol", "inline(large_moves)", "false AS withdrawn"
    )
    within_threshold_df = summary_df.selectExpr(
        "symbol", "explode(array_except(closes.date, large_moves.date)) date"
    )
    withdrawn_df = alerts_df.filter("NOT withdrawn").join(
        within_threshold_df, list(BAR_KEY)
    )
    return active_df.unionByName(withdrawn_df.withColumn("withdrawn", F.lit(True)))


def upsert_forecast_scores(
    warehouse: Warehouse, bars: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Score forecasts against incoming closes; a restated close replaces the earlier scores.

    Each batch reads the current forecast history, pruned to the months that its bars cover.
    """
    scores_table = warehouse.table(catalog.FORECAST_SCORES).create()

    def score_batch(batch_df: DataFrame, _: str) -> None:
        history_table = warehouse.table(catalog.FORECAST_HISTORY)
        months = history_table.spec.partitions_of(
            batch_df.selectExpr("date AS forecast_date")
        )
        closes_df = get_latest_per_key(batch_df, BAR_KEY, ["ingestion_ts"])
        scores_df = score_forecasts(
            history_table.read(months), closes_df, "ingestion_ts"
        )
        scores_table.upsert(scores_df, version=F.struct("ingestion_ts", "actual_close"))

    return runner.for_each_batch(
        bars.select(*BAR_KEY, "close", "ingestion_ts"), score_batch
    )
