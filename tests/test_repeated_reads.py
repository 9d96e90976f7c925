"""Tests that jobs avoid redundant table scans and handle edge-case rows correctly."""

import pytest
from pyspark.sql import functions as F
from quotemill.operators import indicators, merge
from quotemill.sources import catalog
from quotemill.sources.scratch import cached
from tests.support.builders import (
    parse_utc,
    bar_rows,
    make_bars_df,
    collect_column,
    random_walk,
)
from tests.support.compare import assert_dataframes_equal

EARLIER = parse_utc("2024-01-01")
LATER = parse_utc("2024-02-01")
NEWLY_INGESTED = {"ingestion_ts": LATER}


def previously_ingested_bars(count: int, symbol: str | None = "AAA") -> list[dict]:
    return [
        bar | {"ingestion_ts": EARLIER}
        for bar in bar_rows(random_walk(count, 1), symbol)
    ]


def spy_on_shuffle_counts(monkeypatch, module) -> list:
    """Record the supplied and actual row counts of each ``bounded_shuffle`` call in a module."""
    original_shuffle = module.bounded_shuffle
    counts = []

    def shuffle_spy(df, key, count=None, **kwargs):
        counts.append((count, df.count()))
        return original_shuffle(df, key, count, **kwargs)

    monkeypatch.setattr(module, "bounded_shuffle", shuffle_spy)
    return counts


def test_affected_indicators_keep_duplicate_bars_and_drop_null_symbols(spark):
    bars_df = make_bars_df(
        spark, previously_ingested_bars(2) * 2, previously_ingested_bars(2, None)
    )
    assert (
        collect_column(
            indicators.compute_affected_indicators(bars_df, F.lit(True)), "symbol"
        )
        == ["AAA"] * 4
    )


def test_upsert_skips_row_comparison_when_timestamp_is_newer(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        merge, "effective_rows", lambda *_: pytest.fail("Rows were compared")
    )
    table, (first, second) = warehouse.table(
        catalog.DAILY_BARS
    ), previously_ingested_bars(2)
    table.overwrite(make_bars_df(spark, [first | {"ingestion_ts": None}, second]))
    table.upsert(make_bars_df(spark, [first | NEWLY_INGESTED]), stamp="ingestion_ts")
    assert_dataframes_equal(
        table.read(), make_bars_df(spark, [first | NEWLY_INGESTED, second])
    )


def test_upsert_keeps_source_row_regardless_of_timestamp(spark, warehouse):
    table, (bar,) = warehouse.table(catalog.DAILY_BARS), previously_ingested_bars(1)
    for volume, ingestion_ts in enumerate([LATER, LATER, EARLIER, None, EARLIER]):
        source_df = make_bars_df(
            spark, [bar | {"volume": volume, "ingestion_ts": ingestion_ts}]
        )
        table.upsert(source_df, stamp="ingestion_ts")
        assert collect_column(table.read(), "volume") == [volume]
    files_before = set(table.files().collect())
    table.upsert(source_df, stamp="ingestion_ts")
    assert set(table.files().collect()) == files_before


def test_upsert_reuses_caller_cache_without_unpersisting(spark, warehouse, monkeypatch):
    table = warehouse.table(catalog.DAILY_BARS)
    with cached(
        make_bars_df(spark, previously_ingested_bars(2)).withColumn(
            "volume", F.lit("7")
        )
    ) as cached_df:
        monkeypatch.setattr(
            type(cached_df), "persist", lambda *_: pytest.fail("Rows were cached again")
        )
        table.upsert(cached_df)
        assert cached_df.is_cached
    assert collect_column(table.read(), "volume") == [7, 7]
