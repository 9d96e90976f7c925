"""Check that partition sizes stay bounded as tables grow and that unnecessary shuffles are avoided."""

import pytest
from pyspark.sql import functions as F

from quotemill.operators import indicators, layout, merge
from quotemill.queries.analytics import macd_lines
from quotemill.sources import catalog
from tests.support.builders import (
    parse_utc,
    bar_rows,
    make_bars_df,
    collect_column,
    random_walk,
)
from tests.support.compare import assert_dataframes_equal
from tests.test_scaling import get_final_plan

SYMBOLS, BARS, ROWS_PER_TASK = 60, 20, 100


@pytest.fixture
def many_symbols(spark, monkeypatch):
    """Return one month of bars for enough symbols to far exceed the target rows per task."""
    monkeypatch.setattr(layout, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    return make_bars_df(
        spark, *(bar_rows(random_walk(BARS, n), f"S{n}") for n in range(SYMBOLS))
    )


def max_rows_per_file(table) -> int:
    grouped_by_file = table.spark.table(table.name).groupBy("_metadata.file_path")
    return max(collect_column(grouped_by_file.count(), "count"))


def test_upsert_merges_in_bounded_partitions(warehouse, many_symbols):
    table = warehouse.table(catalog.DAILY_BARS)
    table.overwrite(many_symbols.filter("symbol != 'S0'"))
    table.upsert(many_symbols.filter("symbol = 'S0'"))
    assert_dataframes_equal(table.read(), many_symbols)
    assert max_rows_per_file(table) <= 2 * ROWS_PER_TASK


def test_macd_sorts_once_per_moving_average_in_bounded_partitions(
    spark, many_symbols, tmp_path
):
    many_symbols.write.parquet(f"{tmp_path}/daily_bars.parquet")
    macd_df = macd_lines(spark, str(tmp_path))
    assert get_final_plan(macd_df).count("Sort [") == 1 + 3
    assert (
        max(collect_column(macd_df.groupBy(F.spark_partition_id()).count(), "count"))
        <= 3 * ROWS_PER_TASK
    )


def test_upsert_skips_join_when_updates_are_newer_than_all_stored_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        merge, "effective_rows", lambda *_: pytest.fail("Rows were compared")
    )
    table, (bar,) = warehouse.table(catalog.DAILY_BARS), bar_rows([1])
    for close, ingestion_date in ((1.0, "2024-01-01"), (2.0, "2024-01-08")):
        table.upsert(
            make_bars_df(
                spark,
                [bar | {"close": close, "ingestion_ts": parse_utc(ingestion_date)}],
            ),
            "ingestion_ts",
        )
    assert collect_column(table.read(), "close") == [2]


def test_upsert_rewrites_no_files_when_stored_row_has_null_version(spark, warehouse):
    table, (first_bar, second_bar) = warehouse.table(catalog.DAILY_BARS), bar_rows(
        [1, 2]
    )
    stored_rows = [
        first_bar | {"ingestion_ts": None},
        second_bar | {"ingestion_ts": parse_utc("2024-01-01")},
    ]
    table.overwrite(make_bars_df(spark, stored_rows))
    files_before = set(table.files().collect())
    table.upsert(
        make_bars_df(spark, [first_bar | {"ingestion_ts": parse_utc("2024-01-08")}]),
        "ingestion_ts",
    )
    assert set(table.files().collect()) == files_before


def test_indicator_refresh_and_change_detection_use_bounded_partitions(many_symbols):
    refreshed_df = indicators.compute_affected_indicators(
        many_symbols, F.col("close") > 0
    )
    restated_df = many_symbols.withColumn("close", F.col("close") + 1).coalesce(1)
    for df in (
        refreshed_df,
        merge.effective_rows(many_symbols, restated_df, ["symbol", "date"]),
    ):
        partition_sizes = collect_column(
            df.groupBy(F.spark_partition_id()).count(), "count"
        )
        assert (
            sum(partition_sizes) == SYMBOLS * BARS
            and max(partition_sizes) <= 3 * ROWS_PER_TASK
        )


def test_change_detection_ignores_unchanged_rows_with_null_keys(spark):
    bars_df = make_bars_df(spark, bar_rows([1, 2], symbol=None))
    assert merge.effective_rows(bars_df, bars_df, ["symbol", "date"]).count() == 0


def test_deduplication_hash_partitions_by_key_columns(many_symbols):
    latest_df = merge.get_latest_per_key(
        many_symbols, ["symbol", "date"], ["ingestion_ts"]
    )
    assert "Exchange hashpartitioning(symbol#" in get_final_plan(latest_df)
