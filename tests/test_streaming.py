"""Test streaming job recovery from a failure between a micro-batch write and its checkpoint commit."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from quotemill import schemas
from quotemill.operators import indicators
from quotemill.sources import catalog, feeds, landing
from quotemill.sources.tables import Table
from quotemill.streaming import clean_bars, raw_log
from quotemill.streaming.runner import StreamRunner
from tests.support.builders import (
    make_arrow_table,
    parse_utc,
    bar_rows,
    make_bars_df,
    collect_column,
    random_walk,
    raw_row,
)
from tests.support.compare import assert_dataframes_equal
from tests.support.faults import match_table, stop_at

LATER = parse_utc("2024-02-01")


@pytest.fixture
def run_interrupted(warehouse, tmp_path):
    """Interrupt a job right after its second write to ``table_spec``, then restart and run it to completion."""

    def run_with_restart(job, stream_df, table_spec):
        runner = StreamRunner(str(tmp_path / "checkpoint"))
        write_method = "upsert" if table_spec.key else "append"
        with stop_at(
            Table, write_method, call=2, after=True, when=match_table(table_spec)
        ):
            job(warehouse, stream_df, runner).awaitTermination()
        job(warehouse, stream_df, runner).awaitTermination()
        return warehouse.read(table_spec)

    return run_with_restart


@pytest.fixture
def stream_of(spark, tmp_path):
    """Return a factory for streams that emit each list of rows as one micro-batch, in order."""

    def make_stream(schema, *batches):
        (tmp_path / "feed").mkdir()
        for batch_id, rows in enumerate(batches):
            path = tmp_path / "feed" / f"{batch_id}.parquet"
            pq.write_table(make_arrow_table(schema, rows), path)
            os.utime(path, (batch_id + 1, batch_id + 1))
        return feeds.read_parquet_stream(
            spark, str(tmp_path / "feed"), schema, files_per_batch=1
        )

    return make_stream


def test_landed_files_are_ingested_exactly_once(spark, tmp_path, run_interrupted):
    (tmp_path / "landing").mkdir()
    for file_id in range(3):
        (tmp_path / "landing" / f"{file_id},0,1d,AAA.csv").write_text("Close\n1\n1\n")
    lines_df = landing.stream_lines(spark, str(tmp_path / "landing"), files_per_batch=1)
    raw_df = run_interrupted(raw_log.ingest_landed_lines, lines_df, catalog.RAW_BARS)
    assert collect_column(raw_df, "file_id") == [0, 0, 1, 1, 2, 2]


def test_late_file_with_old_modification_time_is_not_skipped(
    warehouse, tmp_path, stream_of
):
    stream_df = stream_of(schemas.RAW_BARS, [raw_row()])
    first_path = tmp_path / "feed" / "0.parquet"
    late_path = tmp_path / "feed" / "late.parquet"
    first_path.touch()
    runner = StreamRunner(str(tmp_path / "checkpoint"))
    raw_log.count_quality_issues(warehouse, stream_df, runner).awaitTermination()
    late_path.write_bytes(first_path.read_bytes())
    os.utime(late_path, (1, 1))
    raw_log.count_quality_issues(warehouse, stream_df, runner).awaitTermination()
    assert collect_column(warehouse.read(catalog.QUALITY_COUNTS), "row_count") == [2]


def test_wildcard_in_file_name_raises_instead_of_duplicating_rows(
    spark, warehouse, tmp_path
):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "1,0,1d,A*.csv").write_text("Close\n1\n")
    lines_df = landing.stream_lines(spark, str(tmp_path / "landing"), files_per_batch=1)
    query = raw_log.ingest_landed_lines(
        warehouse, lines_df, StreamRunner(str(tmp_path / "progress"))
    )
    with pytest.raises(Exception, match="Wildcards must be URL-encoded"):
        query.awaitTermination()
    assert warehouse.read(catalog.RAW_BARS).isEmpty()


def test_late_and_tied_versions_do_not_overwrite_latest_record(
    warehouse, stream_of, run_interrupted
):
    invalid_row = raw_row(volume=-1)
    stream_df = stream_of(
        schemas.RAW_BARS,
        [raw_row(close=1.0, ingestion_ts=None), invalid_row],
        [raw_row(close=3.0, ingestion_ts=LATER), invalid_row],
        [raw_row(close=2.0, ingestion_ts=LATER), raw_row(close=9.0), invalid_row],
    )
    assert (
        run_interrupted(
            raw_log.upsert_clean_bars, stream_df, catalog.REJECTED_BARS
        ).count()
        == 3
    )
    assert collect_column(warehouse.read(catalog.DAILY_BARS), "close") == [3]


def test_readings_are_deduplicated_across_restart(stream_of, run_interrupted):
    closes = [[0.0, None], [-0.0, 2.0], [2.0, float("nan"), 3.0]]
    stream_df = stream_of(
        schemas.RAW_BARS, *([raw_row(close=c) for c in batch] for batch in closes)
    )
    readings_df = run_interrupted(
        raw_log.append_distinct_readings, stream_df, catalog.DISTINCT_READINGS
    )
    assert collect_column(readings_df, "close") == [0, 2, 3, None]


def test_quality_counts_include_late_rows_once(stream_of, run_interrupted):
    stream_df = stream_of(
        schemas.RAW_BARS, [raw_row(ingestion_ts=LATER)], [raw_row()], [raw_row()]
    )
    counts_df = run_interrupted(
        raw_log.count_quality_issues, stream_df, catalog.QUALITY_COUNTS
    )
    assert collect_column(counts_df, "row_count", "window_start") == [2, 1]


def test_monthly_bars_exclude_superseded_daily_values(stream_of, run_interrupted):
    stream_df = stream_of(
        schemas.RAW_BARS,
        [raw_row(high=99.0, volume=1000)],
        [raw_row(date=parse_utc("2024-01-31"), close=20.0)],
        [raw_row(ingestion_ts=LATER)],
    )
    monthly_df = run_interrupted(
        raw_log.upsert_monthly_bars, stream_df, catalog.MONTHLY_BARS
    )
    assert monthly_df.drop("symbol", "month_start").collect() == [
        (10, 12, 9, 20, 200, 100)
    ]


def test_latest_indicators_include_late_and_restated_bars(
    spark, stream_of, run_interrupted
):
    rows = bar_rows(random_walk(120, seed=1))
    restated_row = rows[110] | {"close": 1.0, "ingestion_ts": LATER}
    stream_df = stream_of(schemas.DAILY_BARS, rows[::2], [restated_row], rows[1::2])
    latest_df = run_interrupted(
        clean_bars.upsert_latest_indicators, stream_df, catalog.LATEST_INDICATORS
    )
    expected_df = indicators.compute_recent_indicators(
        make_bars_df(spark, rows[:110], [restated_row], rows[111:]), 1
    )
    assert_dataframes_equal(latest_df.drop("recent_bars"), expected_df)


@pytest.mark.parametrize("stopped_at", [catalog.PRICE_ALERTS, catalog.YEARLY_CLOSES])
def test_late_bars_update_and_withdraw_alerts(
    warehouse, stream_of, run_interrupted, stopped_at
):
    def make_bar(year, close):
        return bar_rows([close], first=date(year, 3, 1))[0]

    stream_df = stream_of(
        schemas.DAILY_BARS,
        [make_bar(2010, 100), make_bar(2014, 120), make_bar(2018, 240)],
        [make_bar(2012, 110)],
        [make_bar(2016, 60)],
    )
    run_interrupted(clean_bars.upsert_price_alerts, stream_df, stopped_at)
    alerts_df = warehouse.read(catalog.PRICE_ALERTS)
    assert sorted(
        alerts_df.selectExpr("year(date)", "previous_close", "withdrawn").collect()
    ) == [
        (2014, 100, True),
        (2016, 120, False),
        (2018, 60, False),
    ]
