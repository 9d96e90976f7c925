import math
from datetime import date

import pytest

from quotemill import schemas
from quotemill.operators import clean, lineage
from tests.support.builders import (
    parse_utc,
    collect_column,
    make_raw_log_df,
    raw_row,
    collect_records,
)

REQUIRED_COLUMNS = ("date", "open", "high", "low", "close", "volume")
VALIDATION_CASES = [
    ({}, None),
    ({"source_symbol": None}, "symbol_null"),
    *(({name: None}, f"{name}_null") for name in REQUIRED_COLUMNS),
    ({"high": 8.0}, "high_lt_low"),
    ({"volume": -1}, "volume_negative"),
    ({"open": None, "volume": -1}, "open_null"),
    ({"close": math.nan}, "close_null"),
    ({"low": -math.inf}, "low_null"),
    ({"adj_close": None}, None),
    ({"volume": 0}, None),
    ({"high": 9.0}, None),
    ({"close": -5.0}, None),
    ({"close": 99.0}, None),
]


def test_classify_log_reports_first_failed_rule(spark):
    rows = [
        raw_row(**overrides, ingestion_run_id=f"{n:02}")
        for n, (overrides, _) in enumerate(VALIDATION_CASES)
    ]
    classified_df = clean.classify_log(make_raw_log_df(spark, *rows))
    assert collect_column(classified_df, "quality_issue", "ingestion_run_id") == [
        issue for _, issue in VALIDATION_CASES
    ]


def test_extra_rules_apply_after_standard_rules(spark):
    raw_df = make_raw_log_df(spark, raw_row(close=0.0), raw_row(close=0.0, volume=-1))
    classified_df = clean.classify_log(raw_df, extra_rules=[clean.POSITIVE_PRICES_RULE])
    assert collect_column(classified_df, "quality_issue") == [
        "price_not_positive",
        "volume_negative",
    ]


def test_latest_valid_version_ignores_newer_invalid_and_weekly_rows(spark):
    later_ts = parse_utc("2024-02-01")
    raw_df = make_raw_log_df(
        spark,
        raw_row(close=1.0, ingestion_ts=None),
        raw_row(close=2.0),
        raw_row(close=3.0, volume=-1, ingestion_ts=later_ts),
        raw_row(close=4.0, source_interval="1wk", ingestion_ts=later_ts),
    )
    assert collect_column(
        clean.get_latest_valid_versions(clean.classify_log(raw_df)), "close"
    ) == [2.0]


def test_conform_bars_uses_first_matching_column_alias_for_all_rows(spark):
    raw_df = spark.sql(
        "VALUES (string(NULL), 5D, '7.5', 'x') AS t(Close, close, `adj close`, Volume)"
    )
    conformed_df = clean.conform_bars(raw_df)
    assert conformed_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in schemas.DAILY_BARS
    ]
    assert collect_records(conformed_df) == [
        dict.fromkeys(conformed_df.columns) | {"adj_close": 7.5}
    ]


@pytest.mark.parametrize(
    "value, day",
    [
        ("'2024-01-02'", date(2024, 1, 2)),
        ("' 2024-01-02 23:59:59.5 '", date(2024, 1, 2)),
        ("'2024-01-02T23:00:00-05:00'", date(2024, 1, 3)),
        ("'2024-01-02T23:00:00Z'", date(2024, 1, 2)),
        ("DATE '2024-01-02'", date(2024, 1, 2)),
        ("TIMESTAMP_NTZ '2024-01-02 23:00:00'", date(2024, 1, 2)),
        ("'yesterday or so'", None),
    ],
)
def test_conform_bars_normalizes_dates_to_utc(spark, value, day):
    assert collect_column(
        clean.conform_bars(spark.sql(f"SELECT {value} AS Date")), "date"
    ) == [day]


def test_conform_layouts_resolves_each_input_schema_independently(spark):
    input_dfs = [
        spark.sql("SELECT '1.5' AS Close"),
        spark.sql("SELECT 2.5D AS close, 3 AS volume"),
    ]
    conformed_df = clean.conform_layouts(input_dfs).select("close", "volume")
    assert sorted(map(tuple, conformed_df.collect())) == [(1.5, None), (2.5, 3)]


def test_version_history_links_versions_across_ingestion_dates(spark):
    close_by_ingestion_ts = {
        "2024-01-03 01:00": 1.0,
        "2024-01-03 02:00": 2.0,
        "2024-01-04 01:00": 2.0,
        "2024-01-05 01:00": 2.0,
        "2024-01-05 02:00": 1.0,
        "2024-01-06 01:00": 3.0,
        "2024-01-07 01:00": 3.0,
    }
    rows = (
        raw_row(ingestion_ts=parse_utc(ts), close=close)
        for ts, close in close_by_ingestion_ts.items()
    )
    history = collect_records(
        lineage.build_version_history(make_raw_log_df(spark, *rows)), "version"
    )
    assert [(row["version"], row["close"], row["valid_to"]) for row in history] == [
        (1, 1.0, parse_utc("2024-01-03 02:00")),
        (2, 2.0, parse_utc("2024-01-05 02:00")),
        (3, 1.0, parse_utc("2024-01-06 01:00")),
        (4, 3.0, None),
    ]
