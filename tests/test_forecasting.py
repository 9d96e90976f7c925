from datetime import date

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F
from pytest import approx

from quotemill.errors import QualityError
from quotemill.forecasting import baselines, features, shared
from tests.support.builders import (
    parse_utc,
    bar_rows,
    make_bars_df,
    collect_column,
    holidays,
    random_walk,
    collect_records,
)
from tests.support.compare import assert_dataframes_equal


@pytest.fixture
def rising(spark):
    return make_bars_df(spark, bar_rows(range(100, 401)))


def test_301_bars_produce_250_training_rows_in_five_folds(rising):
    rows = collect_records(features.build_training_rows(rising), "date")
    assert [row["fold"] for row in rows] == [None] * 45 + sorted(list(range(5)) * 41)
    expected = {
        "target": 151,
        "lag_close_1": 149,
        "lag_close_20": 130,
        "ret_1": 0.006711,
        "ret_5": 0.034483,
        "roll_mean_5": 147,
        "roll_std_5": 1.581139,
        "roll_mean_50": 124.5,
        "roll_std_50": 14.577380,
        "dow": 0,
        "month": 3,
        "log_volume": 6.908755,
    }
    assert rows[0]["date"] == date(2023, 3, 13)
    assert {name: rows[0][name] for name in expected} == approx(expected, abs=1e-6)


def test_series_check_and_eligibility_filter_are_consistent(spark):
    overrides_by_check = {
        None: {"adj_close": None},
        "close_not_positive": {"close": 0.0},
        "adj_close_zero": {"adj_close": 0.0},
        "value_missing": {"volume": None},
        "price_not_finite": {"close": float("nan")},
        "volume_negative": {"volume": -1},
    }
    series = {name: bar_rows(range(1, 302), str(name)) for name in overrides_by_check}
    for name, overrides in overrides_by_check.items():
        series[name][7].update(overrides)
    bars_df = make_bars_df(
        spark, *series.values(), bar_rows(range(1, 301), "short_history")
    )
    check_results = features.check_series(bars_df).collect()
    assert len(check_results) == 7 and all(
        row.symbol == str(row.failed_check) for row in check_results
    )
    assert set(collect_column(features.filter_eligible_series(bars_df), "symbol")) == {
        "None"
    }
    with pytest.raises(QualityError):
        features.check_series(bars_df, enforce=True)


def test_model_series_keeps_latest_ingested_bar_per_date(spark):
    (bar,) = bar_rows([9])
    bars_df = make_bars_df(
        spark, [bar, bar | {"close": 2.0, "ingestion_ts": parse_utc("2024-01-01")}]
    )
    series_df = features.prepare_model_series(bars_df.drop("adj_close"))
    assert series_df.select("close", "adj_close").collect() == [(2, 2)]


def test_lag_1_baseline_alternates_between_last_two_closes(spark, rising):
    forecast_df = baselines.forecast_with_baseline(
        rising, holidays(spark), {"lag_close_1": 1.0}, horizon=4
    )
    assert collect_column(forecast_df, "pred_close", "horizon_day") == [
        399,
        400,
        399,
        400,
    ]


@pytest.mark.parametrize("kind", [None, DecisionTreeRegressor])
def test_shared_model_predicts_short_series_without_lookahead(spark, kind):
    long_bars = bar_rows(random_walk(300, seed=4))
    short_closes = random_walk(60, seed=5, start=3.0)
    cutoff_date = long_bars[200]["date"]
    end_date = long_bars[280]["date"]
    bars_df = make_bars_df(
        spark, long_bars, bar_rows(short_closes, "NEW", first=cutoff_date)
    )
    full_df, truncated_df = (
        shared.predict_with_shared_model(df, cutoff_date, kind and kind(maxDepth=2))
        for df in (bars_df, bars_df.filter(F.col("date") <= end_date))
    )
    assert full_df.filter("symbol = 'NEW'").count() == 9
    assert_dataframes_equal(full_df.filter(F.col("date") < end_date), truncated_df)


def test_shared_model_clipping_can_be_disabled(spark):
    rows = bar_rows([10, 30] * 60)
    clipped_df, unclipped_df = (
        shared.predict_with_shared_model(
            make_bars_df(spark, rows), rows[100]["date"], None, max_change
        )
        for max_change in (0.5, None)
    )
    assert max(collect_column(clipped_df, "prediction")) == approx(15, rel=0.01)
    assert max(collect_column(unclipped_df, "prediction")) == approx(30, rel=0.01)
