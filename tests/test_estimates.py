"""Tests that compare approximate queries with exact results."""

import math

import pytest

from quotemill import schemas
from quotemill.operators import accuracy
from quotemill.queries import (
    analytics,
    analytics_sql,
    ingestion,
    ingestion_sql,
    serving,
    serving_sql,
)
from tests.support.builders import (
    bar_rows,
    make_bars_df,
    forecast_rows,
    make_df,
    collect_records,
)
from tests.support.compare import run_sql


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_three_percent(spark, data_dir):
    estimates = collect_records(
        ingestion.approx_distinct_bars(spark, data_dir), "ingestion_date"
    )
    exact = run_sql(ingestion_sql.EXACT_DAILY_GROWTH, data_dir).sort_by(
        "ingestion_date"
    )
    for estimate, expected in zip(estimates, exact.to_pylist(), strict=True):
        estimate = list(estimate.values())
        expected = list(expected.values())
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


@pytest.mark.parametrize(
    "query, sorted_values, quantiles",
    [
        (
            analytics.approx_return_quantiles,
            analytics_sql.MONTHLY_RETURNS,
            (0.05, 0.5, 0.95),
        ),
        (
            serving.approx_forecast_error_quantiles,
            serving_sql.RELATIVE_ERRORS,
            (0.1, 0.5, 0.9),
        ),
    ],
    ids=["returns", "forecast errors"],
)
def test_quantile_rank_error_is_within_one_percent(
    spark, data_dir, query, sorted_values, quantiles
):
    values_by_group = dict(
        row.values() for row in run_sql(sorted_values, data_dir).to_pylist()
    )
    rows = collect_records(query(spark, data_dir))
    assert len(rows) == len(values_by_group) > 0
    for group, count, *estimates in (row.values() for row in rows):
        values = values_by_group[group]
        assert count == len(values)
        for quantile, estimate in zip(quantiles, estimates):
            min_rank = max(1, math.floor((quantile - 0.01) * count))
            max_rank = min(count, math.ceil((quantile + 0.01) * count) + 1)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_calibrated_bands_cover_80_percent_of_historical_errors_per_horizon(spark):
    relative_errors = {f"S{n}": (n - 50) / 1000 for n in range(1, 101)}
    actual_bars = [
        bar_rows([101 * (1 + error), 102 * (1 + 3 * error)], s)
        for s, error in relative_errors.items()
    ]
    history = [
        row for symbol in relative_errors for row in forecast_rows(symbol, steps=3)
    ]
    input_dfs = (
        make_df(spark, schemas.FORECAST_BATCH, forecast_rows(steps=3)),
        make_df(spark, schemas.FORECAST_HISTORY, history),
        make_bars_df(spark, *actual_bars),
    )
    assert (
        accuracy.calibrate_bands(*input_dfs, min_scored_rows=101)
        .where("is_calibrated")
        .isEmpty()
    )
    rows = collect_records(accuracy.calibrate_bands(*input_dfs), "horizon_day")
    assert [row["is_calibrated"] for row in rows] == [True, True, False]
    assert [row["pred_low_80"] for row in rows] == pytest.approx(
        [101 * 0.96, 102 * 0.88, 98]
    )
    assert [row["pred_high_80"] for row in rows] == pytest.approx(
        [101 * 1.04, 102 * 1.12, 108]
    )


def test_pending_forecast_bands_widen_with_horizon(spark, larger_sample_dir):
    bands = serving.calibrate_forecast_bands(spark, larger_sample_dir).toPandas()
    calibrated = bands[bands.is_calibrated]
    widths = (calibrated.pred_high_80 - calibrated.pred_low_80) / calibrated.pred_close
    width_by_horizon = widths.groupby(calibrated.horizon_day).mean()
    assert (bands.pred_low_80 <= bands.pred_high_80).all()
    assert width_by_horizon.iloc[-5:].mean() > width_by_horizon.iloc[:5].mean() > 0
