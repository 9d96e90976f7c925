"""Compare stored-model forecasts and drift metrics with a pure Python reference implementation."""

import math
import statistics
from collections import defaultdict

import pytest
from quotemill.queries import forecasting, forecasting_sql
from quotemill.queries.snapshot import load
from quotemill.sources import catalog
from tests.support.compare import assert_same_rows, run_sql


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_rows_by_symbol(sql: str, data_dir: str) -> dict[str, list[dict]]:
    rows_by_symbol = defaultdict(list)
    for row in run_sql(sql, data_dir).to_pylist():
        rows_by_symbol[row["symbol"]].append(row)
    return rows_by_symbol


def models_with_bars(data_dir: str):
    """Yield each model with its symbol's bars and prices, both empty if any price is invalid."""
    bars_by_symbol = query_rows_by_symbol("FROM daily_bars ORDER BY date", data_dir)
    for model in run_sql("FROM stored_models", data_dir).to_pylist():
        bars = bars_by_symbol[model["symbol"]]
        if any(bar["close"] <= 0 or bar["adj_close"] == 0 for bar in bars):
            bars = []
        yield model, bars, [bar["adj_close"] or bar["close"] for bar in bars]


def predict(model: dict, prices: list[float], feature_date, volume: int) -> float:
    windows = [prices[-n - 1 : -1] for n in (5, 10, 20, 50)]
    features = [
        *(prices[-1 - lag] for lag in (1, 2, 3, 5, 10, 20)),
        *(prices[-1] / prices[-1 - period] - 1 for period in (1, 5)),
        *(
            agg_func(window)
            for window in windows
            for agg_func in (statistics.mean, statistics.stdev)
        ),
        *(feature_date.weekday(), feature_date.month, math.log1p(volume)),
    ]
    prediction = model["intercept"] + sum(
        w * x for w, x in zip(model["coefficients"], features)
    )
    for tree in model["trees"]:
        node = tree[0]
        while node["feature"] is not None:
            goes_left = features[node["feature"]] <= node["threshold"]
            node = tree[node["left_child" if goes_left else "right_child"]]
        prediction += model["tree_weight"] * node["value"]
    return max(prediction, 0.01)


def test_recursive_forecasts_match_reference_implementation(spark, data_dir):
    sessions = query_rows_by_symbol(
        f"FROM ({forecasting_sql.FUTURE_SESSIONS}) ORDER BY horizon_day", data_dir
    )
    expected = []
    for model, bars, prices in models_with_bars(data_dir):
        if len(bars) < 51:
            continue
        forecast_dates = [
            session["forecast_date"] for session in sessions[model["symbol"]]
        ]
        for day in [bars[-1]["date"], *forecast_dates[:-1]]:
            if math.isfinite(prices[-1]):
                prices.append(predict(model, prices, day, bars[-1]["volume"]))
        if math.isfinite(prices[-1]):
            metadata = (
                model["model_name"],
                model["cv_mae"],
                statistics.stdev(prices[-30:]) < 1e-4,
            )
            for horizon_day, (day, price) in enumerate(
                zip(forecast_dates, prices[-30:]), 1
            ):
                interval = price + model["q_low"], price + model["q_high"]
                expected.append(
                    (model["symbol"], horizon_day, day, price, *interval, *metadata)
                )
    assert_same_rows(
        forecasting.forecast_from_stored_models(spark, data_dir).collect(), expected
    )


def test_drift_check_scores_each_bar_since_training(spark, data_dir):
    expected = []
    for model, bars, prices in models_with_bars(data_dir):
        residuals = [
            bars[i + 1]["close"]
            - predict(model, prices[: i + 1], bar["date"], bar["volume"])
            for i, bar in enumerate(bars[:-1])
            if i >= 50 and bar["date"] >= model["trained_through"]
        ]
        metrics = [None] * 4
        if residuals:
            mae = statistics.fmean(map(abs, residuals))
            coverage = statistics.fmean(
                model["q_low"] <= residual <= model["q_high"] for residual in residuals
            )
            metrics = [
                mae,
                statistics.fmean(residuals),
                100 * coverage,
                mae > 1.5 * model["cv_mae"],
            ]
        metadata = (
            model[name]
            for name in ("symbol", "model_name", "trained_through", "cv_mae")
        )
        expected.append((*metadata, len(residuals), *metrics))
    assert_same_rows(
        forecasting.check_model_drift(spark, data_dir, limit=1.5).collect(), expected
    )
