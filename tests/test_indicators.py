from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from quotemill.operators import indicators
from quotemill.operators.rolling import with_rolling_stats
from tests.support.builders import (
    parse_utc,
    bar_rows,
    make_bars_df,
    collect_column,
    holidays,
    random_walk,
)
from tests.support.compare import assert_dataframes_equal


@pytest.fixture
def four_bars(spark):
    values = [
        (10, 12, 9, 10, 100),
        (10, 13, 10, 12, 200),
        (12, 12, 8, 9, 300),
        (9, 19, 9, 18, 400),
    ]
    rows = [
        bar | dict(zip(("open", "high", "low", "close", "volume"), ohlcv))
        for bar, ohlcv in zip(bar_rows([0] * 4, first=date(2024, 1, 30)), values)
    ]
    return make_bars_df(spark, rows[::-1])


def test_daily_indicators_accept_partial_windows(four_bars):
    result = (
        indicators.daily_indicators(four_bars).toArrow().sort_by("date").to_pydict()
    )
    assert result["daily_return_pct"] == approx([None, 20, -25, 100])
    assert result["sma_20"] == approx([10, 11, 10.333333, 12.25])
    assert result["avg_volume_20"] == [100, 150, 200, 250]
    assert result["volatility_20d_pct"] == approx([None, None, 31.819805, 63.311400])


@pytest.mark.parametrize("fast, slow, signal", [(12, 26, 9), (1, 200, 2)])
def test_macd_matches_ema_recurrence_across_blocks(spark, fast, slow, signal):
    closes = pd.Series(random_walk(13_000, seed=1))
    macd_df = indicators.with_macd(
        make_bars_df(spark, bar_rows(closes)), fast, slow, signal
    )
    result = macd_df.toArrow().sort_by("date")
    emas = [closes.ewm(span=span, adjust=False).mean() for span in (fast, slow)]
    expected_signal = (emas[0] - emas[1]).ewm(span=signal, adjust=False).mean()
    np.testing.assert_allclose(result[f"ema_{fast}"], emas[0], rtol=1e-12)
    np.testing.assert_allclose(result[f"ema_{slow}"], emas[1], rtol=1e-12)
    np.testing.assert_allclose(result["macd_signal"], expected_signal, atol=1e-10)


def test_rsi_retains_precision_over_long_constant_price_period(spark):
    closes = np.concatenate(
        [random_walk(5_000, 2), np.full(3_000, 50.0), random_walk(5_000, 3)]
    )
    result = indicators.with_relative_strength(
        make_bars_df(spark, bar_rows(closes))
    ).toArrow()
    result = result.sort_by("date")
    for name, deltas in (("avg_gain", np.diff(closes)), ("avg_loss", -np.diff(closes))):
        expected = [deltas[:14].clip(0).mean()]
        for delta in deltas[14:].clip(0):
            expected.append((13 * expected[-1] + delta) / 14)
        assert result[name].null_count == 14
        np.testing.assert_allclose(result[name][14:], expected, rtol=1e-11)


def test_rsi_for_falling_flat_and_rising_series(spark):
    series = {"DOWN": range(20, 0, -1), "FLAT": [3] * 20, "UP": np.arange(20) * 0.1}
    bars_df = make_bars_df(
        spark, *(bar_rows(closes, symbol) for symbol, closes in series.items())
    )
    latest_df = indicators.get_latest_bars(
        indicators.with_relative_strength(bars_df), 1
    )
    assert collect_column(latest_df, "rsi_14", "symbol") == [0, None, 100]


@pytest.mark.parametrize("windows", [(5, 10, 50), (3, 4)])
def test_rolling_stats_retain_precision_after_much_larger_values(spark, windows):
    closes = np.concatenate(
        [random_walk(80, 4, 1e9), np.full(60, 0.1), 1e6 + random_walk(80, 5)]
    )
    result = with_rolling_stats(
        make_bars_df(spark, bar_rows(closes)), "close", windows
    ).toArrow()
    result = result.sort_by("date")
    for n in windows:
        frames = np.lib.stride_tricks.sliding_window_view(closes[:-1], n)
        expected_std = (frames - frames[:, :1]).std(axis=1, ddof=1)
        assert (
            result[f"roll_mean_{n}"].null_count
            == result[f"roll_std_{n}"].null_count
            == n
        )
        np.testing.assert_allclose(
            result[f"roll_mean_{n}"][n:], frames.mean(axis=1), rtol=1e-13
        )
        np.testing.assert_allclose(result[f"roll_std_{n}"][n:], expected_std, rtol=1e-9)


def test_affected_indicators_match_full_rebuild(spark):
    rows = bar_rows(random_walk(400, seed=6))
    bars_df = make_bars_df(spark, rows, bar_rows(range(1, 9), "OLD", date(2001, 1, 1)))
    changed_indices = [0, 120, 180, 399]
    affected_dates = {
        bar["date"] for index in changed_indices for bar in rows[index : index + 50]
    }
    affected_df = indicators.compute_affected_indicators(
        bars_df, F.col("date").isin([rows[index]["date"] for index in changed_indices])
    )
    assert_dataframes_equal(
        affected_df,
        indicators.daily_indicators(bars_df).where(F.col("date").isin(affected_dates)),
    )
