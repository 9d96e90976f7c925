"""Definitions of the 19 input features of a next-close model."""

import numpy as np

# Lookback periods, in bars, for lagged prices, returns and rolling statistics.
LAGS = (1, 2, 3, 5, 10, 20)
RETURN_PERIODS = (1, 5)
ROLLING_WINDOWS = (5, 10, 20, 50)

INPUTS = (
    *(f"lag_close_{lag}" for lag in LAGS),
    *(f"ret_{period}" for period in RETURN_PERIODS),
    *(
        f"roll_{statistic}_{n}"
        for n in ROLLING_WINDOWS
        for statistic in ("mean", "std")
    ),
    "dow",
    "month",
    "log_volume",
)

WARM_UP_BARS = max(*LAGS, *RETURN_PERIODS, *ROLLING_WINDOWS)
"""Number of preceding bars required to compute all features."""

PRICE_FLOOR = 0.01


def compute_latest_inputs(prices: np.ndarray, bar_date, volume: int) -> np.ndarray:
    """Compute the feature vector for the last element of ``prices``, for recursive forecasting."""
    history = prices[:-1]
    windows = (history[-n:] for n in ROLLING_WINDOWS)
    return np.array(
        [
            *(history[-lag] for lag in LAGS),
            *(prices[-1] / history[-period] - 1 for period in RETURN_PERIODS),
            *(
                value
                for window in windows
                for value in (window.mean(), window.std(ddof=1))
            ),
            bar_date.weekday(),
            bar_date.month,
            np.log1p(volume),
        ]
    )
