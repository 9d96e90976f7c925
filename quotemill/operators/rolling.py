"""Rolling means and standard deviations over several window lengths at once.

Spark re-aggregates a sliding frame for every row, which dominates the cost of computing the model
features. Here each row aggregates only one short block of bars, and longer windows merge the
statistics of their blocks (Chan, Golub and LeVeque, 1979). Unlike differencing cumulative sums,
this does not lose precision over a long history.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.windows import BY_DATE


def with_rolling_stats(
    bars: DataFrame, value_column: str, windows: Sequence[int]
) -> DataFrame:
    """Add the mean ``roll_mean_<n>`` and sample stddev ``roll_std_<n>`` of the previous n values.

    Both are null until a bar has n preceding bars.
    """
    block_size = math.gcd(*windows)
    input_cols = [f"`{name}`" for name in bars.columns]
    value_cols = [f"_value_{index}" for index in range(block_size)]
    mean_cols = [f"_mean_{index}" for index in range(max(windows) // block_size)]
    sum_sq_cols = [f"_squares_{index}" for index in range(len(mean_cols))]

    def build_lag_exprs(
        column: str, aliases: list[str], start: int, step: int
    ) -> list[str]:
        return [
            f"lag({column}, {start + step * index}) OVER ({BY_DATE}) AS {alias}"
            for index, alias in enumerate(aliases)
        ]

    window_stats = []
    for n in windows:
        block_means = mean_cols[: n // block_size]
        within_sum_sq = " + ".join(sum_sq_cols[: n // block_size])
        variance = f"({within_sum_sq} + {block_size} * {_sum_squared_deviations_expr(block_means)}) / {n - 1}"
        window_stats += [
            f"{_mean_expr(block_means)} AS roll_mean_{n}",
            f"sqrt({variance}) AS roll_std_{n}",
        ]
    block_stats = [
        f"{_mean_expr(value_cols)} AS _mean",
        f"{_sum_squared_deviations_expr(value_cols)} AS _squares",
    ]
    lagged_stats = [
        *build_lag_exprs("_mean", mean_cols, 0, block_size),
        *build_lag_exprs("_squares", sum_sq_cols, 0, block_size),
    ]
    for exprs in (
        build_lag_exprs(value_column, value_cols, 1, 1),
        block_stats,
        lagged_stats,
        window_stats,
    ):
        bars = bars.selectExpr(*input_cols, *exprs)
    return bars


def _offset_exprs(columns: list[str]) -> list[str]:
    """Subtract the first column from the rest, so values are small and exactly zero if constant."""
    return [f"({name} - {columns[0]})" for name in columns[1:]] or ["0D"]


def _mean_expr(columns: list[str]) -> str:
    return f"{columns[0]} + ({' + '.join(_offset_exprs(columns))}) / {len(columns)}"


def _sum_squared_deviations_expr(columns: list[str]) -> str:
    offsets = _offset_exprs(columns)
    sum_of_squares = " + ".join(f"pow({offset}, 2)" for offset in offsets)
    return f"({sum_of_squares} - pow({' + '.join(offsets)}, 2) / {len(columns)})"
