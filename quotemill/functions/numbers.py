"""Numeric expressions that safely handle zero, NaN and infinite prices in source feeds."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite; null for null input."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), F.col(value) if isinstance(value, str) else value)


def fractional_change(value: Column | str, base: Column | str) -> Column:
    """Return ``value / base - 1``, or null if ``base`` is zero."""
    return F.try_divide(value, base) - 1


def percent_change(value: Column | str, base: Column | str) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is zero."""
    return fractional_change(value, base) * 100


def mean_absolute_error(error_col: str) -> Column:
    """Aggregate function: return the mean absolute error (MAE)."""
    return F.avg(F.abs(error_col))


def root_mean_squared_error(error_col: str) -> Column:
    """Aggregate function: return the RMSE, clamped so that rounding cannot put it below the MAE."""
    return F.greatest(
        F.sqrt(F.avg(F.pow(error_col, 2))), mean_absolute_error(error_col)
    )


def mean_absolute_percentage_error(error_col: str, actual_col: str) -> Column:
    """Aggregate function: return the MAPE, ignoring rows whose actual value is zero."""
    return F.avg(F.abs(F.try_divide(error_col, actual_col))) * 100
