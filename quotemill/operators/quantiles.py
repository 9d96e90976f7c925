"""Approximate quantiles for groups that are too large to sort."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK_ERROR = 0.001


def approx_quantiles(
    df: DataFrame,
    group_column: str,
    value_column: str,
    quantiles: Mapping[str, float],
    count_column: str,
) -> DataFrame:
    """Return the non-null count and an estimate of each named quantile per group.

    Each task summarises its rows in small sketches, and only the sketches are shuffled. The rank
    error of an estimate is at most ``RANK_ERROR`` times the group size.
    """
    percentiles = F.percentile_approx(
        value_column, list(quantiles.values()), int(1 / RANK_ERROR)
    )
    summary_df = (
        df.filter(F.isnotnull(value_column))
        .groupBy(group_column)
        .agg(F.count("*").alias(count_column), percentiles.alias("_estimates"))
    )
    quantile_exprs = (
        f"_estimates[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return summary_df.selectExpr(group_column, count_column, *quantile_exprs)
