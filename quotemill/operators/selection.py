"""Row selection: symbol filters, global top-N and top-N per group."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Symbols = Collection[str] | None
"""The symbols to process; None means all symbols."""

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def filter_symbols(
    df: DataFrame, symbols: Symbols, column: str = "symbol"
) -> DataFrame:
    """Filter to the given symbols, which are matched exactly and may contain any character."""
    if symbols is None:
        return df
    if isinstance(symbols, str):
        raise TypeError("Pass a list of symbols, not a single string")
    return df.filter(F.col(column).isin(list(symbols)))


def desc_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return descending sort expressions for ``columns``, with nulls last."""
    return [F.desc_nulls_last(name) for name in columns]


def get_top_n(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, descending; the other columns break ties."""
    sort_columns = [*order_by, *(name for name in df.columns if name not in order_by)]
    return df.orderBy(*desc_nulls_last(sort_columns)).limit(n)


def get_top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    position: str | None = None,
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_by``, numbered in ``position`` if given.

    No task receives all rows of a skewed group. Up to the window group limit threshold, Spark
    applies the limit before the shuffle automatically. Above it, the limit is first applied
    separately to each input partition's share of a group.
    """

    def limit_per_group(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn("_position", row_number).filter(
            F.col("_position") <= n
        )

    if n > int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        salted_df = df.withColumn("_task", F.spark_partition_id())
        df = limit_per_group(salted_df, *group_by, "_task").drop("_task", "_position")
    top_df = limit_per_group(df, *group_by)
    return (
        top_df.withColumnRenamed("_position", position)
        if position
        else top_df.drop("_position")
    )
