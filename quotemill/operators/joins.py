"""Joins and per-symbol counts that tolerate data skew across symbols."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a summary with one or a few rows per key.

    Adaptive query execution broadcasts the summary if it is small, and otherwise splits skewed
    partitions across tasks. Splitting requires both sides to come directly from a shuffle, which an
    aggregation on the join key does not. Repartitioning the summary by a hash forces that shuffle.
    """
    return df.join(summary_df.repartition(F.xxhash64(*join_keys)), list(join_keys), how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_per_symbol(tables: Mapping[str, DataFrame], *aggregates: Column) -> DataFrame:
    """Count rows per symbol, with one column per table and 0 where a table lacks the symbol.

    The tables are unioned and aggregated once, whereas outer joins would shuffle once per table.
    """
    unioned_df = union_all(
        df.withColumn(name, F.lit(True)) for name, df in tables.items()
    )
    counts = (F.count(name).alias(name) for name in tables)
    return (
        unioned_df.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(*counts, *aggregates)
    )
