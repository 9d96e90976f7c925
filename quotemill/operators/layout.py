"""Repartitioning and clustering of rows, so that scans of the written files can skip data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANK_BITS = 10
SAMPLE_ROWS = 20_000
SAMPLE_SEED = 42
# This many bars with their indicators use about 150 MB per sort in a task.
ROWS_PER_TASK = 500_000


def bounded_shuffle(
    rows: DataFrame,
    key: Sequence[Column | str],
    row_count: int | None = None,
    by_range: bool = False,
) -> DataFrame:
    """Repartition by ``key`` so that no partition greatly exceeds ``ROWS_PER_TASK`` rows.

    By default Spark sizes partitions by compressed bytes, which underestimates the memory used by
    sorts and windows. Pass ``row_count``, exact or an upper bound, to avoid a count action.
    """
    repartition = rows.repartitionByRange if by_range else rows.repartition
    num_partitions = math.ceil(
        (rows.count() if row_count is None else row_count) / ROWS_PER_TASK
    )
    if num_partitions <= 1:
        return repartition(*key)
    return repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *key
    )


def repartition_by_balanced_range(
    rows: DataFrame, columns: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by ``columns`` into partitions with roughly equal row counts.

    The input partition ID breaks ties, so a skewed value, even a set of exact duplicates, spans
    several partitions. Unlike a random salt, the ID is stable across task retries.
    """
    range_columns = [*columns, F.spark_partition_id()]
    return (
        rows.repartitionByRange(num_partitions, *range_columns)
        if num_partitions
        else rows.repartitionByRange(*range_columns)
    )


def z_order(
    rows: DataFrame,
    columns: Sequence[str],
    num_files: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Z-order rows into ``num_files`` partitions, clustering within each ``partition_by`` value.

    With two columns, each partition covers a narrow range of both. With one, this is a plain sort.
    """
    if not 1 <= len(columns) <= 2:
        raise ValueError("Z-ordering takes one or two columns")
    sort_columns = [*partition_by, *columns]
    if len(columns) == 2:
        rows = _with_z_value(rows, columns)
        sort_columns = [*partition_by, "_z", *columns]
    return (
        repartition_by_balanced_range(rows, sort_columns, num_files)
        .sortWithinPartitions(*sort_columns)
        .drop("_z")
    )


def _with_z_value(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the Z-value ``_z`` by interleaving the bits of the two columns' quantile ranks.

    Unlike raw values, ranks split rows evenly regardless of data type or distribution.
    """
    input_columns = rows.columns
    boundaries_json = _compute_quantile_boundaries(rows, columns)
    for index, column in enumerate(columns):
        rank_col = f"_rank_{index}"
        data_type = rows.schema[column].dataType.simpleString()
        boundaries = F.from_json(F.lit(boundaries_json[index]), f"array<{data_type}>")
        rows = rows.withColumn(rank_col, F.lit(0))
        for bit in reversed(range(RANK_BITS)):
            candidate_rank = F.col(rank_col) + (1 << bit)
            meets_boundary = F.col(column) >= F.get(boundaries, candidate_rank)
            rows = rows.withColumn(
                rank_col,
                F.when(meets_boundary, candidate_rank).otherwise(F.col(rank_col)),
            )
    z_value_expr = " + ".join(
        f"shiftleft(int(bit_get(_rank_{index}, {bit})), {2 * bit + 1 - index})"
        for bit in range(RANK_BITS)
        for index in range(2)
    )
    return rows.select(*input_columns, F.expr(z_value_expr).alias("_z"))


def _compute_quantile_boundaries(
    rows: DataFrame, columns: Sequence[str]
) -> Sequence[str]:
    """Estimate ``2 ** RANK_BITS`` quantiles per column from a fixed-size sample, as JSON arrays."""
    fraction = min(1.0, SAMPLE_ROWS / max(rows.count(), 1))
    sample_df = rows.select(*columns).sample(fraction=fraction, seed=SAMPLE_SEED)
    sorted_values_df = sample_df.agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in columns)
    )
    num_quantiles = 1 << RANK_BITS
    quantile_exprs = (
        f"transform(sequence(0, {num_quantiles - 1}),"
        f" step -> get(`{name}`, int(step * size(`{name}`) / {num_quantiles})))"
        for name in columns
    )
    return sorted_values_df.selectExpr(
        *(f"to_json({expr})" for expr in quantile_exprs)
    ).first()
