"""Numbering of duplicate rows, so that hash partitioning can distribute them without skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.session import get_task_count
from quotemill.sources.scratch import checkpoint_dataframe

COPIES_PER_CHUNK = 10_000


def number_duplicate_rows(df: DataFrame) -> DataFrame:
    """Add a ``copy`` column that numbers identical rows from 0, and truncate the lineage.

    Duplicates are counted before the shuffle and checkpointed as one row. Heavily duplicated rows
    are re-expanded in chunks across the cluster, so no single task processes all the copies.
    """
    counts_df = checkpoint_dataframe(
        df.select(F.struct("*").alias("row")).groupBy("row").count()
    )
    unskewed_df = counts_df.filter(F.col("count") <= COPIES_PER_CHUNK).selectExpr(
        "*", "0L AS first"
    )
    skewed_df = (
        counts_df.filter(F.col("count") > COPIES_PER_CHUNK)
        .selectExpr(
            "*", f"explode(sequence(0L, count - 1, {COPIES_PER_CHUNK})) AS first"
        )
        .repartition(get_task_count(df.sparkSession), "row", "first")
    )
    copy_expr = f"explode(sequence(first, least(first + {COPIES_PER_CHUNK}, count) - 1)) AS copy"
    return unskewed_df.unionByName(skewed_df).selectExpr("row.*", copy_expr)
