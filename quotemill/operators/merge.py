"""Deduplication and upserts, expressed as transformations that return a table's new contents."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.joins import join_summary
from quotemill.operators.layout import bounded_shuffle

COPIES_PER_CHUNK = 100_000


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate by ``key``, keeping the greatest row by ``order_by`` plus aliased ``aggregates``.

    Nulls sort lowest. The remaining columns break ties, so the result never depends on row order.
    Partial aggregation reduces each key to one row per task before the shuffle, however many
    duplicates it has.
    """
    sort_columns = [
        *order_by,
        *(name for name in rows.columns if name not in (*key, *order_by)),
    ]
    # Spark uses sort-based aggregation for structs. Key order keeps similar rows adjacent, so they
    # compress well.
    latest_df = rows.groupBy(*key).agg(
        F.max(F.struct(*sort_columns)).alias("_winner"), *aggregates
    )
    agg_columns = latest_df.columns[len(key) + 1 :]
    return latest_df.select(*key, "_winner.*", *agg_columns).select(
        *rows.columns, *agg_columns
    )


class GroupMergeStats(NamedTuple):
    """A group's combined target and source row count, and whether a merge is sure to change it."""

    rows: int
    surely_changes: bool


def compute_merge_stats(
    target_df: DataFrame,
    source_df: DataFrame,
    group: Column | str,
    version: Column | str | None,
    stamp: str | None = None,
) -> dict[object, GroupMergeStats]:
    """Compute merge statistics per ``group`` using aggregates only.

    ``group`` must have low cardinality and be determined by the merge key. A group is guaranteed to
    change if it has no target rows, or if a source row is newer than all of them, compared by
    ``version`` or, in an unversioned merge, by the ``stamp`` column. Use ``effective_rows`` to
    check the remaining groups.
    """
    recency = _version(stamp if version is None else version)

    def project_side(rows: DataFrame, is_target: bool) -> DataFrame:
        projected_df = rows.select(
            group, recency, F.isnull(_version(version)), F.lit(is_target)
        )
        return projected_df.toDF("part", "age", "null_version", "stored")

    source_is_newer = (
        "max(age) FILTER (WHERE NOT stored) > max(age) FILTER (WHERE stored)"
    )
    change_condition = f"NOT bool_or(stored) OR ({source_is_newer} AND NOT bool_or(stored AND null_version))"
    unioned_df = project_side(target_df, True).unionAll(project_side(source_df, False))
    group_stats = (
        unioned_df.groupBy("part").agg(F.count("*"), F.expr(change_condition)).collect()
    )
    return {
        group_value: GroupMergeStats(row_count, bool(will_change))
        for group_value, row_count, will_change in group_stats
    }


def effective_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    version: Column | str | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Return the source rows that would change the target in ``merge_if_newer``."""
    row_count = (
        target_df.count() + source_df.count() if row_count is None else row_count
    )

    def prepare_side(rows: DataFrame, alias: str) -> DataFrame:
        row_struct = F.struct(*target_df.columns).alias("row")
        versioned_row = F.struct(row_struct, _version(version).alias("version")).alias(
            alias
        )
        # Wrapping the key in a struct makes the join null-safe.
        keyed_df = rows.select(F.struct(*key).alias("_key"), versioned_row)
        return bounded_shuffle(keyed_df, ["_key"], row_count)

    joined_df = prepare_side(source_df, "new").join(
        prepare_side(target_df, "old"), "_key", "left"
    )
    change_condition = (
        "old IS NULL OR (new.version >= old.version AND new.row != old.row)"
    )
    return joined_df.filter(change_condition).select("new.row.*")


def merge_if_newer(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    version: Column | str | None,
    row_count: int | None = None,
) -> DataFrame:
    """Upsert by ``key``, replacing the whole target row if the source version is equal or newer.

    A null version on either side keeps the target row; if ``version`` is None, all versions are
    equal. New keys are inserted and nothing is deleted. The query fails if either side has
    duplicate keys. Both sides are range-partitioned by key in one shuffle, so the result is already
    laid out for writing. Pass their combined ``row_count`` to avoid a count action.
    """
    key_window = Window.partitionBy(*key).orderBy("_incoming")
    unioned_df = target_df.withColumn("_incoming", F.lit(False)).unionByName(
        source_df.withColumn("_incoming", F.lit(True))
    )
    candidates_df = (
        bounded_shuffle(unioned_df, key, row_count, by_range=True)
        .withColumn("_version", _version(version))
        .withColumns(
            {
                "_previous_side": F.lag("_incoming").over(key_window),
                "_stored_version": F.lag("_version").over(key_window),
                "_incoming_version": F.lead("_version").over(key_window),
            }
        )
    )
    keep_condition = F.expr(f"""CASE
            WHEN _previous_side = _incoming
                THEN raise_error('Duplicate merge key ' || to_json(struct({", ".join(key)})))
            WHEN _incoming THEN _previous_side IS NULL OR _version >= _stored_version
            ELSE (_incoming_version >= _version) IS NOT TRUE
        END""")
    return candidates_df.filter(keep_condition).select(*target_df.columns)


def merge_replace(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert by ``key``, replacing the whole target row regardless of version."""
    return merge_if_newer(target_df, source_df, key, version=None)


def replace_groups(
    target_df: DataFrame, source_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Delete the target rows that match a row of ``groups_df``, then append the source rows."""
    retained_df = join_summary(target_df, groups_df, groups_df.columns, "left_anti")
    return retained_df.select(*target_df.columns).unionByName(source_df)


def find_missing_rows(
    rows: DataFrame, target_df: DataFrame, copies: Column | int = 1
) -> DataFrame:
    """Return the multiset difference of ``rows``, each repeated ``copies`` times, and the target.

    Equivalent to ``exceptAll``, which materialises all duplicates of a row in one task's memory.
    Here they are generated in chunks that a shuffle distributes across the cluster.
    """
    columns = target_df.columns
    signed_counts_df = rows.select(
        *columns, F.lit(copies).alias("_copies")
    ).unionByName(target_df.withColumn("_copies", F.lit(-1)))
    missing_df = (
        signed_counts_df.groupBy(*columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter("_copies > 0")
    )
    chunks_df = missing_df.selectExpr(
        "*", f"explode(sequence(0, _copies - 1, {COPIES_PER_CHUNK})) AS _first"
    ).repartition(*columns, "_first")
    copies = f"explode(sequence(1, least(_copies - _first, {COPIES_PER_CHUNK})))"
    return chunks_df.selectExpr("*", copies).select(*columns)


def _version(version: Column | str | None) -> Column:
    if version is None:
        return F.lit(0)
    return F.col(version) if isinstance(version, str) else version
