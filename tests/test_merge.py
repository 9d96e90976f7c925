from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.operators import merge

NULLABLE_SMALL_INTS = st.none() | st.integers(0, 2)
ROWS_STRATEGY = st.lists(
    st.tuples(NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS),
    min_size=1,
    max_size=30,
)
fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def table(spark, rows):
    columns = [pa.array(values, pa.int64()) for values in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, ["key", "version", "value"]))


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


TARGET_ROWS = [(1, 2, 0), (2, 2, 0), (3, 2, 0), (4, None, 0), (5, 2, 0), (6, 2, 0)]
SOURCE_ROWS = [
    (1, 3, None),
    (2, 2, 1),
    (3, 1, 1),
    (4, 3, 1),
    (5, None, 1),
    (7, None, 1),
]


def test_merge_if_newer_updates_only_on_equal_or_newer_version(spark):
    merged_df = merge.merge_if_newer(
        table(spark, TARGET_ROWS), table(spark, SOURCE_ROWS), ["key"], "version"
    )
    assert collect_row_counts(merged_df) == Counter(
        [*SOURCE_ROWS[:2], *TARGET_ROWS[2:], SOURCE_ROWS[-1]]
    )


def test_merge_replace_ignores_versions(spark):
    merged_df = merge.merge_replace(
        table(spark, TARGET_ROWS), table(spark, SOURCE_ROWS), ["key"]
    )
    assert collect_row_counts(merged_df) == Counter([*SOURCE_ROWS, TARGET_ROWS[-1]])


def test_merge_fails_on_duplicate_source_key(spark):
    merged_df = merge.merge_replace(
        table(spark, TARGET_ROWS), table(spark, SOURCE_ROWS * 2), ["key"]
    )
    with pytest.raises(Exception, match="Duplicate merge key"):
        merged_df.collect()


@fast_settings
@given(ROWS_STRATEGY)
def test_get_latest_per_key_keeps_highest_version_and_breaks_ties_by_value(spark, rows):
    sorted_rows = sorted(
        rows, key=lambda row: [-1 if value is None else value for value in row]
    )
    expected = {row[0]: row for row in sorted_rows}.values()
    assert collect_row_counts(
        merge.get_latest_per_key(table(spark, rows), ["key"], ["version"])
    ) == Counter(expected)


@fast_settings
@given(ROWS_STRATEGY, ROWS_STRATEGY)
def test_merge_if_newer_is_idempotent(spark, target_rows, source_rows):
    target_rows, source_rows = (
        {row[0]: row for row in rows}.values() for rows in (target_rows, source_rows)
    )

    def merge_source_into(rows):
        input_dfs = table(spark, rows), table(spark, source_rows)
        return collect_row_counts(merge.merge_if_newer(*input_dfs, ["key"], "version"))

    merged_once = merge_source_into(target_rows)
    assert merge_source_into(merged_once) == merged_once


@fast_settings
@given(ROWS_STRATEGY, ROWS_STRATEGY)
def test_find_missing_rows_returns_multiset_difference(spark, source_rows, target_rows):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(merge, "COPIES_PER_CHUNK", 2)
        missing_df = merge.find_missing_rows(
            table(spark, source_rows * 5), table(spark, target_rows)
        )
    assert collect_row_counts(missing_df) == Counter(source_rows * 5) - Counter(
        target_rows
    )
