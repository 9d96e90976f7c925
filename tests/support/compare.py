"""Helpers for comparing results as multisets of rows, with floating-point tolerance."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from quotemill.queries import snapshot

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against views of the snapshot tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in snapshot.TABLE_SCHEMAS:
            connection.read_parquet(
                snapshot.get_table_path(data_dir, name)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL query result."""
    expected = run_sql(sql, data_dir)
    expected_dtypes = [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(_to_tuples(result_df.toArrow()), _to_tuples(expected))


def assert_dataframes_equal(left_df: DataFrame, right_df: DataFrame) -> None:
    """Assert that the rows match on the columns of ``left_df``, including duplicates."""
    assert_same_rows(left_df.collect(), right_df.select(*left_df.columns).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"\n   got {got}\nwanted {wanted}"
    assert len(actual) == len(expected)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        str(value) if not isinstance(value, float) else "" for value in row
    ]
    floats = (value for value in row if isinstance(value, float))
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return got == wanted
