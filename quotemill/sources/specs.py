"""Table specifications: schema, key, partitioning and file layout."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from quotemill.operators.layout import repartition_by_balanced_range

APPEND_NUMBER_COLUMN = "append_number"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = date | int | None


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a table.

    ``key`` is the primary key. A table without one is a log, where each append is written to its
    own directories and numbered in a hidden column. Files are range-clustered by ``cluster_by``,
    which defaults to the key. ``partition_by`` is either a date or integer column in the schema, or
    an integer column that is derived from ``partition_sql`` on write and hidden on read. If the
    table has a key, the key must determine the partition value.
    """

    layer: str
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    partition_by: str | None = None
    partition_sql: str | None = None

    @property
    def partition_columns(self) -> list[str]:
        """The partition column as a list, which is empty for an unpartitioned table."""
        return [self.partition_by] if self.partition_by else []

    @property
    def partition_type(self) -> DataType:
        """The data type of the partition column."""
        is_in_schema = self.partition_by in self.schema.names
        return (
            self.schema[self.partition_by].dataType if is_in_schema else IntegerType()
        )

    @property
    def folder_columns(self) -> list[str]:
        """The physical partition columns that define the directory layout, outermost first."""
        return self.partition_columns + ([] if self.key else [APPEND_NUMBER_COLUMN])

    @property
    def hidden_columns(self) -> list[str]:
        """The physical partition columns that are not part of the schema."""
        return [name for name in self.folder_columns if name not in self.schema.names]

    @property
    def file_order(self) -> list[str]:
        """The columns that define the sort order across and within files."""
        return list(
            dict.fromkeys([*self.partition_columns, *(self.cluster_by or self.key)])
        )

    def unpartitioned(self) -> TableSpec:
        """Return a copy of this spec without partitioning."""
        return replace(self, partition_by=None, partition_sql=None)

    def as_stored(self, schema: StructType) -> StructType:
        """Return ``schema`` as it appears in the catalog, with physical partition columns last."""
        partition_types = {
            self.partition_by: self.partition_type,
            APPEND_NUMBER_COLUMN: LongType(),
        }
        data_fields = [
            field for field in schema if field.name not in self.folder_columns
        ]
        return StructType(
            data_fields
            + [StructField(name, partition_types[name]) for name in self.folder_columns]
        )

    def typed(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, then add the partition column."""
        column_types = (
            (field.name, field.dataType.simpleString()) for field in self.schema
        )
        cast_exprs = (
            f"cast({name} AS {data_type}) AS {name}" for name, data_type in column_types
        )
        return self.with_partition(df.selectExpr(*cast_exprs))

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the derived partition column if the table has one and it is missing from ``df``."""
        if not self.partition_sql or self.partition_by in df.columns:
            return df
        return df.withColumn(self.partition_by, F.expr(self.partition_sql))

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in ``df``.

        Partitions are date ranges or buckets, so the result is small. An unpartitioned table is
        treated as a single partition with the value None.
        """
        partitions_df = (
            self.with_partition(df).select(self.partition_by or F.lit(None)).distinct()
        )
        return [value for (value,) in partitions_df.collect()]

    def folder_of(self, partition: Partition) -> str:
        """Return the Hive-style directory name for a partition value."""
        return (
            f"{self.partition_by}={NULL_PARTITION if partition is None else partition}"
        )

    def partition_in(self, path: str) -> Partition:
        """Parse the partition value from a path relative to the table root."""
        column_name, _, value = path.partition("/")[0].partition("=")
        if column_name != self.partition_by or value == NULL_PARTITION:
            return None
        return (
            date.fromisoformat(value)
            if self.partition_type == DateType()
            else int(value)
        )

    def in_file_order(self, df: DataFrame) -> DataFrame:
        """Sort within each Spark partition by the table's sort order, without a shuffle."""
        df = self.with_partition(df)
        return df.sortWithinPartitions(*self.file_order) if self.file_order else df

    def clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort ``df`` so that output files cover non-overlapping ranges."""
        if not self.file_order:
            return df
        return self.in_file_order(
            repartition_by_balanced_range(self.with_partition(df), self.file_order)
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by partition column and sort it, letting Spark split skewed partitions.

        Unlike ``clustered``, this needs no sampling pass, so expensive input is computed only once.
        """
        rebalanced_df = self.with_partition(df).hint(
            "rebalance", *self.partition_columns
        )
        return self.in_file_order(rebalanced_df)
