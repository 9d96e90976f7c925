"""Named Parquet tables that support append, overwrite and upsert."""

from __future__ import annotations

import json
import time
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.errors import MissingTableError, QuotemillError, IncompleteWriteError
from quotemill.operators import merge
from quotemill.sources.folders import StoragePath, write_parquet
from quotemill.sources.registration import CatalogEntry
from quotemill.sources.scratch import cached
from quotemill.sources.specs import APPEND_NUMBER_COLUMN, Partition, TableSpec
from quotemill.sources.staging import TableFolder

# Per-version metadata files: the data schema, and the path and schema of attached external files.
_SCHEMA, _BASE = "_schema", "_base"

Partitions = Collection[Partition] | None
"""A subset of a table's partitions; None selects the whole table."""


class Table:
    """A catalog table. ``read`` sees all of a write or none of it, and raises otherwise."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        namespace: str,
        namespace_dir: StoragePath,
    ) -> None:
        self._entry = CatalogEntry(spark, namespace, namespace_dir, spec.name)
        self._folder = TableFolder(namespace_dir / spec.name)
        self._entry_is_current = False
        self.spark = spark
        self.spec = spec
        self.namespace = namespace
        self.name = self._entry.name

    def exists(self) -> bool:
        """Return whether the table exists in storage, regardless of which session created it."""
        return self._folder.live() is not None

    def create(self) -> Table:
        """Create the namespace and typed table if missing, and recover any interrupted write."""
        if not self.recover().exists():
            self._folder.add_version(StoragePath.make_folder)
            self._announce()
        return self

    def recover(self) -> Table:
        """Complete any interrupted write. Only the table's writer may call this."""
        self._folder.finish_pending(self._announce)
        return self

    def attach(self, path: str, schema: StructType | None = None) -> Table:
        """Initialize the table from external Parquet files without copying or modifying them.

        Appended rows are stored separately. Any other write migrates the table to its own
        directory and layout. Does nothing if the table already exists.
        """
        if not self.exists():
            schema = schema or self.spark.read.parquet(path).schema
            base_json = json.dumps(
                [str(StoragePath.of(self.spark, path)), schema.jsonValue()]
            )
            self._folder.add_version(
                lambda staging_dir: (staging_dir / _BASE).write_text(base_json)
            )
        return self

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Return the table's current rows, optionally filtered to the given partitions."""
        return self._within(self._scan(), partitions).drop(*self.spec.hidden_columns)

    def read_between(self, start: Partition, end: Partition) -> DataFrame:
        """Return the rows in the partitions from ``start`` to ``end``, inclusive."""
        in_range = F.col(self.spec.partition_by).between(start, end)
        return (
            self.spec.with_partition(self._scan())
            .filter(in_range)
            .drop(*self.spec.hidden_columns)
        )

    def files(self) -> DataFrame:
        """Return the ``file_path``, ``file_bytes`` and ``partition`` of each managed file.

        Uses only the directory listing; no file is opened.
        """
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        partition_value = F.regexp_extract(
            "path", f".*/{self.spec.partition_by}=([^/]*)/", 1
        )
        return reader.load(str(self._live())).select(
            F.col("path").alias("file_path"),
            F.col("length").alias("file_bytes"),
            partition_value.try_cast(self.spec.partition_type).alias("partition"),
        )

    def stored_bytes(self) -> int:
        """Return the total size in bytes of the table's managed files."""
        return self.files().agg(F.sum("file_bytes")).first()[0] or 0

    def superseded_folders(self) -> list[str]:
        """List superseded versions and partitions. Deleting them is left to a retention policy."""
        return [str(folder) for folder in self._folder.superseded()]

    def has_appended(self, label: str) -> bool:
        """Return whether an append with ``once=label`` has been committed."""
        return self.recover()._folder.has_finished(label)

    def last_append(self) -> int:
        """Return the latest append sequence number, which increases monotonically from 0."""
        return max((append_number for _, append_number in self._appends()), default=0)

    def appended_after(self, last_seen: int) -> set[Partition]:
        """Return the partitions appended to since ``last_append`` returned ``last_seen``."""
        return {
            partition
            for partition, append_number in self._appends()
            if append_number > last_seen
        }

    def append(self, df: DataFrame, once: str | None = None) -> None:
        """Append rows to a log table. ``once`` is an idempotency key: repeat appends are skipped."""
        if self.spec.key:
            raise QuotemillError(
                f"Table {self.name} has a key, so rows must be upserted"
            )
        base = self.create()._base()
        if base and not set(base[1].names) <= set(self.spec.schema.names):
            raise QuotemillError(
                f"The files attached to {self.name} have columns that it lacks"
            )

        def write_staged(staging_dir: StoragePath) -> list[str]:
            self._save(
                self.spec.clustered(self.spec.typed(df)),
                staging_dir,
                self._next_append(),
            )
            return staging_dir.names(depth=len(self.spec.folder_columns))

        if once is None or not self._folder.has_finished(once):
            self._folder.swap_in(write_staged, self._announce, once)

    def append_row(self, values: Mapping[str, object], once: str | None = None) -> None:
        """Append a single row, such as a progress record."""
        row_df = self.spark.range(1, numPartitions=1)
        self.append(
            row_df.withColumns({name: F.lit(value) for name, value in values.items()}),
            once,
        )

    def overwrite(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite data and schema. ``arranged`` preserves the input's partitioning and order."""
        append_number = self.recover()._next_append()

        def write_staged(staging_dir: StoragePath) -> None:
            self._save(
                df if arranged else self.spec.clustered(df), staging_dir, append_number
            )
            (staging_dir / _SCHEMA).write_text(df.schema.json())

        self._folder.add_version(write_staged)
        self._announce()

    def replace_partitions(self, df: DataFrame, partitions: Partitions) -> None:
        """Overwrite the given partitions with ``df``, preserving its Spark partitioning and order.

        On a log table this does not count as an append, so it must only reorganize ``own_rows``.
        """
        if partitions is None or not self.spec.partition_by:
            self.overwrite(df, arranged=True)
            return

        def write_staged(staging_dir: StoragePath) -> list[str]:
            self._save(df, staging_dir, self.last_append())
            partition_dirs = [
                self.spec.folder_of(partition) for partition in partitions
            ]
            for empty_dir in set(partition_dirs) - set(staging_dir.names()):
                (staging_dir / empty_dir).make_folder()
            return partition_dirs

        self.recover()._folder.swap_in(write_staged, self._announce)

    def own_rows(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions from managed files only, excluding attached external files."""
        live_dir, spec = self._live(), self.spec
        paths = (
            [live_dir / spec.folder_of(p) for p in partitions]
            if spec.partition_by
            else [live_dir]
        )
        schema = spec.as_stored(spec.schema if self._base() else self._scan().schema)
        reader = self.spark.read.schema(schema).option("basePath", str(live_dir))
        return reader.parquet(*map(str, paths)).drop(APPEND_NUMBER_COLUMN)

    def upsert(
        self,
        df: DataFrame,
        version: Column | str | None = None,
        stamp: str | None = None,
    ) -> None:
        """Insert new keys and update existing rows; with ``version``, older updates are ignored.

        Only partitions with changed rows are rewritten. Without ``version``, change detection is
        cheaper given ``stamp``, a column that typically increases with each change, such as a
        load timestamp. It does not affect which row is kept.
        """
        spec = self.spec
        if not spec.key:
            raise QuotemillError(f"Table {self.name} has no key to merge on")
        merge_key = list(dict.fromkeys([*spec.partition_columns, *spec.key]))
        # Refresh the catalog so that the merge reads exactly the files it will replace.
        self.create()._announce()
        # Avoid caching the input again if the caller has already cached it.
        with cached(df if df.is_cached else spec.typed(df)) as cached_df:
            df = spec.typed(cached_df)
            changed_partitions, row_count = self._changed_by(
                df, merge_key, version, stamp
            )
            if changed_partitions != []:
                target_df = spec.typed(self.read(changed_partitions))
                source_df = self._within(df, changed_partitions)
                merged_df = merge.merge_if_newer(
                    target_df, source_df, merge_key, version, row_count
                )
                self.replace_partitions(
                    spec.in_file_order(merged_df), changed_partitions
                )

    def replace_groups(self, df: DataFrame, groups_df: DataFrame) -> None:
        """Replace all existing rows that match a row of ``groups_df`` with ``df``.

        Every row of ``df`` must belong to one of these groups, and each group to a single
        partition. Other partitions are not rewritten.
        """
        self.create()._announce()
        if (changed_partitions := self._to_rewrite(groups_df)) != []:
            target_df = self.spec.typed(self.read(changed_partitions))
            source_df = self.spec.typed(df)
            merged_df = merge.replace_groups(target_df, source_df, groups_df)
            self.replace_partitions(self.spec.gathered(merged_df), changed_partitions)

    def expose_view(self, view_name: str) -> None:
        """Create or replace a view of all columns in the table's namespace."""
        columns = ", ".join(f"`{column}`" for column in self.read().columns)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.namespace}.{view_name} AS SELECT {columns} FROM {self.name}"
        )

    def _changed_by(
        self,
        df: DataFrame,
        merge_key: list[str],
        version: Column | str | None,
        stamp: str | None,
    ) -> tuple[list[Partition] | None, int | None]:
        """Return the partitions that upserting ``df`` rewrites and the merge row count, if known.

        Row-level comparison needs a shuffle, so it runs only where partition stats are inconclusive.
        """
        spec = self.spec
        if not (candidates := self._to_rewrite(df)):
            return candidates, None
        target_df = spec.typed(self.read(candidates))
        stats = merge.compute_merge_stats(
            target_df, df, spec.partition_by or F.lit(None), version, stamp
        )
        changed_partitions = [p for p in candidates if stats[p].surely_changes]
        if inconclusive := [p for p in candidates if not stats[p].surely_changes]:
            target_df = spec.typed(self.read(inconclusive))
            source_df = self._within(df, inconclusive)
            row_count = sum(stats[p].rows for p in inconclusive)
            changes_df = merge.effective_rows(
                target_df, source_df, merge_key, version, row_count
            )
            changed_partitions += spec.partitions_of(changes_df)
        return changed_partitions, sum(stats[p].rows for p in changed_partitions)

    def _to_rewrite(self, df: DataFrame) -> list[Partition] | None:
        """Return the partitions affected by ``df``, or None (all) if external files are attached."""
        return None if self._base() else self.spec.partitions_of(df)

    def _within(self, df: DataFrame, partitions: Partitions) -> DataFrame:
        if partitions is None:
            return df
        if not (partition_col := self.spec.partition_by):
            return df if partitions else df.limit(0)
        predicate = F.col(partition_col).isin(
            [value for value in partitions if value is not None]
        )
        if None in partitions:
            predicate |= F.isnull(partition_col)
        return self.spec.with_partition(df).filter(predicate)

    def _save(self, df: DataFrame, output_dir: StoragePath, append_number: int) -> None:
        if not self.spec.key:
            df = df.withColumn(APPEND_NUMBER_COLUMN, F.lit(append_number))
        write_parquet(
            self.spec.with_partition(df), output_dir, self.spec.folder_columns
        )

    def _appends(self) -> list[tuple[Partition, int]]:
        if self.spec.key or not self.exists():
            return []
        paths = self._live().names(depth=len(self.spec.folder_columns))
        return [
            (self.spec.partition_in(path), int(path.rpartition("=")[2]))
            for path in paths
        ]

    def _next_append(self) -> int:
        # Use the clock as a lower bound so that numbers are not reused after a log is truncated.
        return max(self.last_append() + 1, time.time_ns() // 1000)

    def _live(self) -> StoragePath:
        if self._folder.pending():
            raise IncompleteWriteError(
                f"Run the job that writes {self.name} again to finish it"
            )
        if (live_dir := self._folder.live()) is None:
            raise MissingTableError(f"Table {self.name} does not exist")
        return live_dir

    def _base(self) -> tuple[StoragePath, StructType] | None:
        metadata_file = self._folder.live() / _BASE
        if not metadata_file.exists():
            return None
        path, schema = json.loads(metadata_file.read_text())
        return StoragePath.of(self.spark, path), StructType.fromJson(schema)

    def _scan(self) -> DataFrame:
        self._live()
        # A catalog sync invalidates every cache built on the table, so readers sync only once.
        if not self._entry_is_current:
            self._announce()
        return self.spark.table(self.name)

    def _announce(self) -> None:
        """Sync the catalog entry with storage."""
        base = self._base()
        if not base:
            self._register_own_files(self._entry)
        elif not self._folder.live().names():
            self._entry.point_to(*base)
        else:
            attached = self._entry.sibling("attached")
            appended = self._entry.sibling("appended")
            attached.point_to(*base)
            self._register_own_files(appended)
            self._entry.define_as(
                self._union_query(appended.name, attached.name, base[1])
            )
        self._entry_is_current = True

    def _register_own_files(self, entry: CatalogEntry) -> None:
        live_dir = self._folder.live()
        partition_cols = self.spec.folder_columns
        if entry.points_to(live_dir):
            entry.refresh(
                live_dir.names(depth=len(partition_cols)) if partition_cols else None
            )
            return
        schema_file = live_dir / _SCHEMA
        schema = self.spec.schema
        if schema_file.exists():
            schema = StructType.fromJson(json.loads(schema_file.read_text()))
        entry.point_to(live_dir, self.spec.as_stored(schema), partition_cols)

    def _union_query(
        self, appended_table: str, attached_table: str, attached_schema: StructType
    ) -> str:
        columns = self.spec.schema.names
        padded_columns = (
            name if name in attached_schema.names else "NULL" for name in columns
        )
        return (
            f"SELECT {', '.join(columns)} FROM {appended_table}"
            f" UNION ALL SELECT {', '.join(padded_columns)} FROM {attached_table}"
        )
