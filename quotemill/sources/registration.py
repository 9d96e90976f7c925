"""Table and view registration in the Spark session catalog."""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from quotemill.errors import QuotemillError
from quotemill.sources.folders import StoragePath


class CatalogEntry:
    """Registers Parquet files as an external table, so the catalog never deletes them."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        namespace_path: StoragePath,
        table_name: str,
    ) -> None:
        self._spark = spark
        self._namespace = namespace
        self._namespace_folder = namespace_path
        self._table = table_name
        self._comment = f"Maintained by quotemill in {namespace_path}"
        self.name = f"{namespace}.{table_name}"

    def sibling(self, suffix: str) -> "CatalogEntry":
        """Return an entry in the same namespace with ``suffix`` appended to the table name."""
        table_name = f"{self._table}_{suffix}"
        return CatalogEntry(
            self._spark, self._namespace, self._namespace_folder, table_name
        )

    def points_to(self, path: StoragePath) -> bool:
        """Return whether the table location ends with the directory name of ``path``."""
        return self._description().get("location", "").endswith(f"/{path.name}")

    def point_to(
        self, path: StoragePath, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Register the files at ``path`` as this table without exposing partial data to readers.

        If only the location of an unpartitioned table changes, the update is atomic and the table
        stays available throughout.
        """
        is_external = self._description().get("type") == "EXTERNAL"
        if is_external and not partition_by and self._has_columns(schema):
            self._spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(path)}"
            )
            return
        staging_entry = self.sibling("next")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self._spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._namespace}"
            f" LOCATION {_quote_sql_string(self._namespace_folder)}"
        )
        staging_entry._drop()
        self._spark.sql(
            f"CREATE TABLE {staging_entry.name} ({schema.toNullable().toDDL()}) USING parquet"
            f" {partition_clause} LOCATION {_quote_sql_string(path)} COMMENT {_quote_sql_string(self._comment)}"
        )
        if partition_by:
            self._spark.sql(f"REPAIR TABLE {staging_entry.name}")
        self._drop()
        self._spark.sql(
            f"ALTER TABLE {staging_entry.name} RENAME TO {self._two_part_name()}"
        )

    def define_as(self, query: str) -> None:
        """Create or replace this entry as a view defined by ``query``."""
        if self._description().get("type") == "EXTERNAL":
            self._drop()
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} COMMENT {_quote_sql_string(self._comment)} AS {query}"
        )

    def refresh(self, partition_dirs: Collection[str] | None) -> None:
        """Invalidate cached file listings and sync partitions with ``partition_dirs``, if given."""
        self._spark.catalog.refreshTable(self.name)
        if partition_dirs is not None:
            registered_partitions = {
                name
                for (name,) in self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            }
            if registered_partitions != set(partition_dirs):
                self._spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")

    def _description(self) -> dict:
        """Return the catalog metadata, raising if the table does not belong to this warehouse."""
        if not self._spark.catalog.tableExists(self.name):
            return {}
        metadata = json.loads(
            self._spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )
        if metadata.get("comment") != self._comment:
            raise QuotemillError(
                f"The name {self.name} is taken by a table outside this warehouse"
            )
        return metadata

    def _has_columns(self, schema: StructType) -> bool:
        return (
            self._spark.table(self.name).schema.simpleString() == schema.simpleString()
        )

    def _two_part_name(self) -> str:
        return f"{self._namespace.rpartition('.')[2]}.{self._table}"

    def _drop(self) -> None:
        if table_type := self._description().get("type"):
            self._spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.name}"
            )


def _quote_sql_string(value: StoragePath | str) -> str:
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
