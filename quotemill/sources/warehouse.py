"""A directory of tables, organized into four namespaces, that jobs use to exchange data."""

from __future__ import annotations

import re
import uuid
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.folders import StoragePath
from quotemill.sources.scratch import new_scratch_folder
from quotemill.sources.tables import Table, TableSpec


@dataclass(frozen=True)
class Namespaces:
    """The catalog namespace of each layer, as ``schema`` or ``catalog.schema``."""

    raw: str = "raw"
    clean: str = "clean"
    analytics: str = "analytics"
    serving: str = "serving"

    def __post_init__(self) -> None:
        for name in astuple(self):
            if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
                raise ValueError(f"Not a valid namespace: {name!r}")


class Warehouse:
    """Resolves tables under ``root`` and lazily registers them in the session catalog."""

    def __init__(
        self, spark: SparkSession, root: str, namespaces: Namespaces = Namespaces()
    ):
        self.spark = spark
        self.root = StoragePath.of(spark, root)
        self.namespaces = namespaces

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with unique namespaces in the cluster's shared directory."""
        suffix = uuid.uuid4().hex[:12]
        namespaces = Namespaces(*(f"{name}_{suffix}" for name in astuple(Namespaces())))
        return cls(spark, str(new_scratch_folder(spark, "warehouse")), namespaces)

    def table(self, spec: TableSpec) -> Table:
        """Return the table described by ``spec``, whether or not it exists yet."""
        namespace = getattr(self.namespaces, spec.layer)
        return Table(
            self.spark, spec, namespace, self.root / namespace.rpartition(".")[2]
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Return the current rows of a table."""
        return self.table(spec).read()
