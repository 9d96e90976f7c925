"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class StoragePath:
    """A file or directory path, accessed through the same Hadoop FileSystem that Spark uses."""

    def __init__(self, file_system, hadoop_path) -> None:
        self._file_system = file_system
        self._path = hadoop_path

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> StoragePath:
        """Resolve ``path`` against the session's default file system."""
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(file_system, file_system.makeQualified(hadoop_path))

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._file_system, self._path.suffix(f"/{name}"))

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def uri(self) -> str:
        """Return the path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def names(self, depth: int = 1) -> list[str]:
        """List relative paths ``depth`` levels down, excluding those Spark treats as hidden.

        Each entry requires a JVM call, so use this for directories and let Spark list data files.
        """
        if depth > 1:
            return [
                f"{child}/{subpath}"
                for child in self.names()
                for subpath in (self / child).names(depth - 1)
            ]
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def remove(self) -> None:
        """Recursively delete this directory. Only use on a directory the caller just created."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but defer deletion until the application exits."""
        self._file_system.deleteOnExit(self._path)


def write_parquet(
    df: DataFrame, path: StoragePath, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame as Parquet to ``path``, which must not already exist."""
    # A single row can hold a multi-megabyte model, so start checking the writer's buffer size
    # after the first row instead of the default 100.
    writer = df.write.option("parquet.page.size.row.check.min", 1)
    writer.partitionBy(*partition_by).parquet(str(path))
