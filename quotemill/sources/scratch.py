"""Checkpointing and caching of intermediate results that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.errors import QuotemillError
from quotemill.sources.folders import StoragePath, write_parquet

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def new_scratch_folder(spark: SparkSession, prefix: str) -> StoragePath:
    """A path that nothing uses yet, inside the shared folder named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave that setting out.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise QuotemillError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return StoragePath.of(spark, checkpoint_dir) / f"{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to scratch files that are deleted on JVM exit."""
    path = new_scratch_folder(rows.sparkSession, "rows")
    checkpointed_df = _write_and_read(rows, path, ())
    path.remove_at_exit()
    return checkpointed_df


@contextmanager
def written_out(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Truncate lineage by writing ``rows`` to scratch files that are deleted on context exit."""
    path = new_scratch_folder(rows.sparkSession, "rows")
    try:
        yield _write_and_read(rows, path, partition_by)
    finally:
        path.remove()


def _write_and_read(
    rows: DataFrame, path: StoragePath, partition_by: Sequence[str]
) -> DataFrame:
    write_parquet(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Partitions lost with an executor are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
