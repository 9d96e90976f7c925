"""Streaming file sources for Parquet directories."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a reader that accepts files of any age; Spark's default ``maxFileAge`` is a week."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream existing and newly added Parquet files from ``path``."""
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)
    )


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    num_batches: int,
    scratch_dir: str,
) -> DataFrame:
    """Replay Parquet files in about ``num_batches`` micro-batches to backfill a streaming job.

    Micro-batches consume whole files, so if there are too few, the data is first split into
    smaller files in ``scratch_dir``.
    """
    df = spark.read.schema(schema).parquet(path)
    if (num_files := _count_files(spark, path)) < max(num_batches, 2):
        target_num_files = num_batches * max(1, df.rdd.getNumPartitions())
        rows_per_file = math.ceil(df.count() / target_num_files)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(scratch_dir)
        path = scratch_dir
        num_files = _count_files(spark, scratch_dir)
    return read_parquet_stream(spark, path, schema, math.ceil(num_files / num_batches))


def _count_files(spark: SparkSession, path: str) -> int:
    return spark.read.format("binaryFile").load(path).count()
