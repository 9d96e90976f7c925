"""The landing folder, where downloads arrive as files, each appearing only once it is complete."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.text import trim_whitespace
from quotemill.operators.downloads import FORMATS, build_landing_file_name
from quotemill.session import default_settings
from quotemill.sources.feeds import create_file_stream_reader
from quotemill.sources.folders import StoragePath

# Matches the glob characters * ? [ \ ] { } in URI-encoded form, as Spark reports file names.
_GLOB_CHAR_PATTERN = "[*]|%(3F|5B|5C|5D|7B|7D)"


def write_landing_files(
    downloads_df: DataFrame, landing_dir: str, formats: tuple[str, ...] = FORMATS
) -> None:
    """Put archived downloads into a landing folder, one file per row with a ``file_text``.

    Executors write the files. A retried task writes the same names again, so none is doubled.
    """
    landing_path = StoragePath.of(downloads_df.sparkSession, landing_dir)
    landing_path.make_folder()
    uri = landing_path.uri().replace("s3a://", "s3://", 1)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        for batch in batches:
            for name, text in zip(batch["name"], batch["file_text"]):
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(text.as_buffer())
                file_system.move(temp_path, f"{path}/{name}")
        return iter(())

    files_df = downloads_df.filter(
        F.isnotnull("file_text") & F.col("file_format").isin(*formats)
    )
    output_df = files_df.select(
        build_landing_file_name().alias("name"), "file_text"
    ).hint("rebalance", "name")
    output_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def small_file_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that tunes Spark for reading small landed files.

    The settings must stay in effect for as long as a stream runs. Most downloads are a few hundred
    bytes, and by default Spark would launch one listing task per streamed file and one read task
    per 32 files.
    """
    num_cores = str(spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
        "spark.sql.files.openCostInBytes": "64k",
    }
    return default_settings(spark, settings)


def list_file_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the ``file_name`` of each landed file without reading its contents."""
    files_df = spark.read.format("binaryFile").load(landing_dir)
    return files_df.select(_decode_file_name(F.col("_metadata.file_name")))


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the non-blank lines of landed files, with their file name and input split offset."""
    lines_df = spark.read.text(landing_dir, lineSep="\n")
    return _select_lines_with_metadata(lines_df, F.col("_metadata.file_name"))


def stream_lines(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream lines from files as they land, with the same output as ``read_lines``."""
    reader = create_file_stream_reader(spark, files_per_batch).option("lineSep", "\n")
    # Spark reads every file in a micro-batch twice if any file name looks like a glob pattern.
    file_name = F.col("_metadata.file_name")
    glob_error = F.raise_error(
        F.concat(F.lit("Wildcards must be URL-encoded in the name "), file_name)
    )
    return _select_lines_with_metadata(
        reader.text(landing_dir),
        F.when(file_name.rlike(_GLOB_CHAR_PATTERN), glob_error).otherwise(file_name),
    )


def _decode_file_name(encoded_name: Column) -> Column:
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _select_lines_with_metadata(lines_df: DataFrame, encoded_name: Column) -> DataFrame:
    return lines_df.filter(trim_whitespace("value") != "").select(
        F.col("value").alias("line"),
        _decode_file_name(encoded_name),
        F.col("_metadata.file_block_start").alias("split_start"),
    )
