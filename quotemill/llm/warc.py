"""Write and read payload-deduplicated web archives, and resolve their revisit records.

Only headers are shuffled by payload digest. I/O goes through Spark's built-in data sources, so any
file system works and a failed task leaves no partial output. The files keep Spark's part-file
names, but are standard WARC files with per-record compression.
"""

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.documents import text_or_empty
from quotemill.llm.warc_records import format_record, parse_records
from quotemill.operators.joins import join_summary
from quotemill.sources.scratch import checkpoint_dataframe, written_out

CAPTURE_KEY = ("page_id", "url", "date")
HEADERS_SCHEMA = (
    "record_id string, record_type string, refers_to_record string, page_id long, url string, "
    "date string, payload_digest string, payload_bytes long, http_headers binary"
)
HTTP_HEADERS_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
RECORD_BATCH_SIZE = 256


def pages_to_captures(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert ``pages`` (page_id, url, html) to UTF-8 captures, treating null html as empty."""
    payload = text_or_empty("html").cast("binary")
    return pages.select(
        "page_id",
        "url",
        F.lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}").alias(
            "date"
        ),
        F.format_string(HTTP_HEADERS_TEMPLATE, F.length(payload))
        .cast("binary")
        .alias("http_headers"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    output_dir: str,
    min_payload_bytes: int = 1000,
    records_per_file: int = 4000,
) -> None:
    """Write ``captures`` (page_id, url, date, http_headers, payload) to a new ``output_dir``.

    Identical payloads of at least ``min_payload_bytes`` are deduplicated: the capture with the
    largest page id (then url, then date) is written as a response and the others as revisits.
    Smaller payloads are cheaper to store again. A null url is written as ``about:blank``, duplicate
    rows are preserved, and an empty input produces an archive with no records.
    """
    hashed = captures.select(
        F.struct(*CAPTURE_KEY).alias("capture"),
        F.sha1("payload").alias("payload_digest"),
        # SHA-1 collisions can be crafted, so a second hash must also match.
        F.xxhash64("payload").alias("check"),
        "http_headers",
        "payload",
    )
    hash_columns = ["payload_digest", "check"]
    candidates = hashed.where(F.length("payload") >= min_payload_bytes).select(
        "capture", *hash_columns
    )

    @F.arrow_udf("binary")
    def format_without_last_byte(records: pa.Array) -> pa.Array:
        return pa.array(
            (format_record(record.as_py())[:-1] for record in records), pa.binary()
        )

    with written_out(candidates) as headers, written_out(
        _find_revisits(headers, hash_columns)
    ) as revisits:
        joined = hashed.join(revisits, ["capture", *hash_columns], "left")
        record = F.struct(
            "capture.*", "payload_digest", "http_headers", "payload", "original"
        )
        writer = joined.select(format_without_last_byte(record).cast("string")).write
        # The text writer appends a separator to each row, which restores the record's last byte.
        writer.option("maxRecordsPerFile", records_per_file).text(
            output_dir, "none", lineSep="\0"
        )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the responses and revisits at ``path`` as ``HEADERS_SCHEMA`` plus optional ``payload``.

    A revisit has no payload or size until it is resolved. Each task holds one compressed file in
    memory at a time. A corrupt file fails the job with an error that names the file.
    """
    schema = StructType.fromDDL(HEADERS_SCHEMA + ", payload binary" * payloads)
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                try:
                    for records in batched(
                        parse_records(content.as_py()), RECORD_BATCH_SIZE
                    ):
                        yield pa.RecordBatch.from_pylist(list(records), arrow_schema)
                except (ValueError, EOFError, OSError, zlib.error) as error:
                    raise ValueError(
                        f"{file_path} is not a sound archive: {error}"
                    ) from error

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(parse_files, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the headers of ``records``, joining each revisit to the response with its payload.

    Among responses with the same digest, a revisit matches the one it references by record id,
    falling back to the one with the largest page id. ``refers_to_record``, ``refers_to`` (the page
    id) and ``payload_bytes`` come from that response, and are null if there is no match. Both
    reference columns are null for responses.
    """
    headers = checkpoint_dataframe(records.drop("payload"))
    responses = headers.where("record_type = 'response'")
    max_response = F.max(F.struct("page_id", "record_id", "payload_bytes"))
    by_record_id = responses.groupBy(
        "payload_digest", F.col("record_id").alias("refers_to_record")
    )
    revisits = join_summary(
        headers.where("record_type = 'revisit'"),
        by_record_id.agg(max_response.alias("named")),
        ["payload_digest", "refers_to_record"],
        "left",
    )
    latest_by_digest = responses.groupBy("payload_digest").agg(
        max_response.alias("latest")
    )
    original = F.coalesce("named", "latest")
    resolved = join_summary(
        revisits, latest_by_digest, ["payload_digest"], "left"
    ).withColumns(
        {
            "refers_to_record": original["record_id"],
            "refers_to": original["page_id"],
            "payload_bytes": original["payload_bytes"],
        }
    )
    originals = responses.drop("refers_to_record")
    return resolved.drop("named", "latest").unionByName(
        originals, allowMissingColumns=True
    )


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read every record at ``path`` as a capture with its full payload (null if unresolved)."""
    resolved = resolve_revisits(read_archives(spark, path, payloads=False))
    revisits = checkpoint_dataframe(resolved.where("record_type = 'revisit'"))
    responses = read_archives(spark, path).where("record_type = 'response'")
    join_key = ["refers_to_record"]
    payloads = responses.selectExpr("record_id AS refers_to_record", "payload")
    referenced = payloads.join(
        revisits.select(join_key).distinct(), join_key, "semi"
    ).dropDuplicates(join_key)
    restored = join_summary(revisits, referenced, join_key, "left")
    columns = (*CAPTURE_KEY, "http_headers", "payload")
    return responses.select(*columns).unionByName(restored.select(*columns))


def deduplicate_archives(
    spark: SparkSession, path: str, output_dir: str, min_payload_bytes: int = 1000
) -> None:
    """Merge the archives at ``path`` into payload-deduplicated archives in ``output_dir``.

    A revisit with no matching response fails the job, because its payload would be lost.
    """
    missing_error = F.raise_error(
        F.format_string("No response has the payload of %s", "url")
    )
    captures = read_captures(spark, path).withColumn(
        "payload", F.coalesce("payload", missing_error)
    )
    write_archives(captures, output_dir, min_payload_bytes)


def _find_revisits(headers: DataFrame, hash_columns: list[str]) -> DataFrame:
    originals = headers.groupBy(hash_columns).agg(F.max("capture").alias("original"))
    return join_summary(headers.distinct(), originals, hash_columns).where(
        "capture != original"
    )
