"""Exact deduplication by chunk manifests, using only Spark SQL functions.

Each text is split by content-defined chunking, and each distinct chunk gets an identifier. The
ordered identifiers form the text's manifest (the ``recipe`` column). Two texts are equal if and
only if their manifests are. Full texts are never shuffled. Chunks are shuffled once, after
map-side deduplication, to check for digest collisions.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.documents import WHITESPACE, text_or_empty
from quotemill.operators.joins import join_summary
from quotemill.sources.scratch import checkpoint_dataframe

MIN_CHUNK_BYTES, MAX_CHUNK_BYTES = 512, 8192
# A chunk ends where two bytes match the two bytes six positions earlier. Unlike a fixed delimiter,
# this occurs every few hundred bytes in any writing system.
BOUNDARY, BOUNDARY_BYTES = r"(..)....\1", 8
# Maps each byte to the code point of the same value, so that a regex can match raw bytes.
BYTE_STRING_ENCODING = "ISO-8859-1"

Transform = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from a text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Transform = without_white_space,
    digest: Transform = F.xxhash64,
) -> DataFrame:
    """Group the documents (doc_id, text) whose normalised texts are equal.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's
    ``text_sha256``. Each group keeps the document with the most code points, breaking ties by
    smallest id. Null, empty and blank texts form one group. Duplicate rows count once, rows
    without an id are dropped, and empty input returns no rows.
    """
    manifests = checkpoint_dataframe(build_chunk_manifests(docs, normalize, digest))
    groups = manifests.groupBy("recipe").agg(
        F.min(F.struct(-F.col("code_points"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    return join_summary(manifests, groups, ["recipe"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.expr("doc_id = keep_id AS kept"),
        "text_sha256",
    )


def build_chunk_manifests(
    docs: DataFrame,
    normalize: Transform = without_white_space,
    digest: Transform = F.xxhash64,
) -> DataFrame:
    """Return each document's ``doc_id``, ``code_points``, ``text_sha256`` and ``recipe`` manifest.

    A chunk is identified by its ``digest`` and its ``variant``, which is its index among the
    distinct chunks with that digest. A weak digest is therefore slower but never merges different
    texts.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id",
        F.length(text_or_empty()).alias("code_points"),
        normalize(text_or_empty()).alias("text"),
    )
    doc_columns = ("doc_id", "code_points", "text_sha256")
    chunks = (
        texts.withColumn("text_sha256", F.sha2("text", 256))
        .select(
            *doc_columns,
            F.posexplode_outer(split_content_defined_chunks(F.col("text"))).alias(
                "at", "chunk"
            ),
        )
        .withColumn("chunk", F.encode(text_or_empty("chunk"), BYTE_STRING_ENCODING))
        .withColumn("digest", digest(F.col("chunk")))
    )
    # Checkpoint the collisions so Spark knows their size. It broadcasts them if they are few, as
    # they nearly always are, and otherwise shuffles the chunks again.
    collisions = checkpoint_dataframe(_resolve_digest_collisions(chunks))
    resolved_chunks = chunks.join(collisions, ["digest", "chunk"], "left").fillna(
        0, ["variant"]
    )
    entries = F.collect_set(F.struct("at", "digest", "variant"))
    return resolved_chunks.groupBy(*doc_columns).agg(
        F.sort_array(entries).alias("recipe")
    )


def split_content_defined_chunks(text: Column) -> Column:
    """Split a text's UTF-8 bytes into chunks, returned as strings with one character per byte.

    A boundary depends only on the bytes just before it, so an edit leaves later chunks unchanged.
    """
    min_prefix = MIN_CHUNK_BYTES - BOUNDARY_BYTES
    max_extra = MAX_CHUNK_BYTES - MIN_CHUNK_BYTES
    pattern = rf"(?s).{{1,{min_prefix}}}+.{{0,{max_extra}}}?(?:{BOUNDARY}|\z)|.{{1,{MAX_CHUNK_BYTES}}}"
    return F.regexp_extract_all(
        F.decode(text.cast("binary"), BYTE_STRING_ENCODING), F.lit(pattern), 0
    )


def _resolve_digest_collisions(chunks: DataFrame) -> DataFrame:
    """Find distinct chunks that share a digest and assign each a ``variant`` index."""
    chunks_by_digest = chunks.groupBy("digest").agg(
        F.collect_set("chunk").alias("contents")
    )
    variants = F.posexplode(F.sort_array("contents")).alias("variant", "chunk")
    return chunks_by_digest.filter(F.size("contents") > 1).select("digest", variants)
