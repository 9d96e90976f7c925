"""Shared document helpers: text access, word counts, label sampling and document selection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.sources.scratch import checkpoint_dataframe

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A broadcast hash table with this many ids and their decisions takes about 60 MB.
MAX_BROADCAST_IDS = 1_000_000


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text, using ASCII whitespace as the delimiter."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def sample_labelled_documents(labels: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` documents from ``labels`` (doc_id, label) by a seeded hash of the id.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels.
    """
    valid = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    bounds = valid.groupBy("doc_id").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    unique = bounds.filter("low = high").select(
        "doc_id", F.col("low").cast("int").alias("label")
    )
    return unique.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(size)


def select_documents(
    docs: DataFrame, decisions: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Emit each full document row as many times as ``decisions`` (doc_id, copies) specifies.

    Documents without an id or a decision are dropped. Rows that share an id are deduplicated to
    the one with the longest text, and the largest ``copies`` value for that id applies.

    If ids are unique and at most ``max_broadcast_ids`` documents are dropped or repeated, their ids
    are broadcast and no text is shuffled. Otherwise texts are shuffled once, with the same result.
    """
    rows = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("document")
    )
    overrides = checkpoint_dataframe(_find_copy_overrides(rows, decisions))
    num_overrides, num_duplicates = overrides.selectExpr(
        "count(*)", "count_if(rows > 1)"
    ).first()
    if num_duplicates:
        longest_first = Window.partitionBy("doc_id").orderBy(
            F.length("document.text").desc(), "document.text"
        )
        rows = rows.withColumn("place", F.row_number().over(longest_first)).filter(
            "place = 1"
        )
    if num_overrides <= max_broadcast_ids:
        overrides = F.broadcast(overrides)
    copies = F.array_repeat("document", F.coalesce("copies", F.lit(1)))
    return rows.join(overrides, "doc_id", "left").select(F.inline(copies))


def _find_copy_overrides(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return (doc_id, rows, copies) for documents with duplicate rows or ``copies != 1``."""
    doc_ids = docs.select("doc_id", F.lit(True).alias("present"))
    copy_counts = decisions.select("doc_id", F.col("copies").cast("int"))
    return (
        doc_ids.unionByName(copy_counts, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.expr("count(present) AS rows"),
            F.expr("coalesce(max(copies), 0) AS copies"),
        )
        .filter("rows > 1 OR (rows = 1 AND copies != 1)")
    )
