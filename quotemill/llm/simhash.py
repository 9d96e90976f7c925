"""Near-duplicate detection with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within a given Hamming distance have a value halfway between them. Each fingerprint
therefore emits all variants within half that distance, and fingerprints sharing one are linked.
"""

from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.components import connected_components
from quotemill.llm.documents import text_or_empty
from quotemill.session import get_task_count
from quotemill.sources.scratch import checkpoint_dataframe

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Small enough that a batch's per-bit counts fit in uint16.
SHINGLE_BATCH_SIZE = 2**15


def find_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group ``docs`` (doc_id, text) into connected components of similar fingerprints.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the component).
    No pair within ``max_distance`` is missed. Text with no words has fingerprint 0 and is matched
    normally. Duplicate rows are preserved, rows with a null id are dropped, and empty input returns
    no rows.
    """
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints_df = checkpoint_dataframe(
        docs.filter("doc_id IS NOT NULL").select("doc_id", fingerprint)
    )
    # Deduplicate to one node per fingerprint, regardless of how many documents share it.
    nodes = checkpoint_dataframe(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(link_similar_fingerprints(nodes, max_distance))
    labelled_nodes = nodes.join(components, "node", "left")
    return fingerprints_df.join(labelled_nodes, "fingerprint").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "node").alias("component_id"),
    )


def link_similar_fingerprints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (a, b) connecting all ``nodes`` (node, fingerprint) within ``max_distance`` bits.

    Fingerprints must be distinct, which bounds the rows per variant by the Hamming ball size (65
    for a distance of 2). A fingerprint within ``max_distance // 2`` bits of a variant is within
    ``max_distance`` of all others sharing that variant. The smallest such fingerprint is the hub;
    linking only to it gives the same connected components as linking all pairs.
    """
    if max_distance < 0:
        raise ValueError("The distance cannot be negative")
    flip_masks = F.explode(F.lit(_hamming_ball_masks((max_distance + 1) // 2))).alias(
        "flips"
    )
    partitioned_df = nodes.repartition(
        get_task_count(nodes.sparkSession), "fingerprint"
    )
    # These rows dominate the shuffle, so keep only the columns needed to recover the fingerprint.
    variants_df = partitioned_df.select("*", flip_masks).selectExpr(
        "fingerprint ^ flips AS variant", "flips"
    )
    hub_candidate = F.when(F.bit_count("flips") <= max_distance // 2, F.col("own"))
    with_hub_df = variants_df.withColumn("own", F.expr("variant ^ flips")).withColumn(
        "hub", F.min(hub_candidate).over(Window.partitionBy("variant"))
    )
    pairs_df = with_hub_df.filter("own != hub").select("own", "hub").distinct()
    return (
        pairs_df.filter(F.expr("bit_count(own ^ hub)") <= max_distance)
        .join(nodes.selectExpr("fingerprint AS own", "node AS a"), "own")
        .join(nodes.selectExpr("fingerprint AS hub", "node AS b"), "hub")
        .select("a", "b")
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text``: the bits set in over half its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, only A-Z are lowercased, and repeated shingles count each
    time. Text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_fingerprint(text.as_py(), shingle_words) for text in texts),
            pa.int64(),
        )

    return fingerprint_udf(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for batch in batched(hashes, SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``radius`` bits set."""
    bit_sets = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)
