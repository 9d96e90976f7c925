"""Near-duplicate grouping in a sample of texts, using MinHash over word bigrams (Broder, 1997)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.llm.terms import TermSplitter

HASHES, PAIRS_AT_ONCE = 128, 2048
# Two texts are near duplicates if the estimated Jaccard similarity of their bigrams reaches this.
MIN_JACCARD_SIMILARITY = 0.5
_HASH_MULTIPLIERS = (
    np.random.default_rng(42).integers(2**64, size=HASHES + 1, dtype=np.uint64) | 1
)


def minhash_signature(text: Column, splitter: TermSplitter) -> Column:
    """Compute the MinHash signature of a text's word bigrams as a binary column."""

    @F.arrow_udf("binary")
    def signatures(texts: pa.Array) -> pa.Array:
        word_hashes = splitter.hashes(texts)
        return pa.array(
            (_compute_minhash(row.values.to_numpy()) for row in word_hashes),
            pa.binary(),
        )

    return signatures(F.lower(text))


def group_near_duplicates(
    signatures: pa.ChunkedArray, labels: np.ndarray
) -> np.ndarray:
    """Map each text to the smallest index in its connected component of same-label near duplicates.

    Texts that match on an LSH band of two hashes are compared only with the first text in that
    bucket, so a large group costs no more than the same number of unrelated texts.
    """
    hashes = np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(
        -1, HASHES
    )
    edges = [np.empty((2, 0), int)]
    for label in np.unique(labels):
        rows = np.flatnonzero(labels == label)
        for band in hashes.view(np.uint64).T:
            _, first_indices, buckets = np.unique(
                band[rows], return_index=True, return_inverse=True
            )
            pairs = np.stack([rows, rows[first_indices[buckets]]])
            pairs = pairs[:, pairs[0] != pairs[1]]
            similarity = (hashes[pairs[0]] == hashes[pairs[1]]).mean(axis=1)
            edges.append(pairs[:, similarity >= MIN_JACCARD_SIMILARITY])
    return _find_component_roots(len(labels), np.hstack(edges))


def _compute_minhash(words: np.ndarray) -> bytes:
    words = words.view(np.uint64)
    shingles = (
        words[:-1] * _HASH_MULTIPLIERS[-1] + words[1:] if len(words) > 1 else words
    )
    min_hashes = np.full(HASHES, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), PAIRS_AT_ONCE):
        hashed = _HASH_MULTIPLIERS[:-1, None] * shingles[start : start + PAIRS_AT_ONCE]
        min_hashes = np.minimum(min_hashes, hashed.min(axis=1))
    return min_hashes.astype(np.uint32).tobytes()


def _find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    roots = np.arange(num_nodes)
    while ((edge_roots := roots[edges])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
