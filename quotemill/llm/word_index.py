"""A full-vocabulary index for exact nearest-neighbour search by TF-IDF cosine similarity.

Full-length texts all share their common words, so block-max pruning would skip almost nothing.
Instead, every example is scored on the rare words using posting lists, and a low-dimensional sketch
gives an upper bound on the contribution of the common words. Common-word counts are looked up only
for the candidates that this bound does not prune.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, islice, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import feather
from pyspark import SparkContext

from quotemill.llm.block_max import DECIMALS

# These settings trade memory for speed and do not affect results.
COMMON_WORDS, DIRECTIONS, WORD_SETS = 512, 31, 16
TEXTS_AT_ONCE = 128
CELLS_AT_ONCE = 16_384
FIRST_LOOK = 512
# Typical slack in a bound, as a fraction of the product of two residual norms; only a heuristic.
USUAL_SLACK = 0.7
# Exceeds the float32 rounding error of a sum over the common words.
ROUNDING_ERROR = 1e-4
# A common word's count is stored in one byte; any overflow goes to the posting lists.
_MAX_MATRIX_COUNT = 255


class SerializedIndex:
    """Batches from ``serialize_examples``, lazily built into an index on the workers that query it.

    Each batch is broadcast as it arrives, so the driver never holds them all in memory.
    """

    def __init__(
        self, context: SparkContext, examples: Iterable[bytes], idf: np.ndarray
    ) -> None:
        self._examples = [context.broadcast(batch) for batch in examples]
        # Workers reuse broadcast values across tasks, so this dict also caches the built index.
        self._kept = context.broadcast({"idf": idf})

    @property
    def index(self) -> "WordIndex":
        """The index, built on a worker's first use."""
        cache = self._kept.value
        if "index" not in cache:
            cache["index"] = WordIndex(
                [batch.value for batch in self._examples], cache["idf"]
            )
        return cache["index"]

    def destroy(self) -> None:
        """Destroy all broadcast variables."""
        for broadcast in (*self._examples, self._kept):
            broadcast.destroy()


class _Postings:
    """Per-word posting lists, sized by how many examples contain the word ``once`` or ``repeated``.

    Most postings are single occurrences, which need no count to be stored, fetched or multiplied.
    """

    def __init__(self, once: np.ndarray, repeated: np.ndarray, max_value: int) -> None:
        sizes = np.column_stack([once, 2 * repeated])
        self.starts = np.zeros(sizes.size + 1, np.min_scalar_type(sizes.sum()))
        sizes.cumsum(dtype=self.starts.dtype, out=self.starts[1:])
        self.entries = np.zeros(self.starts[-1], np.min_scalar_type(max_value))

    def fill(self, batches: Iterable[tuple[np.ndarray, ...]]) -> None:
        """Populate the posting lists from batches of (example rows, words, counts)."""
        write_offsets = self.starts.copy()
        for rows, words, counts in batches:
            keys = np.sort((2 * words + (counts > 1)) << 32 | np.arange(len(words)))
            list_ids, order = keys >> 32, keys & (2**32 - 1)
            run_starts = np.diff(list_ids, prepend=-1).nonzero()[0]
            ranks = np.arange(len(list_ids)) - run_starts.repeat(
                np.diff(run_starts, append=len(list_ids))
            )
            widths = 1 + (list_ids & 1)
            positions, (repeated,) = (
                write_offsets[list_ids] + ranks * widths,
                (widths > 1).nonzero(),
            )
            write_offsets[list_ids[run_starts]] = np.maximum.reduceat(
                positions + widths, run_starts
            )
            self.entries[positions] = rows[order]
            self.entries[positions[repeated] + 1] = counts[order[repeated]]

    def add_up(
        self, words: np.ndarray, weights: np.ndarray, scores: np.ndarray
    ) -> None:
        """Overwrite ``scores`` with each example's weighted sum of its counts of ``words``."""
        starts, splits, ends = self.starts[2 * words + np.arange(3)[:, None]].astype(
            int
        )
        # Cast to a fresh dtype: np.add.at is many times slower with an unpickled one.
        weights = weights.astype(float)
        scores.fill(0)
        for rows, products in self._pieces(starts, splits, weights, 1):
            np.add.at(scores, rows.astype(np.intp), products)
        for pairs, products in self._pieces(splits, ends, weights, 2):
            products *= pairs[1::2]
            np.add.at(scores, pairs[::2].astype(np.intp), products)

    def _pieces(
        self, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the postings in the given ranges and their weights, in CPU-cache-sized chunks."""
        (non_empty,), buffer = (ends > starts).nonzero(), self.entries.data
        starts, ends, weights = starts[non_empty], ends[non_empty], weights[non_empty]
        spans = [buffer[lo:hi] for lo, hi in zip(starts.tolist(), ends.tolist())]
        lengths = (ends - starts) // width
        chunk_ids = lengths.cumsum() // CELLS_AT_ONCE
        for lo, hi in pairwise(
            [0, *((chunk_ids[1:] != chunk_ids[:-1]).nonzero()[0] + 1).tolist(), None]
        ):
            entries = np.frombuffer(b"".join(spans[lo:hi]), self.entries.dtype)
            yield entries, weights[lo:hi].repeat(lengths[lo:hi])


class WordIndex:
    """An index of ``examples`` (doc_id, label, group, held_back, words, counts).

    Words are represented as indices into ``idf``.
    """

    def __init__(self, examples: list[bytes], idf: np.ndarray) -> None:
        self.idf = idf
        metadata = (
            np.concatenate(
                [
                    np.empty(0, dtype),
                    *(batch[name] for batch in _deserialize_examples(examples, name)),
                ]
            )
            for name, dtype in {
                "doc_id": int,
                "label": int,
                "group": int,
                "held_back": bool,
            }.items()
        )
        order = _order_for_cache_locality(examples)
        self.ids, self.labels, self.groups, self.held_back = (
            values[order] for values in metadata
        )
        row_indices = order.argsort()
        self.names_its_group = self.ids == self.groups
        (doc_freq, repeat_freq), max_value = np.zeros((2, len(idf)), np.int32), len(
            self.ids
        )
        overflows = [np.empty((2, 0), int)]
        for _, words, counts in _iter_postings(examples, row_indices):
            np.add.at(doc_freq, words, np.int32(1))
            np.add.at(repeat_freq, words[counts > 1], np.int32(1))
            is_overflow = counts > _MAX_MATRIX_COUNT
            max_value = counts.max(initial=max_value)
            overflows.append(
                np.stack([words[is_overflow], counts[is_overflow] - _MAX_MATRIX_COUNT])
            )
        self.common = np.argsort(-doc_freq, kind="stable")[:COMMON_WORDS].copy()
        self.columns = np.full(len(idf), -1, np.int16)
        self.columns[self.common] = np.arange(len(self.common))
        doc_freq[self.common] = repeat_freq[self.common] = 0
        words, counts = np.hstack(
            [overflow[:, self.columns[overflow[0]] >= 0] for overflow in overflows]
        )
        np.add.at(doc_freq, words, 1)
        np.add.at(repeat_freq, words[counts > 1], 1)
        self.postings = _Postings(doc_freq - repeat_freq, repeat_freq, max_value)
        self.common_counts = np.zeros((len(self.ids), len(self.common)), np.uint8)
        self.scales = np.ones(len(self.ids))
        self.postings.fill(
            self._keep_common(*batch) for batch in _iter_postings(examples, row_indices)
        )
        self._sketch_examples()

    def nearest(self, queries: Iterable[tuple], k: int) -> Iterator[list[tuple]]:
        """Yield the id, label and cosine similarity of the ``k`` nearest examples for each query.

        A query is a tuple of its words, their weights as a unit vector, and a validation flag that
        excludes held-out examples from the search. Each near-duplicate group appears at most once,
        represented by its nearest member. Ties are broken by the smaller id.
        """
        bounds_buffer = np.empty((TEXTS_AT_ONCE, len(self.ids)), np.float32)
        rare_scores = np.empty(len(self.ids))
        scales = self.scales.astype(np.float32)
        cached_key = None
        for batch in batched(queries, TEXTS_AT_ONCE):
            common_weights = np.zeros((len(batch), len(self.common)))
            for vector, (words, weights, _) in zip(common_weights, batch):
                columns = self.columns[words]
                vector[columns[columns >= 0]] = weights[columns >= 0]
            sketches, residual_norms = self._sketch(common_weights)
            batch_bounds = np.matmul(
                sketches, self.sketches, out=bounds_buffer[: len(batch)]
            )
            common_weights *= self.idf[self.common]
            for vector, residual_norm, bounds, (words, weights, is_validation) in zip(
                common_weights, residual_norms, batch_bounds, batch
            ):
                # A validation query usually repeats the previous query's text, so reuse its scores.
                if (query_key := (words.tobytes(), weights.tobytes())) != cached_key:
                    self.postings.add_up(words, weights * self.idf[words], rare_scores)
                    cached_key = query_key
                scaled = rare_scores.astype(np.float32)
                bounds += np.multiply(scaled, scales, out=scaled)
                if is_validation:
                    bounds *= ~self.held_back
                candidates, threshold = self._in_the_running(
                    bounds, residual_norm, vector, rare_scores, k
                )
                cosines = self._cosines(candidates, vector, rare_scores)
                top_rows = self._best(
                    candidates[cosines > threshold], cosines[cosines > threshold], k
                )
                yield self._described(top_rows, vector, rare_scores)

    def _keep_common(
        self, rows: np.ndarray, words: np.ndarray, counts: np.ndarray
    ) -> tuple:
        """Store a batch's inverse norms and common-word counts, and return the remaining postings."""
        weights = counts * self.idf[words]
        for start, end in pairwise(
            np.diff(rows, prepend=-1, append=-1).nonzero()[0].tolist()
        ):
            self.scales[rows[start]] = 1 / (np.linalg.norm(weights[start:end]) or 1)
        columns = self.columns[words]
        remaining_counts = counts.copy()
        (common_indices,) = (columns >= 0).nonzero()
        clipped_counts = np.minimum(counts[common_indices], _MAX_MATRIX_COUNT)
        self.common_counts[rows[common_indices], columns[common_indices]] = (
            clipped_counts
        )
        remaining_counts[common_indices] -= clipped_counts
        (remaining_indices,) = (remaining_counts > 0).nonzero()
        return (
            rows[remaining_indices],
            words[remaining_indices],
            remaining_counts[remaining_indices],
        )

    def _sketch_examples(self) -> None:
        """Estimate the principal directions of the common-word vectors and sketch every example."""

        def iter_vector_batches() -> Iterator[tuple[slice, np.ndarray]]:
            for rows in _iter_row_slices(len(self.ids), len(self.common)):
                counts = self.common_counts[rows]
                yield rows, counts * self.idf[self.common] * self.scales[rows, None]

        moments = np.zeros((len(self.common), len(self.common)))
        weighted_positions = np.zeros(len(self.common))
        for rows, vectors in islice(iter_vector_batches(), 0, None, 8):
            moments += vectors.T @ vectors
            weighted_positions += rows.start * (vectors * vectors).sum(axis=0)
        self.directions = np.linalg.eigh(moments).eigenvectors[:, -DIRECTIONS:].copy()
        # Similar examples are adjacent, so words with a similar mean row usually share a language.
        ranks = (
            (weighted_positions / np.maximum(moments.diagonal(), 1e-30))
            .argsort()
            .argsort()
        )
        self.word_sets = np.eye(WORD_SETS)[ranks * WORD_SETS // max(len(ranks), 1)]
        sketch_dim = self.directions.shape[1] + WORD_SETS + 1
        self.sketches = np.empty((sketch_dim, len(self.ids)), np.float32)
        self.rests = np.empty(len(self.ids), np.float32)
        for rows, vectors in iter_vector_batches():
            self.sketches.T[rows], self.rests[rows] = self._sketch(vectors)

    def _sketch(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sketches whose dot products upper-bound those of ``vectors``, and residual norms.

        A sketch holds the projections onto ``directions``, the residual norm in each of the
        ``word_sets``, and a rounding margin. A short text has a near-zero residual in most sets.
        """
        projections = vectors @ self.directions
        squared_norms = np.vecdot(vectors, vectors)
        squared_residuals = (
            vectors - projections @ self.directions.T
        ) ** 2 @ self.word_sets
        sketches = np.column_stack(
            [
                projections,
                np.sqrt(squared_residuals),
                np.sqrt(ROUNDING_ERROR * squared_norms),
            ]
        )
        return sketches.astype(np.float32), np.sqrt(
            squared_residuals.sum(axis=1), dtype=np.float32
        )

    def _in_the_running(
        self,
        bounds: np.ndarray,
        residual_norm: float,
        common_weights: np.ndarray,
        rare_scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, float]:
        """Return the candidate rows whose ``bounds`` exceed a pruning threshold, and the threshold.

        The threshold is a cosine that at least ``k`` groups exceed, or zero if none is found. A
        first pass over the highest bounds usually finds one that prunes all other examples.
        """
        cutoff = _approx_top_k_threshold(bounds, max(FIRST_LOOK, 3 * k))
        threshold = 0
        while True:
            (rows,) = (bounds > cutoff).nonzero()
            representatives = rows[self.names_its_group[rows]]
            if len(representatives) > 3 * k:
                estimates = (
                    bounds[representatives]
                    - USUAL_SLACK * residual_norm * self.rests[representatives]
                )
                representatives = representatives[
                    estimates.argpartition(-3 * k)[-3 * k :]
                ]
            if len(representatives) >= k:
                kth_cosine = np.sort(
                    self._cosines(representatives, common_weights, rare_scores)
                )[-k]
                threshold = max(threshold, kth_cosine * (1 - ROUNDING_ERROR))
            if np.float32(threshold) >= cutoff:
                return rows[bounds[rows] > np.float32(threshold)], threshold
            cutoff = np.float32(threshold)

    def _best(self, rows: np.ndarray, cosines: np.ndarray, k: int) -> np.ndarray:
        rows = rows[np.lexsort((self.ids[rows], -cosines.round(DECIMALS)))]
        if self.names_its_group[rows[:k]].all():
            return rows[:k]
        return rows[np.sort(np.unique(self.groups[rows], return_index=True)[1])[:k]]

    def _described(
        self, rows: np.ndarray, common_weights: np.ndarray, rare_scores: np.ndarray
    ) -> list[tuple]:
        # Unlike a matrix product, this gives bit-identical cosines for identical texts.
        cosines = (
            (self.common_counts[rows] * common_weights).sum(axis=1) + rare_scores[rows]
        ) * self.scales[rows]
        result_columns = (self.ids[rows], self.labels[rows], cosines.round(DECIMALS))
        return list(zip(*(values.tolist() for values in result_columns)))

    def _cosines(
        self, rows: np.ndarray, common_weights: np.ndarray, rare_scores: np.ndarray
    ) -> np.ndarray:
        (columns,), common_scores = common_weights.nonzero(), np.empty(len(rows))
        weights = common_weights[columns]
        for chunk in _iter_row_slices(len(rows), len(common_weights) // 8):
            counts = self.common_counts.take(rows[chunk], axis=0).take(
                columns, axis=1, mode="wrap"
            )
            common_scores[chunk] = counts.astype(float) @ weights
        return (common_scores + rare_scores[rows]) * self.scales[rows]


def serialize_examples(examples: pa.RecordBatch) -> bytes:
    """Serialize a batch of examples to zstd-compressed Feather bytes."""
    sink = pa.BufferOutputStream()
    feather.write_feather(pa.table(examples), sink, compression="zstd")
    return sink.getvalue().to_pybytes()


def _deserialize_examples(
    examples: list[bytes], *columns: str
) -> Iterator[pa.RecordBatch]:
    for serialized in examples:
        table = feather.read_table(
            pa.BufferReader(serialized), list(columns), use_threads=False
        )
        yield from table.to_batches()


def _order_for_cache_locality(examples: list[bytes]) -> np.ndarray:
    """Return indices that sort examples by most frequent word (a proxy for language), then length.

    This order clusters most of a word's postings in a few row ranges, which stay in the CPU cache.
    """
    sort_keys = [np.empty((2, 0), int)]
    for batch in _deserialize_examples(examples, "words", "counts"):
        words, counts = (
            batch[name].flatten().to_numpy() for name in ("words", "counts")
        )
        lengths = batch["words"].value_lengths().to_numpy()
        count_word_keys = np.append(counts.astype(int) << 32 | words, 0)
        sort_keys.append(
            [
                lengths,
                np.maximum.reduceat(count_word_keys, lengths.cumsum() - lengths)
                % 2**32,
            ]
        )
    return np.lexsort(np.hstack(sort_keys))


def _iter_postings(
    examples: list[bytes], row_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the postings of each batch as parallel arrays of example rows, words and counts."""
    for batch in _deserialize_examples(examples, "words", "counts"):
        words, counts = (
            batch[name].flatten().to_numpy() for name in ("words", "counts")
        )
        rows, row_indices = np.split(row_indices, [len(batch)])
        yield rows.repeat(batch["words"].value_lengths().to_numpy()), words.astype(
            np.intp
        ), counts


def _iter_row_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Split the rows of a matrix into slices that fit in the CPU cache."""
    step = CELLS_AT_ONCE // max(num_columns, 1)
    return (slice(start, start + step) for start in range(0, num_rows, step))


def _approx_top_k_threshold(values: np.ndarray, k: int) -> np.float32:
    """Estimate a threshold that roughly ``k`` or more ``values`` exceed, without a full sort."""
    width = 4 * k
    if len(values) < width:
        return np.float32(0)
    maxima = values[: len(values) - len(values) % width].reshape(-1, width).max(axis=0)
    return np.partition(maxima, -k)[-k]
