"""Term extraction, term hashing and per-term aggregation over documents.

Regex extraction allocates several objects per matched word. When only hashes are needed, tasks
instead tokenize whole batches at the byte level and hash each distinct term once.
"""

import sys
from collections.abc import Iterator
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SPARK_HASH_SEED = 42
_SPACE = ord(" ")


def terms(text: Column) -> Column:
    """Extract the lowercased runs of letters and digits from ``text``."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


class TermSplitter:
    """Computes the ``xxhash64`` of each of a text's ``terms``. Texts must be lowercase and non-null."""

    def __init__(self, spark: SparkSession) -> None:
        # Get the term character ranges from Spark, since Python may use a different Unicode version.
        all_chars = "".join(
            map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
        )
        chars_df = spark.createDataFrame(pa.table({"every": [all_chars]}))
        (runs,) = chars_df.select(
            F.regexp_extract_all("every", F.lit(TERM_PATTERN), 0)
        ).first()
        self._edges = np.ravel([(ord(run[0]), ord(run[-1]) + 1) for run in runs])
        self._blanks = bytes(
            _SPACE if byte < 128 and self._parts(byte) else byte for byte in range(256)
        )

    def hashes(self, texts: pa.Array) -> pa.ListArray:
        """Return the term hashes of each text, in order of occurrence."""
        offsets, term_ids, vocabulary = self._numbered(texts)
        digests = map(
            xxh64_intdigest,
            vocabulary.to_numpy(False).tolist(),
            repeat(SPARK_HASH_SEED),
        )
        hashes = pa.array(list(digests), pa.uint64()).view(pa.int64())
        return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.take(term_ids))

    def totals(self, docs: DataFrame, **metrics: Column) -> DataFrame:
        """Sum ``metrics`` over the ``docs`` containing each term, keyed by term hash (``word``)."""
        metric_names = list(metrics)

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                offsets, term_ids, vocabulary = self._numbered(batch["text"])
                offsets, term_ids, _ = count_values_per_list(offsets, term_ids)
                term_ids = term_ids.astype(np.intp)
                sums = {"term": vocabulary.cast(batch["text"].type)}
                for name in metric_names:
                    weights = batch[name].to_numpy().repeat(np.diff(offsets))
                    sums[name] = np.bincount(term_ids, weights, len(vocabulary)).astype(
                        float
                    )
                yield pa.record_batch(sums)

        metrics_df = docs.select(
            "text", *(col.cast("double").alias(name) for name, col in metrics.items())
        )
        schema = ", ".join(
            ["term string", *(f"{name} double" for name in metric_names)]
        )
        by_word = metrics_df.mapInArrow(aggregate_batches, schema).groupBy(
            F.xxhash64("term").alias("word")
        )
        return by_word.agg(*(F.sum(name).alias(name) for name in metric_names))

    def _parts(self, code_points: np.ndarray | int) -> np.ndarray:
        """Return whether each code point is a term delimiter."""
        return self._edges.searchsorted(code_points, "right") % 2 == 0

    def _numbered(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Tokenize and dictionary-encode ``texts`` into (per-text offsets, term ids, vocabulary)."""
        joined = bytearray(b" ").join(
            [b"", *texts.cast(pa.large_binary()).to_pylist(), b""]
        )
        delimited = joined.translate(self._blanks)
        data = np.frombuffer(delimited, np.uint8)
        (non_ascii,) = (data >= 128).nonzero()
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        byte_to_char = (data[non_ascii] >= 0xC0).cumsum() - 1
        data[non_ascii[self._parts(code_points)[byte_to_char]]] = _SPACE

        is_space = data == _SPACE
        starts, ends = (is_space[1:] != is_space[:-1]).nonzero()[0].reshape(-1, 2).T
        term_offsets = np.append(0, (ends - starts).cumsum())
        term_bytes = delimited.translate(None, b" ")
        buffers = [None, pa.py_buffer(term_offsets), pa.py_buffer(term_bytes)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(ends), buffers
        ).dictionary_encode()
        text_starts = np.append(0, (pc.binary_length(texts).to_numpy() + 1).cumsum())
        return (
            starts.searchsorted(text_starts),
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )


def count_values_per_list(
    offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count the distinct values in each list, returning (offsets, sorted distinct values, counts)."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    (run_starts,) = is_run_start.nonzero()
    return (
        run_starts.searchsorted(offsets),
        values[run_starts[:-1]],
        np.diff(run_starts),
    )
