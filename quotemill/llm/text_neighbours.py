"""Find each document's nearest labelled examples by full-text TF-IDF cosine similarity."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.terms import TermSplitter, count_values_per_list, terms
from quotemill.llm.word_index import SerializedIndex, serialize_examples
from quotemill.session import default_settings
from quotemill.sources.scratch import checkpoint_dataframe, written_out

NEIGHBOURS_TYPE = "array<struct<doc_id long, label int, cosine double>>"
NEIGHBOUR_ARROW_TYPE = pa.struct(
    {"doc_id": pa.int64(), "label": pa.int32(), "cosine": pa.float64()}
)
SEARCH_RESULT_SCHEMA = (
    f"doc_id long, trial boolean, nearest {NEIGHBOURS_TYPE}, known_square double,"
    " new_words array<long>, new_counts array<long>, terms array<int>, counts array<long>"
)
# At the default size, a tokenized batch takes tens of megabytes in the JVM and again in Python.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

Batches = Iterator[pa.RecordBatch]


def find_nearest_texts(
    texts: DataFrame,
    examples: DataFrame,
    k: int,
    selected_terms: DataFrame,
    splitter: TermSplitter,
) -> DataFrame:
    """Return the ``k`` ``nearest`` ``examples`` that share a word with each document in ``texts``.

    A ``held_back`` (holdout) example gets a second row, flagged ``trial``, with its nearest
    neighbours among the non-holdout examples. All words are used, and document frequencies are
    computed over all documents.

    Tokenization is expensive, so the same pass also returns each document's ``terms`` that appear
    in ``selected_terms`` (term, number), as ascending term ids, and their ``counts``. Every
    selected term must occur in the examples.
    """
    sc = texts.sparkSession.sparkContext
    id_counts = texts.groupBy("doc_id").count()
    num_docs = id_counts.count()
    duplicate_ids = checkpoint_dataframe(id_counts.filter("count > 1").select("doc_id"))
    if texts.rdd.getNumPartitions() < sc.defaultParallelism:
        texts = texts.repartition(sc.defaultParallelism)
    example_metadata = F.broadcast(
        examples.select("doc_id", "label", "group", "held_back")
    )
    docs = _prepare_documents(texts, duplicate_ids).join(
        example_metadata, "doc_id", "left"
    )

    with default_settings(texts.sparkSession, SMALL_BATCH_CONF):
        vocab_hashes, doc_freqs = _build_example_vocabulary(docs, splitter)
    vocabulary = sc.broadcast(vocab_hashes)
    term_ids = sc.broadcast(_lookup_term_ids(vocab_hashes, selected_terms))
    labelled = _prepare_documents(
        texts.join(example_metadata, "doc_id", "semi"), duplicate_ids
    ).join(example_metadata, "doc_id")
    batches = _map_tokenized_batches(
        labelled, splitter, partial(_encode_batches, vocabulary), "packed binary"
    )
    idf = 1 + np.log((1 + num_docs) / (1 + doc_freqs))
    del vocab_hashes, doc_freqs
    pa.default_memory_pool().release_unused()
    with default_settings(texts.sparkSession, SMALL_BATCH_CONF), written_out(
        batches
    ) as stored:
        index = SerializedIndex(
            sc, (packed for (packed,) in stored.toLocalIterator()), idf
        )
    trial_expr = "explode(if(held_back, array(false, true), array(false))) AS trial"
    queries = docs.selectExpr("doc_id", "text", "repeats", trial_expr)
    search = partial(_search_batches, vocabulary, term_ids, index, k)
    with default_settings(texts.sparkSession, SMALL_BATCH_CONF):
        results = checkpoint_dataframe(
            _map_tokenized_batches(queries, splitter, search, SEARCH_RESULT_SCHEMA)
        )
    for broadcast in (index, vocabulary, term_ids):
        broadcast.destroy()
    return _rescale_for_oov_words(results, num_docs)


def _prepare_documents(texts: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Lowercase each ``text`` and merge rows that share a ``doc_id``.

    A merged text contains each distinct word once, with the word counts in ``repeats``.
    """
    unique_docs = texts.join(duplicate_ids, "doc_id", "anti").withColumn(
        "text", F.lower("text")
    )
    duplicate_rows = texts.join(duplicate_ids, "doc_id", "semi")
    occurrences = duplicate_rows.select(
        "doc_id", F.explode(terms(F.col("text"))).alias("term")
    )
    entries = F.sort_array(
        F.collect_list(F.struct(F.xxhash64("term"), "term", "count"))
    )
    term_counts = (
        occurrences.groupBy("doc_id", "term")
        .count()
        .groupBy("doc_id")
        .agg(entries.alias("entries"))
    )
    merged_docs = duplicate_ids.join(term_counts, "doc_id", "left").selectExpr(
        "doc_id", "concat_ws(' ', entries.term) AS text", "entries.count AS repeats"
    )
    return unique_docs.unionByName(merged_docs, allowMissingColumns=True)


def _map_tokenized_batches(
    docs: DataFrame,
    splitter: TermSplitter,
    func: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of ``docs`` after replacing ``text`` with hashed ``words``."""

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("text").append_column(
            "words", splitter.hashes(batch["text"])
        )

    return docs.mapInArrow(lambda batches: func(map(tokenize_batch, batches)), schema)


def _build_example_vocabulary(
    docs: DataFrame, splitter: TermSplitter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the examples' sorted word hashes and their document frequencies over all documents."""
    word_totals = splitter.totals(
        docs, docs_with=F.lit(1), known=F.col("label").isNotNull()
    )
    words = (
        word_totals.filter("known > 0")
        .select("word", "docs_with")
        .toArrow()
        .sort_by("word")
    )
    return words["word"].to_numpy(), words["docs_with"].to_numpy()


def _lookup_term_ids(vocab_hashes: np.ndarray, selected_terms: DataFrame) -> np.ndarray:
    """Return the term id of each word in ``vocab_hashes``, or -1 if not in ``selected_terms``."""
    words = selected_terms.select(F.xxhash64("term").alias("word"), "number").toArrow()
    term_ids = np.full(len(vocab_hashes), -1, np.int32)
    term_ids[vocab_hashes.searchsorted(words["word"].to_numpy())] = words[
        "number"
    ].to_numpy()
    return term_ids


def _count_words(docs: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the document offsets, each document's sorted distinct words, and their counts."""
    offsets = np.append(0, docs["words"].value_lengths().to_numpy().cumsum())
    offsets, words, counts = count_values_per_list(
        offsets, docs["words"].flatten().to_numpy()
    )
    has_repeats = docs["repeats"].is_valid().to_numpy(zero_copy_only=False)
    counts[has_repeats.repeat(np.diff(offsets))] = docs["repeats"].flatten().to_numpy()
    return offsets, words, counts


def _find_word_indices(vocab_hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return each word's index in ``vocab_hashes``, or -1. Distinct words are looked up once."""
    encoded = pa.array(words).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy()
    order = distinct_words.argsort()
    indices = np.empty(len(distinct_words), np.intp)
    indices[order] = vocab_hashes.searchsorted(distinct_words[order])
    in_vocab = indices < len(vocab_hashes)
    in_vocab[in_vocab] = vocab_hashes[indices[in_vocab]] == distinct_words[in_vocab]
    return np.where(in_vocab, indices, -1).take(encoded.indices.to_numpy())


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _encode_batches(vocabulary: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        offsets, words, counts = _count_words(batch)
        words = _to_list_array(
            offsets, _find_word_indices(vocabulary.value, words).astype(np.int32)
        )
        counts = _to_list_array(offsets, counts.astype(np.int32))
        metadata = batch.drop_columns(["words", "repeats"])
        encoded = metadata.append_column("words", words).append_column("counts", counts)
        yield pa.record_batch({"packed": [serialize_examples(encoded)]})


def _search_batches(
    vocabulary: Broadcast,
    numbers: Broadcast,
    index: SerializedIndex,
    k: int,
    batches: Batches,
) -> Batches:
    """Search on in-vocabulary words and pass out-of-vocabulary (OOV) words on for rescaling."""
    for batch in batches:
        example_index, (offsets, words, counts) = index.index, _count_words(batch)
        word_indices = _find_word_indices(vocabulary.value, words)
        (oov,), (in_vocab,) = (word_indices < 0).nonzero(), (
            word_indices >= 0
        ).nonzero()
        oov_words = _to_list_array(oov.searchsorted(offsets), words[oov])
        oov_counts = _to_list_array(oov.searchsorted(offsets), counts[oov])
        offsets = in_vocab.searchsorted(offsets)
        word_indices = word_indices[in_vocab]
        counts = counts[in_vocab]
        weights = counts * example_index.idf[word_indices]
        queries = []
        squared_norms = []
        for (start, end), is_trial in zip(
            pairwise(offsets.tolist()), batch["trial"].to_pylist()
        ):
            doc_weights = weights[start:end]
            squared_norms.append((doc_weights**2).sum())
            doc_weights /= np.sqrt(squared_norms[-1])
            queries.append((word_indices[start:end], doc_weights, is_trial))
        term_ids = numbers.value[word_indices]
        (hits,) = (term_ids >= 0).nonzero()
        sorted_hits = hits[
            np.lexsort((term_ids[hits], offsets.searchsorted(hits, "right")))
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "trial": batch["trial"],
            "nearest": pa.array(
                example_index.nearest(queries, k), pa.list_(NEIGHBOUR_ARROW_TYPE)
            ),
            "known_square": pa.array(squared_norms, pa.float64()),
            "new_words": oov_words,
            "new_counts": oov_counts,
            "terms": _to_list_array(hits.searchsorted(offsets), term_ids[sorted_hits]),
            "counts": _to_list_array(hits.searchsorted(offsets), counts[sorted_hits]),
        }
        yield pa.record_batch(columns)


def _rescale_for_oov_words(results: DataFrame, num_docs: int) -> DataFrame:
    """Rescale cosine similarities to account for out-of-vocabulary (OOV) words.

    OOV words increase a document's vector norm, which lowers all its cosines by the same factor.
    Examples have no OOV words, so reading only the ``trial`` rows skips this computation.
    """
    oov_counts = results.selectExpr(
        "doc_id", "inline(arrays_zip(new_words, new_counts)) AS (word, uses)"
    )
    weight = F.col("uses") * (1 + F.log((1 + num_docs) / (1 + F.col("count"))))
    with_doc_freqs = oov_counts.join(oov_counts.groupBy("word").count(), "word")
    oov_squared_norms = with_doc_freqs.groupBy("doc_id").agg(
        # Sum in sorted order so that identical texts get bit-identical results.
        F.aggregate(
            F.sort_array(F.collect_list(weight * weight)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        ).alias("new_square")
    )
    factor = F.expr("sqrt(known_square / (known_square + coalesce(new_square, 0)))")
    nearest = F.transform(
        "nearest",
        lambda neighbour: neighbour.withField("cosine", neighbour["cosine"] * factor),
    )
    rescaled = (
        results.filter("NOT trial")
        .join(oov_squared_norms, "doc_id", "left")
        .withColumn("nearest", nearest)
    )

    def select_output(df: DataFrame, is_trial: bool) -> DataFrame:
        return df.select(
            "doc_id", F.lit(is_trial).alias("trial"), "terms", "counts", "nearest"
        )

    return select_output(rescaled, False).unionAll(
        select_output(results.filter("trial"), True)
    )
