"""Tests for toxicity scoring and nearest-neighbor search. All insults are invented words."""

import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import queries
from quotemill.llm.block_max import BlockMaxIndex
from quotemill.llm.text_neighbours import (
    SEARCH_RESULT_SCHEMA,
    _search_batches,
    _rescale_for_oov_words,
)
from quotemill.llm.toxicity import ToxicitySettings, score_toxicity
from quotemill.llm.word_index import SerializedIndex, WordIndex, serialize_examples
from tests.llm.corpus import documents, generate_text, read_table, table
from tests.support.builders import collect_records

INSULTS = "grub snarf blort zwömp klutzig".split()


def sample_insults(seed: int) -> list[str]:
    return (
        np.random.default_rng(seed).choice(INSULTS, 3).tolist() if seed % 6 == 0 else []
    )


def sparse_unit_vectors(count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    counts = rng.poisson(0.05, (count, 60)).astype(float)
    counts[np.arange(count), np.sort(rng.integers(60, size=count))] += 3
    return counts / np.linalg.norm(counts, axis=1, keepdims=True)


@pytest.mark.parametrize("k", [1, 10, 5000])
def test_block_max_index_matches_brute_force_search(k):
    examples = sparse_unit_vectors(4000, 1)
    index = BlockMaxIndex(*np.nonzero(examples), examples[examples > 0], 60)
    for query in sparse_unit_vectors(100, 2):
        cosines = (examples @ query).round(12)
        expected_ids = np.argsort(-cosines, kind="stable")[
            : min(k, np.count_nonzero(cosines))
        ]
        actual_ids, dot_products = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert actual_ids.tolist() == expected_ids.tolist() and np.allclose(
            dot_products, cosines[expected_ids]
        )


def test_block_max_index_skips_most_blocks(monkeypatch):
    examples = sparse_unit_vectors(20_000, 1)
    scored_blocks = []
    original_score = BlockMaxIndex._score
    index = BlockMaxIndex(*np.nonzero(examples), examples[examples > 0], 60)
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_blocks.extend(args[0]) or original_score(index, *args),
    )
    for query in sparse_unit_vectors(20, 2):
        index.nearest(np.flatnonzero(query), query[query > 0], 5)
    assert len(scored_blocks) < 0.5 * 20 * index.blocks


@pytest.mark.parametrize(
    "settings", [ToxicitySettings(), ToxicitySettings(max_postings=60)]
)
def test_detects_insults_anywhere_in_text_with_correct_evidence(spark, settings):
    bodies = [generate_text(seed, 20_000 if seed > 590 else 60) for seed in range(600)]
    texts = [
        " ".join([body, *sample_insults(seed)]).upper()
        for seed, body in enumerate(bodies)
    ]
    labels_df = table(
        spark, "doc_id long, label int", [(i, int(i % 6 == 0)) for i in range(400)]
    )
    scored_rows = collect_records(
        score_toxicity(documents(spark, texts), labels_df, settings), "doc_id"
    )
    assert [row["score"] > 0.5 for row in scored_rows] == [
        seed % 6 == 0 for seed in range(600)
    ]
    assert np.mean([row["score"] for row in scored_rows[400:]]) == pytest.approx(
        1 / 6, abs=0.02
    )

    counts = np.array(
        [[sample_insults(seed).count(term) for term in INSULTS] for seed in range(600)]
    )
    tfidf = counts * (1 + np.log(601 / (1 + np.count_nonzero(counts, axis=0))))
    unit_vectors = tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1)
    neighbor_pairs = [
        (row["doc_id"], neighbor) for row in scored_rows for neighbor in row["evidence"]
    ]
    indexed_ids = list({neighbor["doc_id"] for _, neighbor in neighbor_pairs})
    assert np.count_nonzero(counts[indexed_ids]) <= settings.max_postings
    for doc_id, neighbor in neighbor_pairs:
        assert neighbor["doc_id"] < 400 and neighbor["label"] == 1
        assert neighbor["cosine"] == pytest.approx(
            unit_vectors[doc_id] @ unit_vectors[neighbor["doc_id"]]
        )


def test_duplicate_toxic_texts_do_not_make_benign_words_toxic(spark):
    rows = [
        (seed, " ".join([generate_text(seed, 60), *sample_insults(seed)]))
        for seed in range(300)
    ]
    rows += [(300, "grub tulip")] * 40 + [
        (doc_id, "snarf daisy") for doc_id in range(306, 546, 6)
    ]
    docs_df = table(spark, "doc_id long, text string", [*rows, (-1, "tulip daisy")])
    labels_df = table(
        spark, "doc_id long, label int", [(i, int(i % 6 == 0)) for i, _ in rows]
    )
    (benign_row,) = score_toxicity(docs_df, labels_df).filter("doc_id = -1").collect()
    assert benign_row.score < 0.1 and not benign_row.evidence


def test_similar_example_affects_score_without_discriminative_terms(spark):
    # Synthetic toxic text made up entirely of words that are common in benign texts.
    toxic_text = "ka vo pi den " * 20
    texts = [
        " ".join([generate_text(seed, 60), *sample_insults(seed)])
        for seed in range(300)
    ]
    docs_df = documents(spark, [*texts, toxic_text, toxic_text + "ne ri"])
    labels_df = table(
        spark, "doc_id long, label int", [(i, int(i % 6 == 0)) for i in range(301)]
    )
    (near_duplicate,) = (
        score_toxicity(docs_df, labels_df).filter("doc_id = 301").collect()
    )
    assert near_duplicate.score > 0.5
    assert (
        near_duplicate.text_evidence[0][:2] == (300, 1)
        and near_duplicate.text_evidence[0].cosine > 0.99
    )


def test_full_text_neighbors_match_brute_force_search(spark):
    rows = [
        (seed, " ".join([generate_text(seed, 60), *sample_insults(seed)]))
        for seed in range(200)
    ]
    rows += [rows[3], (150, generate_text(1000, 30))]
    labels_df = table(
        spark, "doc_id long, label int", [(i, int(i % 6 == 0)) for i in range(100)]
    )
    docs_df = table(spark, "doc_id long, text string", rows)
    scored_rows = collect_records(
        score_toxicity(docs_df, labels_df, ToxicitySettings(max_postings=5)), "doc_id"
    )

    bags = [Counter() for _ in range(200)]
    for doc_id, text in rows:
        bags[doc_id].update(re.findall(r"\w+", text.lower()))
    counts = np.array([[bag[word] for bag in bags] for word in set().union(*bags)]).T
    tfidf = counts * (1 + np.log(201 / (1 + np.count_nonzero(counts, axis=0))))
    unit_vectors = tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    for row, cosines in zip(
        scored_rows, (unit_vectors @ unit_vectors[:100].T).round(12), strict=True
    ):
        expected_ids = np.argsort(-cosines, kind="stable")[:10]
        assert [
            neighbor["doc_id"] for neighbor in row["text_evidence"]
        ] == expected_ids.tolist()
        assert [
            neighbor["cosine"] for neighbor in row["text_evidence"]
        ] == pytest.approx(cosines[expected_ids])


def test_near_duplicate_toxic_examples_do_not_change_predictions(spark):
    texts = [
        " ".join([generate_text(seed, 60), *sample_insults(seed)])
        for seed in range(420)
    ]
    # A third of the labeled examples are variants of one synthetic toxic text, differing only
    # in whitespace or by one extra word.
    body = generate_text(1000, 60) + " tulip daisy"
    texts += [
        body + (f" v{i} " if i % 2 else " " * (i + 1)) + "grub" for i in range(60)
    ]
    label_rows = [(i, int(i % 6 == 0)) for i in range(120)] + [
        (i, 1) for i in range(420, 480)
    ]
    docs_df = documents(spark, [*texts, generate_text(1001, 60) + " tulip daisy"])
    scored_rows = collect_records(
        score_toxicity(docs_df, table(spark, "doc_id long, label int", label_rows)),
        "doc_id",
    )
    expected = [seed % 6 == 0 for seed in range(420)] + [True] * 60 + [False]
    assert [row["score"] > 0.5 for row in scored_rows] == expected
    for row in scored_rows:
        for neighbors in (row["evidence"], row["text_evidence"]):
            assert sum(neighbor["doc_id"] >= 420 for neighbor in neighbors) <= 1


def test_discriminative_terms_are_not_truncated(spark):
    words = [f"blort{i}" for i in range(4200)]
    texts = [
        " ".join(np.random.default_rng(seed).permutation(words)) for seed in range(8)
    ]
    texts += [*(generate_text(seed, 60) for seed in range(8, 200)), *words]
    labels_df = table(
        spark, "doc_id long, label int", [(i, int(i < 8)) for i in range(200)]
    )
    scored_df = score_toxicity(documents(spark, texts), labels_df)
    assert scored_df.filter("doc_id >= 200 AND size(evidence) = 8").count() == len(
        words
    )


def test_small_training_set_meets_holdout_recall_thresholds(spark, larger_sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table(larger_sample_dir, "labels")
    }
    scores = (
        queries.toxicity_scores(spark, larger_sample_dir).filter("held_out").collect()
    )
    for label, min_recall in ((0, 0.97), (1, 0.6)):
        holdout_rows = [row for row in scores if true_labels.get(row.doc_id) == label]
        assert np.mean([row.predicted == label for row in holdout_rows]) >= min_recall


def test_edge_case_scores_depend_only_on_text(spark, awkward_corpus):
    scores = dict(
        queries.toxicity_scores(spark, awkward_corpus)["doc_id", "score"].collect()
    )
    rows = read_table(awkward_corpus, "documents")
    text_scores = {(row["text"] or "", scores[row["doc_id"]]) for row in rows}
    assert len(text_scores) == len(dict(text_scores)) and all(
        0 < score < 1 for score in scores.values()
    )


def test_each_example_batch_is_broadcast_before_next_is_fetched():
    broadcasts = []
    batches = (bytes([len(broadcasts)]) for _ in range(3))
    SerializedIndex(SimpleNamespace(broadcast=broadcasts.append), batches, np.ones(1))
    assert broadcasts[:3] == [bytes([0]), bytes([1]), bytes([2])]


def random_bags_of_words(
    count: int, max_length: int, seed: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return random (word IDs, counts) pairs. IDs are below 3000, and lower IDs are more frequent."""
    rng = np.random.default_rng(seed)
    texts = (3000 ** rng.random(size) for size in rng.integers(max_length, size=count))
    return [np.unique(words.astype(np.int32), return_counts=True) for words in texts]


def pack_examples(bags: list[tuple], groups: np.ndarray) -> list[bytes]:
    ids, (words, counts) = np.arange(len(bags)), zip(*bags)
    metadata = {
        "doc_id": ids,
        "label": groups % 2,
        "group": groups,
        "held_back": groups % 4 == 0,
    }
    examples = pa.table(metadata | {"words": list(words), "counts": list(counts)})
    return [serialize_examples(batch) for batch in examples.to_batches(500)]


def test_word_index_peak_memory_is_under_2kb_per_example():
    bags = random_bags_of_words(20_000, 40, seed=1)
    examples = pack_examples(bags, np.arange(len(bags)))
    search_queries = [
        (words, counts / np.linalg.norm(counts), False) for words, counts in bags[:200]
    ]
    tracemalloc.start()
    try:
        results = list(WordIndex(examples, np.ones(3000)).nearest(search_queries, 10))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [bool(neighbors) for neighbors in results] == [
        len(words) > 0 for words, *_ in search_queries
    ]
    assert peak_bytes < 2000 * len(bags)


@pytest.mark.parametrize(
    "k, trial", [(1, False), (10, False), (10, True), (5000, False)]
)
def test_upper_bound_pruning_of_common_words_preserves_neighbors(k, trial):
    bags = random_bags_of_words(2060, 150, seed=2)
    idf = 1 + np.log1p(np.arange(3000))
    groups = np.where(np.arange(2000) % 3 == 1, 1, np.arange(2000))
    index = WordIndex(pack_examples(bags[:2000], groups), idf)
    unit_vectors = np.zeros((len(bags), len(idf)))
    for vector, (words, counts) in zip(unit_vectors, bags):
        vector[words] = counts * idf[words] / np.linalg.norm(counts * idf[words])
    search_queries = [
        (vector.nonzero()[0], vector[vector > 0], trial)
        for vector in unit_vectors[1960:]
    ]
    expected_cosines = (unit_vectors[1960:] @ unit_vectors[:2000].T).round(12) * ~(
        trial & (groups % 4 == 0)
    )
    for neighbors, cosines in zip(
        index.nearest(search_queries, k), expected_cosines, strict=True
    ):
        ranked_ids = np.argsort(-cosines, kind="stable")[: np.count_nonzero(cosines)]
        expected_ids = ranked_ids[
            np.sort(np.unique(groups[ranked_ids], return_index=True)[1])[:k]
        ]
        assert [doc_id for doc_id, *_ in neighbors] == expected_ids.tolist()
        np.testing.assert_allclose(
            [cosine for *_, cosine in neighbors], cosines[expected_ids], atol=2e-12
        )


def test_each_distinct_word_is_looked_up_once_per_batch():
    lookups = []

    class LookupSpyArray(np.ndarray):
        def searchsorted(self, words):
            lookups.extend(words)
            return np.asarray(self).searchsorted(words)

    examples = pack_examples([(np.arange(3), np.ones(3, int))], np.arange(1))
    hashes = np.array([3, 5, 7]).view(LookupSpyArray)
    term_ids = np.array([1, -1, 0], np.int32)
    broadcasts = [SimpleNamespace(value=hashes), SimpleNamespace(value=term_ids)]
    docs = {
        "doc_id": range(60),
        "trial": [False] * 60,
        "words": [[7, 3, 9, 7], [], [7, 9]] * 20,
        "repeats": [None, None, [4, 6]] * 20,
    }
    index = SimpleNamespace(index=WordIndex(examples, np.ones(3)))
    (result_batch,) = _search_batches(*broadcasts, index, 1, [pa.record_batch(docs)])
    assert result_batch.select(
        ["terms", "counts", "new_words", "new_counts"]
    ).to_pydict() == {
        "terms": [[0, 1], [], [0]] * 20,
        "counts": [[2, 1], [], [4]] * 20,
        "new_words": [[9], [], [9]] * 20,
        "new_counts": [[1], [], [6]] * 20,
    }
    assert lookups == [3, 7, 9]


@pytest.mark.parametrize("most", [255, 256, 257, 70_000])
def test_large_term_frequencies_do_not_overflow(most):
    bags = [bag for bag in random_bags_of_words(2600, 60, seed=3) if len(bag[0])]
    for _, counts in bags[::7]:
        counts[[0, -1]] = most
    unit_vectors = np.zeros((len(bags), 3000))
    for vector, (words, counts) in zip(unit_vectors, bags):
        vector[words] = counts / np.linalg.norm(counts)
    index = WordIndex(pack_examples(bags, np.arange(len(bags))), np.ones(3000))
    search_queries = [
        (vector.nonzero()[0], vector[vector > 0], False) for vector in unit_vectors[:50]
    ]
    for neighbors, cosines in zip(
        index.nearest(search_queries, 5),
        unit_vectors[:50] @ unit_vectors.T,
        strict=True,
    ):
        top_cosines = np.sort(cosines[cosines > 0])[::-1][:5]
        np.testing.assert_allclose(
            [cosine for *_, cosine in neighbors], top_cosines, rtol=0, atol=2e-12
        )


def test_scoring_and_validation_queries_share_one_postings_scan(monkeypatch):
    bags = [bag for bag in random_bags_of_words(600, 150, seed=4) if len(bag[0])]
    scans = []
    index = WordIndex(pack_examples(bags, np.arange(len(bags))), np.ones(3000))
    unit_vectors = [
        (words, counts / np.linalg.norm(counts)) for words, counts in bags[:5]
    ]
    search_queries = [
        (*vector, is_validation)
        for vector in unit_vectors
        for is_validation in (False, True)
    ]
    expected = [next(index.nearest([query], 5)) for query in search_queries]
    original_add_up = index.postings.add_up
    monkeypatch.setattr(
        index.postings,
        "add_up",
        lambda *args: scans.append(1) or original_add_up(*args),
    )
    assert list(index.nearest(search_queries, 5)) == expected
    assert len(scans) == 5


def test_validation_rows_do_not_evaluate_oov_words_column(spark):
    rows = [
        (1, is_validation, [(1, 0, 1.0)], 4.0, [], [], [], [])
        for is_validation in (False, True)
    ]
    raise_on_read_expr = "if(doc_id > 0, raise_error('read'), new_words) AS new_words"
    results_df = spark.createDataFrame(rows, SEARCH_RESULT_SCHEMA).selectExpr(
        "* EXCEPT (new_words)", raise_on_read_expr
    )
    (validation_row,) = _rescale_for_oov_words(results_df, 1).filter("trial").collect()
    assert validation_row.nearest == [(1, 0, 1.0)]
