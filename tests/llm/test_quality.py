import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm import quality, queries
from quotemill.llm.logistic import fit_logistic, sigmoid
from tests.llm.corpus import documents, generate_text, read_table, table
from tests.support.builders import collect_column, collect_records

LABELS_SCHEMA = "doc_id long, label int"


def make_corrupted_text(seed: int) -> str:
    """Return text deliberately corrupted in one of three ways, selected by the seed."""
    words = generate_text(seed).split()
    return [" ".join(words[:1] * 99), "!! ".join(words).upper(), " | ".join(words)][
        seed % 3
    ]


def test_holdout_recall_is_high_for_both_classes(spark, larger_sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table(larger_sample_dir, "labels")
    }
    scores = queries.quality_scores(spark, larger_sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    for label in (0, 1):
        holdout_rows = [
            row
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in holdout_rows]) >= 0.94


def test_training_labels_exclude_holdout_fold(spark, larger_sample_dir):
    for label, (num_folds, holdout_fold) in queries.HOLDOUT_SPLITS.items():
        train_df = queries.training_labels(spark, larger_sample_dir, label)
        folds_df = train_df.select(
            (F.crc32(F.col("doc_id").cast("string")) % num_folds).alias("fold")
        )
        assert collect_column(folds_df.distinct(), "fold") == sorted(
            set(range(num_folds)) - {holdout_fold}
        )


def test_edge_case_scores_depend_only_on_text(spark, awkward_corpus):
    scores = dict(
        queries.quality_scores(spark, awkward_corpus)
        .select("doc_id", "score")
        .collect()
    )
    rows = read_table(awkward_corpus, "documents")
    text_scores = {(row["text"] or "", scores[row["doc_id"]]) for row in rows}
    assert len(text_scores) == len(dict(text_scores)) and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_ranker_recovers_ranking_from_pairwise_preferences(spark):
    texts = (generate_text(seed) + " ###" * 2 * seed for seed in range(40))
    stats_df = quality.compute_document_statistics(documents(spark, texts))
    pairs = [(winner, winner + gap) for winner in range(0, 30, 2) for gap in (4, 10)]
    ranker = quality.fit_ranker(
        stats_df, table(spark, "winner long, loser long", pairs)
    )
    ranked_df = stats_df.withColumn("strength", ranker.strength(F.col("statistics")))
    holdout_strengths = collect_column(ranked_df, "strength", "doc_id")[1::2]
    assert np.corrcoef(holdout_strengths, range(len(holdout_strengths)))[0, 1] < -0.95


@pytest.mark.parametrize(
    "share, rejected", [(None, 30), (0.5, 100), (0.0, 0), (1.0, 200)]
)
def test_threshold_is_at_requested_or_estimated_quantile(spark, share, rejected):
    texts = [
        make_corrupted_text(seed) if seed < 30 else generate_text(seed)
        for seed in range(200)
    ]
    labels_df = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id >= 30)) for doc_id in range(12, 70)]
    )
    predictions = collect_records(
        quality.classify_quality(documents(spark, texts), labels_df, share), "strength"
    )
    accepted = [row["accepted"] for row in predictions]
    assert accepted == sorted(accepted) and abs(accepted.count(False) - rejected) <= 1
    assert sorted(row["doc_id"] for row in predictions[:30]) == list(range(30))


def test_single_class_labels_reject_no_documents(spark):
    labels_df = table(spark, LABELS_SCHEMA, [(0, 0), (1, 0), (1, 1), (2, None), (2, 7)])
    predictions_df = quality.classify_quality(
        documents(spark, [make_corrupted_text(1), generate_text(1), None]), labels_df
    )
    assert collect_column(predictions_df, "accepted") == [True] * 3


def test_logistic_regression_converges_on_separable_data():
    features = np.random.default_rng(0).normal(scale=30, size=(200, 3))
    labels = (features @ [1, -2, 0] > 0).astype(float)
    weights = fit_logistic(features, labels, penalty=0.5)
    assert (
        np.abs(
            features.T @ (sigmoid(features @ weights) - labels) + 0.5 * weights
        ).max()
        < 1e-3
    )
