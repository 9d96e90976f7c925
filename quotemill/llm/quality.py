"""Document quality classifier trained on pairwise preferences (Bradley-Terry model).

A document's strength is a weighted sum of its text statistics, and the log-odds that one document
is preferred to another equal the difference of their strengths. The weights are therefore fitted by
logistic regression on feature differences. The corpus is then filtered at a strength quantile.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.documents import sample_labelled_documents, text_or_empty
from quotemill.llm.logistic import fit_calibration, fit_logistic, logit, sigmoid
from quotemill.llm.text_statistics import STATISTICS, text_statistics
from quotemill.sources.scratch import checkpoint_dataframe

ACCEPT_THRESHOLD = 0.7
"""The score of a document that lies exactly on the cut."""

PAIRS_PER_EXAMPLE = 3
RANKING_PENALTY, CALIBRATION_PENALTY = 1.0, 0.01
# Strengths are clipped and binned so that the corpus histogram has at most 100,001 bins.
GRID_STEP, MAX_STRENGTH = 0.01, 500.0


@dataclass(frozen=True)
class Ranker:
    """Linear model over the text statistics, with an offset that centres strengths near 0."""

    weights: np.ndarray
    offset: float

    def strength(self, statistics: Column) -> Column:
        """Compute a document's Bradley-Terry strength from its text statistics."""
        terms = (
            statistics[i] * weight for i, weight in enumerate(self.weights.tolist())
        )
        return sum(terms, F.lit(self.offset))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples: int = 15_000,
    seed: int = 42,
) -> DataFrame:
    """Score ``docs`` (doc_id, text), training on ``labels`` (doc_id, label; 1 is high quality).

    Returns ``doc_id``, ``score`` (0 to 1), ``accepted`` and ``strength``. The lowest-ranked
    ``reject_share`` of documents is rejected. It defaults to the estimated fraction of label 0 in
    this corpus, so very little of a clean corpus is rejected. Training uses at most
    ``max_examples`` labelled documents; the quantile is computed over all documents.

    Scores depend only on the text, so ties and duplicate rows are accepted or rejected together.
    Null and empty texts are scored normally. If the labels do not include both classes, no model
    can be trained and every document is accepted. Empty input returns no rows.
    """
    stats_df = checkpoint_dataframe(compute_document_statistics(docs))
    sample_df = sample_labelled_documents(
        labels.join(stats_df, "doc_id", "semi"), max_examples, seed
    )
    examples_df = checkpoint_dataframe(sample_df)
    pairs_df = build_preference_pairs(examples_df, seed)
    ranker = fit_ranker(stats_df, pairs_df, max_examples * PAIRS_PER_EXAMPLE)
    ranked_df = stats_df.select(
        "doc_id", ranker.strength(F.col("statistics")).alias("strength")
    )

    strengths, counts = _compute_strength_histogram(ranked_df)
    if reject_share is None:
        reject_count = counts @ _estimate_low_quality_probability(
            strengths, ranked_df, examples_df
        )
    else:
        reject_count = reject_share * counts.sum()
    margin = (
        F.col("strength")
        - _find_rejection_threshold(reject_count, strengths, counts)
        + float(logit(ACCEPT_THRESHOLD))
    )
    score = 1 / (1 + F.exp(-margin))
    return ranked_df.select(
        "doc_id",
        score.alias("score"),
        (score >= ACCEPT_THRESHOLD).alias("accepted"),
        "strength",
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text ``statistics`` for each row."""
    return docs.select("doc_id", text_statistics(text_or_empty()).alias("statistics"))


def build_preference_pairs(examples_df: DataFrame, seed: int = 42) -> DataFrame:
    """Build (winner, loser) pairs from a bounded sample of labelled documents.

    Each positive example (label 1) is paired round-robin with a few negative examples (label 0).
    """
    label_window = Window.partitionBy("label")
    shuffled_window = label_window.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    indexed_df = examples_df.withColumn(
        "seat", F.row_number().over(shuffled_window) - 1
    )
    losers_df = indexed_df.filter("label = 0").selectExpr("doc_id AS loser", "seat")
    num_losers = max(1, losers_df.count())
    loser_indices = [
        (F.col("seat") * PAIRS_PER_EXAMPLE + i) % num_losers
        for i in range(PAIRS_PER_EXAMPLE)
    ]
    winners_df = indexed_df.filter("label = 1").select(
        F.col("doc_id").alias("winner"),
        F.explode(F.array(*loser_indices)).alias("seat"),
    )
    return winners_df.join(F.broadcast(losers_df), "seat").select("winner", "loser")


def fit_ranker(
    stats_df: DataFrame, preferences: DataFrame, max_pairs: int = 45_000
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` (winner, loser) id pairs from ``preferences``.

    The pairs can come from any source, such as human raters comparing two documents.
    """
    sample_df = preferences.orderBy(
        F.xxhash64("winner", "loser"), "winner", "loser"
    ).limit(max_pairs)
    pair_docs_df = sample_df.selectExpr(
        "winner", "loser", "explode(array(winner, loser)) AS doc_id"
    )
    pair_stats = (
        F.expr(f"max(statistics) FILTER (WHERE doc_id = {side})")
        for side in ("winner", "loser")
    )
    grouped_pairs = stats_df.join(F.broadcast(pair_docs_df), "doc_id").groupBy(
        "winner", "loser"
    )
    table = grouped_pairs.agg(F.concat(*pair_stats).alias("both")).dropna().toArrow()
    if not len(table):
        return Ranker(np.zeros(len(STATISTICS)), 0.0)
    sorted_stats = table.sort_by([("winner", "ascending"), ("loser", "ascending")])[
        "both"
    ]
    features = sorted_stats.combine_chunks().flatten().to_numpy().astype(float)
    features = features.reshape(len(table), 2, len(STATISTICS))
    scale = features.std(axis=(0, 1)) + 1e-3
    differences = (features[:, 0] - features[:, 1]) / scale
    weights = fit_logistic(differences, np.ones(len(table)), RANKING_PENALTY) / scale
    return Ranker(weights, float(-features.mean(axis=(0, 1)) @ weights))


def _compute_strength_histogram(ranked_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres of the non-empty strength bins, ascending, and their document counts."""
    clipped = F.greatest(F.least("strength", F.lit(MAX_STRENGTH)), F.lit(-MAX_STRENGTH))
    bins = ranked_df.groupBy(F.round(clipped / GRID_STEP)).count().collect()
    bin_indices, counts = np.array(sorted(bins), float).reshape(-1, 2).T
    return bin_indices * GRID_STEP, counts


def _estimate_low_quality_probability(
    strengths: np.ndarray, ranked_df: DataFrame, examples_df: DataFrame
) -> np.ndarray:
    """Estimate the probability of label 0 at each strength, calibrated on the labelled examples."""
    grouped_examples = ranked_df.join(F.broadcast(examples_df), "doc_id").groupBy(
        "doc_id", "label"
    )
    rows = grouped_examples.max("strength").drop("doc_id").collect()
    labels, margins = np.array(sorted(rows), float).reshape(-1, 2).T
    if len(set(labels)) < 2:
        return np.zeros(len(strengths))
    slope, intercept = fit_calibration(margins, labels, CALIBRATION_PENALTY)
    return 1 - sigmoid(slope * strengths + intercept)


def _find_rejection_threshold(
    reject_count: float, strengths: np.ndarray, counts: np.ndarray
) -> float:
    """Return the midpoint between bins that comes closest to rejecting ``reject_count`` documents."""
    if not len(strengths):
        return -math.inf
    padded = np.concatenate([strengths[:1] - 1, strengths, strengths[-1:] + 1])
    bins_below = np.abs(np.append(0, np.cumsum(counts)) - reject_count).argmin()
    return float(padded[bins_below : bins_below + 2].mean())
