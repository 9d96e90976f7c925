"""Score toxicity from the nearest labelled examples, and return those examples as evidence.

Toxicity usually comes from a few words, which would barely affect a document's neighbours under
plain TF-IDF. The main TF-IDF space therefore weights each term by how well it predicts the label.
Every document is also compared with every example on the full text, so that similar examples vote
too. Both searches are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.documents import sample_labelled_documents, text_or_empty
from quotemill.llm.logistic import fit_calibration, logit
from quotemill.llm.near_copies import group_near_duplicates, minhash_signature
from quotemill.llm.neighbour_votes import NeighbourIndex
from quotemill.llm.terms import TermSplitter, terms
from quotemill.llm.text_neighbours import (
    NEIGHBOURS_TYPE,
    SMALL_BATCH_CONF,
    find_nearest_texts,
)
from quotemill.session import default_settings, get_task_count
from quotemill.sources.scratch import checkpoint_dataframe

# A term's toxic odds use a lower confidence bound, STANDARD_ERRORS below the observed rate. Its
# weight rises from 0 at the base odds to 1 at FULL_ODDS_RATIO times the base odds.
FULL_ODDS_RATIO, STANDARD_ERRORS = 8.0, 2.0
# Dampen small weights so that the many weak terms do not outweigh the few strong ones.
WEIGHT_POWER = 3
# One in this many examples is held out of a trial run, whose votes on them calibrate the scores.
HOLDOUT_MODULUS = 4
CALIBRATION_PENALTY = 1.0
VOTES_SCHEMA = f"doc_id long, vote double, evidence {NEIGHBOURS_TYPE}, text_evidence {NEIGHBOURS_TYPE}"


@dataclass(frozen=True)
class ToxicitySettings:
    """The number of voting ``neighbours`` and size limits for the model held by each executor.

    At most ``max_examples`` labelled documents are sampled using ``seed``, and each is indexed on
    all its words. The index of discriminative terms has at most ``max_postings`` entries.
    """

    neighbours: int = 10
    max_examples: int = 50_000
    max_postings: int = 2_000_000
    seed: int = 42


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Score ``docs`` (doc_id, text) by their nearest neighbours in ``labels`` (doc_id, label).

    Returns ``doc_id``, ``score`` (the calibrated probability of label 1) and the neighbours' ids,
    labels and cosines, nearest first: ``evidence`` over the discriminative terms and
    ``text_evidence`` over all words. Document frequencies are computed over all documents.

    A null or empty text has no evidence, and its score is the rate of label 1 among examples with
    no discriminative term. Identical texts get the same score. Duplicates and near-duplicates with
    the same label count as one example, and only the nearest of them votes. Rows that share an id
    are merged into one document, and rows with a null id are dropped. Without labels every score
    is 0.25, and empty input returns no rows.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    splitter = TermSplitter(docs.sparkSession)
    with default_settings(docs.sparkSession, SMALL_BATCH_CONF):
        examples = checkpoint_dataframe(_examples(texts, labels, settings, splitter))
        # Arrow's pool would otherwise retain the memory used by the MinHash signatures.
        pa.default_memory_pool().release_unused()
        vocabulary = checkpoint_dataframe(_build_vocabulary(texts, examples, splitter))
    text_neighbours = find_nearest_texts(
        texts, examples, settings.neighbours + 1, vocabulary, splitter
    )
    vectors = text_neighbours.filter("NOT trial").select("doc_id", "terms", "counts")
    idf, final_weights, trial_weights = _compute_term_weights(vectors, vocabulary)

    labelled = vectors.join(F.broadcast(examples), "doc_id")
    indexed_examples = (
        _limit_postings(_deduplicate_within_groups(labelled), settings)
        .toArrow()
        .sort_by("doc_id")
    )
    toxic_examples = labelled.filter("label = 1").select("doc_id", "terms").toArrow()
    is_holdout = indexed_examples["held_back"].to_numpy()
    trial_index = NeighbourIndex(
        indexed_examples.filter(~is_holdout),
        toxic_examples,
        idf,
        trial_weights,
        settings.neighbours,
    )
    representatives = F.broadcast(examples.filter("doc_id = `group`"))
    holdout_docs = text_neighbours.filter("trial").join(
        representatives, "doc_id", "semi"
    )
    slope, intercept = _fit_vote_calibration(
        _compute_weighted_votes(holdout_docs, trial_index), examples
    )

    final_index = NeighbourIndex(
        indexed_examples, toxic_examples, idf, final_weights, settings.neighbours
    )
    votes = _compute_weighted_votes(text_neighbours.filter("NOT trial"), final_index)
    margin = slope * F.log(F.col("vote") / (1 - F.col("vote"))) + intercept
    score = (1 / (1 + F.exp(-margin))).alias("score")
    return votes.select("doc_id", score, "evidence", "text_evidence")


def _examples(
    texts: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings,
    splitter: TermSplitter,
) -> DataFrame:
    """Return the ``doc_id``, ``label`` and ``held_back`` flag of each distinct labelled text.

    Near-duplicates form a ``group`` of size ``members``, identified by its smallest id and held
    out as a whole. ``share`` is the weight, within its group, of each row with the example's id.
    """
    matched_labels = labels.join(texts.select("doc_id"), "doc_id", "semi")
    sample = sample_labelled_documents(
        matched_labels, settings.max_examples, settings.seed
    )
    with_signatures = texts.join(F.broadcast(sample), "doc_id").withColumns(
        {
            "content": F.xxhash64("text"),
            "signature": minhash_signature(F.col("text"), splitter),
        }
    )
    deduplicated = (
        with_signatures.groupBy("doc_id", "label")
        .agg(
            F.min(F.struct("content", "signature")).alias("text"),
            F.count("*").alias("rows"),
        )
        .groupBy("text", "label")
        .agg(F.min("doc_id").alias("doc_id"), F.min_by("rows", "doc_id").alias("rows"))
        .select("doc_id", "label", "rows", "text.*")
        .toArrow()
        .sort_by("doc_id")
    )
    representative_indices = group_near_duplicates(
        deduplicated["signature"], deduplicated["label"].to_numpy()
    )
    group_sizes = np.bincount(representative_indices)[representative_indices]
    examples = {
        "doc_id": deduplicated["doc_id"].to_numpy(),
        "label": deduplicated["label"].to_numpy(),
        "group": deduplicated["doc_id"].to_numpy()[representative_indices],
        "members": group_sizes,
        "share": 1 / (group_sizes * deduplicated["rows"].to_numpy()),
        "held_back": deduplicated["content"].to_numpy()[representative_indices]
        % HOLDOUT_MODULUS
        == 0,
    }
    return texts.sparkSession.createDataFrame(pa.table(examples))


def _build_vocabulary(
    texts: DataFrame, examples: DataFrame, splitter: TermSplitter
) -> DataFrame:
    """Return each ``term`` with a positive ``final`` or ``trial`` weight, and its id (``number``).

    Non-toxic words also occur in toxic examples, so terms are weighted in two passes. In the
    second, a toxic example's contribution to a term is scaled by the ratio of that term's odds to
    those of the example's most toxic term.
    """
    run_filters = {"final": F.lit(True), "trial": ~F.col("held_back")}
    representatives = examples.filter("doc_id = `group`")
    base_rates = representatives.agg(
        *(
            F.avg(F.when(condition, F.col("label"))).alias(run)
            for run, condition in run_filters.items()
        )
    ).first()

    def weighted_count(run: str, value: Column) -> Column:
        return F.when(run_filters[run], F.col("share") * value).otherwise(0)

    def term_weight(run: str, toxic_count: Column, non_toxic_count: Column) -> Column:
        return _discriminative_weight(
            _wilson_lower_bound(toxic_count, non_toxic_count), base_rates[run] or 0.0
        ).alias(run)

    def attribution(run: str) -> Column:
        return FULL_ODDS_RATIO ** (
            F.col(run) - F.max(run).over(Window.partitionBy("doc_id"))
        )

    labelled = texts.join(F.broadcast(examples), "doc_id")
    label = F.col("label")
    totals = splitter.totals(
        labelled.withColumn("text", F.lower("text")),
        **{f"toxic_{run}": weighted_count(run, label) for run in run_filters},
        **{f"harmless_{run}": weighted_count(run, 1 - label) for run in run_filters},
    )
    initial_weights = totals.filter("toxic_final > 0").withColumns(
        {
            run: term_weight(run, F.col(f"toxic_{run}"), F.col(f"harmless_{run}"))
            for run in run_filters
        }
    )
    has_weight = F.greatest(*run_filters) > 0
    term = F.explode(F.array_distinct(terms(F.col("text"))))
    toxic_doc_terms = labelled.filter("label = 1").withColumn("term", term)
    candidates = toxic_doc_terms.join(
        initial_weights.filter(has_weight), F.xxhash64("term") == F.col("word")
    )
    attributions_by_term = candidates.withColumns(
        {run: attribution(run) for run in run_filters}
    ).groupBy("term")
    weights = attributions_by_term.agg(
        *(
            term_weight(
                run, F.sum(weighted_count(run, F.col(run))), F.max(f"harmless_{run}")
            )
            for run in run_filters
        )
    )
    term_id = F.row_number().over(Window.orderBy("term")) - 1
    return weights.filter(has_weight).select(
        "term", term_id.alias("number"), *run_filters
    )


def _wilson_lower_bound(toxic_count: Column, non_toxic_count: Column) -> Column:
    """Return the lower bound of the Wilson score interval for the proportion of toxic examples."""
    total = toxic_count + non_toxic_count
    z = STANDARD_ERRORS
    variance = F.coalesce(F.try_divide(toxic_count * non_toxic_count, total), F.lit(0))
    return (toxic_count + z * z / 2 - z * F.sqrt(variance + z * z / 4)) / (
        total + z * z
    )


def _discriminative_weight(rate: Column, base_rate: float) -> Column:
    """Return a term's weight, rounded so it does not depend on floating-point summation order."""
    odds_ratio = F.greatest(
        F.try_divide(rate * (1 - base_rate), base_rate * (1 - rate)), F.lit(1)
    )
    return F.round(
        F.least(F.log(FULL_ODDS_RATIO, odds_ratio), F.lit(1)) ** WEIGHT_POWER, 9
    )


def _compute_term_weights(
    vectors: DataFrame, vocabulary: DataFrame
) -> tuple[np.ndarray, ...]:
    """Return each term's smoothed IDF and its discriminative weight in the final and trial runs."""
    frequencies = (
        vectors.select(F.explode("terms").alias("number")).groupBy("number").count()
    )
    rows = frequencies.join(F.broadcast(vocabulary), "number").drop("term").collect()
    _, doc_freqs, final_weights, trial_weights = (
        np.array(sorted(rows), float).reshape(-1, 4).T
    )
    idf = 1 + np.log((1 + vectors.count()) / (1 + doc_freqs))
    return idf, final_weights, trial_weights


def _deduplicate_within_groups(labelled: DataFrame) -> DataFrame:
    """Keep one example per distinct vector in a group; ``part`` is its fraction of the group."""
    grouped = labelled.groupBy("group", "label", "held_back", "terms", "counts")
    return grouped.agg(
        F.min("doc_id").alias("doc_id"), F.expr("count(*) / max(members) AS part")
    )


def _limit_postings(labelled: DataFrame, settings: ToxicitySettings) -> DataFrame:
    sampling_window = Window.orderBy(
        F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id"
    )
    cumulative_postings = F.sum(F.size("terms")).over(sampling_window)
    return labelled.withColumn(
        "fits", cumulative_postings <= settings.max_postings
    ).filter("fits")


def _fit_vote_calibration(trial_votes: DataFrame, examples: DataFrame) -> list[float]:
    rows = (
        trial_votes.join(F.broadcast(examples), "doc_id")
        .select("vote", "label")
        .collect()
    )
    votes, labels = np.array(sorted(rows), float).reshape(-1, 2).T
    # Platt's smoothed targets prevent overconfidence when the holdout set has no errors.
    num_toxic = labels.sum()
    num_non_toxic = (1 - labels).sum()
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_non_toxic + 2)
    )
    return fit_calibration(logit(votes), targets, CALIBRATION_PENALTY).tolist()


def _compute_weighted_votes(
    text_neighbours: DataFrame, index: NeighbourIndex
) -> DataFrame:
    """Compute each ``vote``: the weighted fraction of label 1 among term and text neighbours."""

    def vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "vote", "evidence", "text_evidence"]
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], *index.votes(batch)], names=names)

    repartitioned = text_neighbours.repartition(
        get_task_count(text_neighbours.sparkSession)
    )
    return repartitioned.select("doc_id", "terms", "counts", "nearest").mapInArrow(
        vote_batches, VOTES_SCHEMA
    )
