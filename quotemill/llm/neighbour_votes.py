"""Weighted k-nearest-neighbour voting over TF-IDF vectors of labelled examples."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.block_max import BlockMaxIndex

# Vote weight of the background rate. A neighbour's vote is weighted by its squared cosine.
BACKGROUND_WEIGHT = 0.25


class NeighbourIndex:
    """A nearest-neighbour index of ``examples`` (doc_id, label, group, part, terms, counts).

    Each term is weighted by its ``idf`` and its ``importance``, which ranges from 0 to 1. A group
    of near duplicates counts as one example, and ``part`` is each member's fractional weight.
    ``toxic`` (doc_id, terms) holds all examples with label 1, whether or not they are indexed.
    """

    def __init__(
        self,
        examples: pa.Table,
        toxic: pa.Table,
        idf: np.ndarray,
        importance: np.ndarray,
        num_neighbours: int,
    ) -> None:
        self.idf = idf
        self.telling = importance
        self.neighbours = num_neighbours
        max_importance = (
            importance[terms.values.to_numpy()].max(initial=0)
            for terms in toxic["terms"]
        )
        self.toxic_ids = toxic["doc_id"].to_numpy()
        self.worst = np.array([*max_importance, 0], float)
        ids, labels, groups, sample_weights = (
            examples[name].to_numpy() for name in ("doc_id", "label", "group", "part")
        )
        vectors = list(self._unit_vectors(examples))
        background_weights = sample_weights * [
            1 - importance[terms].max(initial=0) for terms, _ in vectors
        ]
        self.background = (background_weights @ labels + 0.5) / (
            background_weights.sum() + 2
        )
        # Put examples with the same top-weighted term in the same blocks to keep the bounds tight.
        top_terms = np.array(
            [terms[w.argmax()] if len(w) else -1 for terms, w in vectors], int
        )
        order = np.lexsort((ids, top_terms))[(top_terms < 0).sum() :]
        self.ids = ids[order]
        self.labels = labels[order]
        self.groups = groups[order]
        self.index = BlockMaxIndex(
            np.repeat(np.arange(len(order)), [len(vectors[row][0]) for row in order]),
            np.concatenate([np.empty(0, int), *(vectors[row][0] for row in order)]),
            np.concatenate([np.empty(0), *(vectors[row][1] for row in order)]),
            len(idf),
        )

    def votes(
        self, docs: pa.RecordBatch
    ) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
        """Return each document's score, term-based neighbours and full-text neighbours.

        ``docs`` has ``terms``, ``counts`` and the k + 1 ``nearest`` full texts, of which k vote.
        The score is the weighted vote share of label 1, strictly between 0 and 1. A document with
        no neighbours gets the background rate: the share of label 1 among the examples, weighted
        towards those that also lack important terms.
        """
        (non_empty,) = docs["terms"].value_lengths().to_numpy().nonzero()
        max_importance, toxic_weight, total_weight = np.zeros((3, len(docs)))
        term_neighbours = [[]] * len(docs)
        for row, (terms, weights) in zip(
            non_empty.tolist(), self._unit_vectors(docs.take(non_empty))
        ):
            if len(terms):
                max_importance[row] = self.telling[terms].max()
                hits, cosines = self._nearest_of_each_group(terms, weights)
                # Scale by importance, since cosine alone would weight weak terms like strong ones.
                vote_weights = (cosines * max_importance[row]) ** 2
                labels = self.labels[hits]
                toxic_weight[row], total_weight[row] = (
                    vote_weights @ labels,
                    vote_weights.sum(),
                )
                term_neighbours[row] = list(
                    zip(self.ids[hits].tolist(), labels.tolist(), cosines.tolist())
                )
        nearest = docs["nearest"]
        numerator = BACKGROUND_WEIGHT * self.background
        denominator = BACKGROUND_WEIGHT
        for vote_weights, labels in self._text_votes(nearest, max_importance):
            numerator = numerator + vote_weights * labels
            denominator = denominator + vote_weights
        scores = (numerator + toxic_weight) / (denominator + total_weight)
        return (
            scores,
            pa.array(term_neighbours, nearest.type),
            _truncate_lists(nearest, self.neighbours),
        )

    def _text_votes(
        self, nearest: pa.ListArray, max_importance: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the vote weights and labels of full-text neighbours, one rank at a time.

        Weights depend on the cosine margin over neighbour k + 1 (Dudani, 1976), because common
        words alone give all long texts high cosines. A toxic example's harmless words should not
        count either, so its vote is discounted by how far its most important term exceeds the
        document's ``max_importance``.
        """
        ids, labels, cosines = nearest.flatten().flatten()
        toxic_indices = (
            pc.index_in(ids, pa.array(self.toxic_ids)).fill_null(-1).to_numpy()
        )
        mask = (
            np.arange(self.neighbours + 1) < nearest.value_lengths().to_numpy()[:, None]
        )
        padded = np.zeros((3, *mask.shape))
        padded[:, mask] = (
            self.worst[toxic_indices],
            labels.to_numpy(),
            cosines.to_numpy(),
        )
        *ranks, (_, _, baseline) = padded.transpose(2, 0, 1)
        for neighbour_importance, label, cosine in ranks:
            margin = np.divide(
                cosine - baseline,
                1 - baseline,
                np.ones(len(baseline)),
                where=baseline < 1,
            )
            yield margin**2 * (
                1 - np.maximum(neighbour_importance - max_importance, 0)
            ), label

    def _nearest_of_each_group(self, terms: np.ndarray, weights: np.ndarray) -> tuple:
        limit = 2 * self.neighbours
        while True:
            hits, cosines = self.index.nearest(terms, weights, limit)
            best_per_group = np.sort(
                np.unique(self.groups[hits], return_index=True)[1]
            )[: self.neighbours]
            if len(best_per_group) == self.neighbours or len(hits) < limit:
                return hits[best_per_group], cosines[best_per_group]
            limit *= 8

    def _unit_vectors(
        self, docs: pa.Table | pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in pa.table(docs).to_batches():
            terms, counts = (
                batch[name].flatten().to_numpy() for name in ("terms", "counts")
            )
            weights = counts * self.idf[terms] * self.telling[terms]
            ends = batch["terms"].value_lengths().to_numpy().cumsum().tolist()
            for start, end in pairwise([0, *ends]):
                vector = weights[start:end]
                is_positive = vector > 0
                yield terms[start:end][is_positive], vector[is_positive] / np.sqrt(
                    vector @ vector
                )


def _truncate_lists(lists: pa.ListArray, max_length: int) -> pa.ListArray:
    lengths = lists.value_lengths().to_numpy()
    ranks = np.arange(lengths.sum()) - (lengths.cumsum() - lengths).repeat(lengths)
    offsets = np.append(0, np.minimum(lengths, max_length).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, lists.flatten().filter(ranks < max_length))
