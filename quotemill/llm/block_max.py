"""Block-max inverted index for exact nearest-neighbour search on sparse vectors.

Examples are grouped into blocks, and the index stores each term's maximum weight per block. These
maxima give an upper bound on any score in a block. To avoid a full scan, blocks are scored in
descending order of upper bound until no remaining block can improve the top k (Ding and Suel, 2011).
"""

import numpy as np

EXAMPLES_PER_BLOCK = 64
# Round similarities so that ties do not depend on floating-point summation order.
DECIMALS = 12


class BlockMaxIndex:
    """Posting lists for vectors with positive weights, sorted by term and then by example."""

    def __init__(
        self,
        example_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ) -> None:
        self.blocks = int(example_ids.max(initial=0)) // EXAMPLES_PER_BLOCK + 1
        cell_ids = (
            terms.astype(np.int64) * self.blocks + example_ids // EXAMPLES_PER_BLOCK
        )
        order = np.argsort(cell_ids, kind="stable")
        self.slots = (example_ids[order] % EXAMPLES_PER_BLOCK).astype(np.uint8)
        self.weights = weights[order]
        # Store only non-empty (term, block) cells to avoid O(terms * blocks) memory.
        non_empty_cells, starts = np.unique(cell_ids[order], return_index=True)
        self.cells = np.append(non_empty_cells, term_count * self.blocks)
        self.starts = np.append(starts, [len(cell_ids)] * 2)
        self.maxima = np.maximum.reduceat(self.weights, starts)
        self.first_cells = non_empty_cells.searchsorted(
            np.arange(term_count + 1) * self.blocks
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of the top ``k`` examples by positive dot product, descending.

        Ties are broken by the lowest example id.
        """
        starts = self.first_cells[terms]
        term_idx, cell_idx = _expand_ranges(
            starts, self.first_cells[terms + 1] - starts
        )
        max_contributions = weights[term_idx] * self.maxima[cell_idx]
        upper_bounds = np.bincount(
            self.cells[cell_idx] % self.blocks, max_contributions, self.blocks
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = k
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            scores = self._score(blocks, terms, weights).round(DECIMALS)
            threshold = np.partition(scores, -k)[-k] if len(scores) > k else 0
            hits = np.flatnonzero((scores >= threshold) & (scores > 0))
            hit_ids = (
                blocks[hits // EXAMPLES_PER_BLOCK] * EXAMPLES_PER_BLOCK
                + hits % EXAMPLES_PER_BLOCK
            )
            top_ids = np.append(top_ids, hit_ids)
            top_scores = np.append(top_scores, scores[hits])
            top_k = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_k]
            top_scores = top_scores[top_k]
            batch_size = 4 * batch_size
            if len(top_k) == k:
                pending = pending[
                    upper_bounds[pending] + 10.0**-DECIMALS >= top_scores[-1]
                ]
        return top_ids, top_scores

    def _score(
        self, blocks: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the query's dot product with every example in ``blocks``, in block order."""
        cell_ids = (blocks[:, None] + terms.astype(np.int64) * self.blocks).ravel()
        positions = self.cells.searchsorted(cell_ids)
        starts = self.starts[positions]
        has_postings = self.cells[positions] == cell_ids
        cell_idx, posting_idx = _expand_ranges(
            starts, (self.starts[positions + 1] - starts) * has_postings
        )
        block_idx, term_idx = np.divmod(cell_idx, len(terms))
        return np.bincount(
            block_idx * EXAMPLES_PER_BLOCK + self.slots[posting_idx],
            self.weights[posting_idx] * weights[term_idx],
            len(blocks) * EXAMPLES_PER_BLOCK,
        )


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, start + length)`` ranges into parallel arrays of range index and value."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(lengths) + lengths)[range_idx],
    )
