"""Sequence packing for document pieces: greedy matching, then best-fit decreasing.

At most two pieces longer than a third of the capacity fit in one sequence, so packing them is a
matching problem, which a greedy pass solves optimally. The remaining pieces are then placed,
longest first, in the sequence with the least free space that still fits them.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.llm.repeats import number_duplicate_rows

# sequence_id = shard index * SEQUENCE_IDS_PER_SHARD + sequence index within the shard.
SEQUENCE_IDS_PER_SHARD = 2**32


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 20_000
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``pieces`` (doc_id, piece, length, ...).

    Offsets are contiguous from 0. Pieces are hash-partitioned into shards of about ``shard_pieces``
    rows with similar length distributions. Shards are packed independently, at a cost of less than
    one extra sequence per shard. Length ties are broken by id, so the result is deterministic.
    Duplicate rows are each packed and are numbered by ``copy``. Existing ``sequence_id``,
    ``offset`` and ``copy`` columns are overwritten. Empty input returns no rows.
    """
    numbered_df = number_duplicate_rows(pieces.drop("copy", "sequence_id", "offset"))
    num_shards = max(1, math.ceil(numbered_df.count() / shard_pieces))
    shard_id = F.pmod(F.xxhash64("doc_id", "piece", "copy"), F.lit(num_shards))

    def pack_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "copy")]
        )
        sequences = pack_lengths(table["length"].to_pylist(), capacity)
        table = table.take(np.concatenate(sequences))
        counts = [len(items) for items in sequences]
        shard_offsets = np.append(0, np.cumsum(table["length"].to_numpy()))[:-1]
        offsets = shard_offsets - np.repeat(
            shard_offsets[np.cumsum(counts) - counts], counts
        )
        ids = key[0].as_py() * SEQUENCE_IDS_PER_SHARD + np.repeat(
            np.arange(len(counts)), counts
        )
        return table.append_column("sequence_id", [ids]).append_column(
            "offset", [offsets]
        )

    schema = (
        StructType(list(numbered_df.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return numbered_df.groupBy(shard_id).applyInArrow(pack_shard, schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into training sequences.

    Returns ``sequence_id``, ``ids``, and the pieces' ``doc_ids`` and ``offsets`` for masking.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def pack_lengths(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack one shard and return each sequence as a list of indices into ``lengths``."""
    if max(lengths, default=0) > capacity:
        raise ValueError(f"A piece is longer than the capacity of {capacity}")
    longest_first = sorted(range(len(lengths)), key=lambda item: -lengths[item])
    large_items = [item for item in longest_first if 3 * lengths[item] > capacity]
    sequences = _pair_large_items(large_items, lengths, capacity)
    _pack_best_fit(longest_first[len(large_items) :], lengths, capacity, sequences)
    return sequences


def _pair_large_items(
    items: list[int], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Pair each item, longest first, with the longest unpaired item that fits with it."""
    pending = deque(items)
    candidates = []
    sequences = []
    while pending or candidates:
        item = pending.popleft() if pending else candidates.pop()
        # Items are in descending length order, so these candidates also fit with any later item.
        while pending and lengths[item] + lengths[pending[-1]] <= capacity:
            candidates.append(pending.pop())
        sequences.append([item, candidates.pop()] if candidates else [item])
    return sequences


def _pack_best_fit(
    items: list[int], lengths: Sequence[int], capacity: int, sequences: list[list[int]]
) -> None:
    """Add each item to its best-fit sequence, or to a new one. Modifies ``sequences`` in place."""
    sequences_by_gap = defaultdict(list)
    for sequence in sequences:
        sequences_by_gap[capacity - sum(lengths[item] for item in sequence)].append(
            sequence
        )
    gaps = sorted(sequences_by_gap)
    for item in items:
        gap_index = bisect_left(gaps, lengths[item])
        if gap_index == len(gaps):
            gap, sequence = capacity, []
            sequences.append(sequence)
        else:
            gap, sequence = gaps[gap_index], sequences_by_gap[gaps[gap_index]].pop()
            if not sequences_by_gap[gap]:
                del gaps[gap_index]
        sequence.append(item)
        gap -= lengths[item]
        if not sequences_by_gap[gap]:
            insort(gaps, gap)
        sequences_by_gap[gap].append(sequence)
