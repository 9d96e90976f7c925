"""Near-duplicate embedding detection by collision counting on sorted one-dimensional projections.

Identical vectors are deduplicated first. The rest are partitioned into bounded tiles
(``vector_layout``), within which collisions are counted and candidates verified (``collisions``).
Each tile emits only a link count and a group root per vector, so pairs are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.collisions import CollisionTest, merge_groups, normalize_rows
from quotemill.llm.components import connected_components
from quotemill.llm.vector_layout import Layout
from quotemill.operators.joins import join_summary
from quotemill.sources.scratch import checkpoint_dataframe

CELL_KEY = ("dimensions", "table", "cell")
LINKS_SCHEMA = "node long, links long, root long"


@dataclass(frozen=True)
class EmbeddingSettings:
    """Similarity threshold and partitioning settings for embedding deduplication.

    A pair with a cosine of exactly ``min_cosine`` is found with probability ``recall``. Closer
    pairs are almost always found, and pairs below the threshold never are. Cells hold about
    ``cell_size`` vectors. Dense clusters of near duplicates are detected in a sample of
    ``sample_size`` vectors, purely as a performance optimisation.
    """

    min_cosine: float = 0.9
    recall: float = 0.999
    projections: int = 32
    cell_size: int = 4096
    sample_size: int = 2048
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError(
                "The cosine and the recall must lie strictly between 0 and 1"
            )


def find_embedding_duplicates(
    vectors: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding) whose double-precision cosine meets the threshold.

    Returns ``vec_id``, ``n_links`` (the number of directly linked vectors), ``component_id`` (the
    smallest id in the connected component) and ``kept`` (whether ``vec_id`` is that id). Vectors
    that are null, empty or zero, or that contain a null or non-finite value, are never linked, nor
    are vectors of different dimensions. Duplicate rows count once, rows without an id are dropped,
    and empty input returns no rows.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.filter("vec_id IS NOT NULL").select(
        "vec_id", F.when(is_valid, F.col("embedding")).alias("embedding")
    )
    rows = checkpoint_dataframe(rows.distinct())
    nodes = checkpoint_dataframe(
        rows.filter("embedding IS NOT NULL")
        .groupBy("embedding")
        .agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies"))
    )
    links = checkpoint_dataframe(_find_links(nodes, settings))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    node_stats = nodes.join(degrees, "node", "left").join(components, "node", "left")
    result = rows.join(node_stats, "embedding", "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component_id, node, vec_id) AS component_id",
    )
    return result.withColumn("kept", F.expr("vec_id = component_id"))


def _find_links(nodes: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Return (node, links, root) rows: a partial link count and a node in the same component."""
    sampled = nodes.orderBy(F.xxhash64("node", F.lit(settings.seed))).limit(
        settings.sample_size
    )
    sample = [vector.values.to_numpy() for vector in sampled.toArrow()["embedding"]]
    # Split the recall over two stages: a pair must share a cell and then pass the collision test.
    recall = math.sqrt(settings.recall)
    layout = Layout.plan(
        nodes.count(),
        sample,
        settings.min_cosine,
        recall,
        settings.cell_size,
        settings.seed,
    )
    test = CollisionTest(
        settings.min_cosine, recall, settings.projections, settings.seed
    )

    schema = f"{nodes.schema.toDDL()}, dimensions int, crowd long, cells array<long>"
    assigned = checkpoint_dataframe(
        nodes.mapInArrow(partial(_assign_cells, layout=layout), schema)
    )
    tiles = _assign_tiles(assigned, 2 * settings.cell_size).groupBy(
        *CELL_KEY, "low", "high"
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, test), LINKS_SCHEMA
    )
    return tile_links.unionByName(_find_dense_cluster_links(assigned))


def _assign_cells(
    batches: Iterator[pa.RecordBatch], layout: Layout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.append_column("dimensions", batch["embedding"].value_lengths())
        for dimensions in batch["dimensions"].unique():
            subset = batch.filter(pc.equal(batch["dimensions"], dimensions))
            vectors = normalize_rows(_to_matrix(subset["embedding"]))
            subset = subset.append_column(
                "crowd", pa.array(layout.crowds(vectors), pa.int64())
            )
            yield subset.append_column("cells", pa.array(list(layout.cells(vectors))))


def _assign_tiles(assigned: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector to its tiles (low, high) in every cell, tagged with its ``block``.

    Most cells are a single block and therefore a single tile. An oversized cell is split into
    blocks that are compared pairwise, except for blocks of the same dense cluster (``crowd``).
    """
    members = assigned.select("*", F.posexplode("cells").alias("table", "cell"))
    block_counts = members.groupBy(*CELL_KEY, "crowd").agg(
        F.ceil(F.count("*") / block_size).alias("parts")
    )
    per_cluster = F.map_from_entries(F.collect_list(F.struct("crowd", "parts"))).alias(
        "parts"
    )
    other_blocks = """flatten(transform(
        filter(map_entries(parts), other -> other.key != crowd OR crowd = 0),
        other -> transform(sequence(0L, other.value - 1), part -> array(other.key, part))))"""
    paired = join_summary(
        members, block_counts.groupBy(*CELL_KEY).agg(per_cluster), CELL_KEY
    ).selectExpr(
        *CELL_KEY,
        "node",
        "copies",
        "embedding",
        "slice(cells, 1, table) AS earlier_cells",
        "array(crowd, pmod(xxhash64(node), parts[crowd])) AS block",
        f"explode({other_blocks}) AS other",
    )
    tile_key = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    return paired.withColumns(tile_key).drop("other")


def _find_tile_links(tile: pa.Table, test: CollisionTest) -> pa.Table:
    """Find the links between a tile's low and high blocks.

    A pair is counted only in the first hash table where it shares a cell.
    """
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = normalize_rows(_to_matrix(tile["embedding"]))
    earlier_cells = _to_matrix(tile["earlier_cells"])
    low_rows, high_rows = (
        np.flatnonzero((_to_matrix(tile["block"]) == tile[side][0].as_py()).all(axis=1))
        for side in ("low", "high")
    )
    blocks = (
        (vectors, vectors)
        if tile["low"][0] == tile["high"][0]
        else (vectors[low_rows], vectors[high_rows])
    )
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for query_rows, target_rows in test.links(*blocks):
        left = low_rows[query_rows]
        right = high_rows[target_rows]
        for cells in earlier_cells.T:
            is_new_pair = cells[left] != cells[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = merge_groups(roots, left, right)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _find_dense_cluster_links(assigned: DataFrame) -> DataFrame:
    key = ["dimensions", "crowd"]
    members = assigned.filter("crowd > 0").select(*key, "node", "copies")
    clusters = members.groupBy(key).agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return join_summary(members, clusters, key).selectExpr(
        "node", "total - copies AS links", "root"
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
