import numpy as np
import pytest

from quotemill.llm import queries
from quotemill.llm.collisions import CollisionTest, normalize_rows
from quotemill.llm.embedding_dedup import EmbeddingSettings, find_embedding_duplicates
from quotemill.llm.vector_layout import Layout
from tests.llm.corpus import find_connected_components, table
from tests.support.builders import collect_column, collect_records

DIMENSIONS = 48


def random_unit_vectors(count: int, seed: int) -> np.ndarray:
    return normalize_rows(
        np.random.default_rng(seed).standard_normal((count, DIMENSIONS))
    )


def rotate_to_cosine(unit_vectors: np.ndarray, cosine, seed: int) -> np.ndarray:
    """Rotate each vector in a random direction to the given cosine similarity with the original."""
    orthogonal = random_unit_vectors(len(unit_vectors), seed)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, vectors: np.ndarray):
    return table(
        spark, "vec_id long, embedding array<double>", enumerate(vectors.tolist())
    )


def test_edges_and_components_match_brute_force_on_clusters_and_chain(spark):
    background, (dense_centroid, loose_centroid) = (
        random_unit_vectors(300, 1),
        random_unit_vectors(2, 2)[:, None],
    )
    chain = [background[:1]]
    for step in range(25):
        chain.append(rotate_to_cosine(chain[-1], 0.93, 100 + step))
    dense_cluster = rotate_to_cosine(
        dense_centroid.repeat(260, axis=0), np.linspace(0.999, 0.93, 260)[:, None], 3
    )
    loose_cluster = rotate_to_cosine(loose_centroid.repeat(150, axis=0), 0.96, 4)
    near_misses = rotate_to_cosine(background[100:150], 0.8999, 5)
    vectors = np.vstack(
        [
            background,
            *chain,
            dense_cluster,
            dense_cluster[::50],
            loose_cluster,
            near_misses,
            3 * background[50:60],
        ]
    )

    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    settings = EmbeddingSettings(recall=1 - 1e-9, cell_size=40, sample_size=400)
    records = collect_records(
        find_embedding_duplicates(make_embeddings_df(spark, vectors), settings),
        "vec_id",
    )
    assert [row["n_links"] for row in records] == adjacency.sum(axis=1).tolist()
    assert [row["component_id"] for row in records] == list(components.values())


def test_meets_target_recall_for_pairs_at_threshold(spark):
    unit_vectors = random_unit_vectors(1500, 1)
    embeddings_df = make_embeddings_df(
        spark, np.vstack([unit_vectors, rotate_to_cosine(unit_vectors, 0.900001, 2)])
    )
    result_df = find_embedding_duplicates(
        embeddings_df, EmbeddingSettings(cell_size=500)
    )
    assert 0.995 <= np.mean(collect_column(result_df, "n_links")) <= 1


def test_collision_counting_has_low_false_positive_rate():
    class AlwaysSimilarArray(np.ndarray):
        """Array stub whose cosine similarities are all 1, so every candidate pair is returned."""

        def __matmul__(self, other):
            return np.ones((len(self), other.shape[1]))

    unit_vectors = random_unit_vectors(600, 1).view(AlwaysSimilarArray)
    num_candidates = sum(
        len(left)
        for left, _ in CollisionTest(0.9, 0.999, 32, 1).links(
            unit_vectors, unit_vectors
        )
    )
    assert 0 < num_candidates < 0.02 * 600 * 599 / 2


def test_only_groups_exceeding_cell_size_become_dense_clusters():
    large_group, small_group = (
        rotate_to_cosine(random_unit_vectors(1, n).repeat(n, axis=0), 0.999, 1)
        for n in (300, 20)
    )
    unit_vectors = np.vstack([large_group, small_group, random_unit_vectors(600, 2)])
    layout = Layout.plan(
        len(unit_vectors), list(unit_vectors), 0.9, 0.999, cell_size=100, seed=1
    )
    assert layout.crowds(unit_vectors).tolist() == [1] * 300 + [0] * 620


def test_invalid_vectors_have_no_matches(spark, awkward_corpus):
    records = collect_records(
        queries.embedding_duplicate_groups(spark, awkward_corpus), "vec_id"
    )
    assert [row["n_links"] for row in records] == [0] * 12 + [2] * 3 + [0] * 4
    assert [row["vec_id"] for row in records if not row["kept"]] == [10, 11]


def test_rejects_min_cosine_of_one():
    with pytest.raises(ValueError):
        EmbeddingSettings(min_cosine=1.0)
