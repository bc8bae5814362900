import math

import numpy as np
import pytest

from stayrank.llm import near_vectors
from stayrank.llm.near_vectors import find_near_duplicate_vectors, choose_lsh_params
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    INVALID_VECTORS,
    component_labels,
    cosine_matrix,
    to_sorted_tuples,
    table,
)


def make_near_duplicate_vectors():
    """Generate unrelated vectors, pairs near the threshold, exact duplicates, a dense cluster with outliers, and a chain along an arc."""
    rng = np.random.default_rng(0)
    unrelated = rng.normal(size=(300, 32))
    centroid = rng.normal(size=32)
    arc = np.zeros((15, 32))
    arc[:, 0], arc[:, 1] = np.cos(np.arange(15) / 5), np.sin(np.arange(15) / 5)
    near_threshold = 3 * (unrelated[:100] + 0.33 * rng.normal(size=(100, 32)))
    dense_cluster = centroid + rng.choice([0.05, 0.1, 0.3], (300, 1)) * rng.normal(
        size=(300, 32)
    )
    return rng.permutation(
        np.vstack(
            [
                unrelated,
                near_threshold,
                [unrelated[0]] * 50,
                dense_cluster,
                dense_cluster[:20],
                arc,
            ]
        )
    )


@pytest.mark.parametrize("tile_vectors", [512, 40])
def test_links_and_components_match_brute_force(spark, tile_vectors):
    vectors = make_near_duplicate_vectors()
    adjacency = (cosine_matrix(vectors) >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    embeddings_df = table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    rows = sorted(
        find_near_duplicate_vectors(
            embeddings_df, miss_rate=1e-7, tile_vectors=tile_vectors
        ).collect()
    )
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in rows] == component_labels(adjacency)
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_dense_clusters_of_any_size_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    cluster_sizes = [4000, *[80] * 100]
    tile_row_counts = []
    cluster_ids = np.repeat(np.arange(len(cluster_sizes)), cluster_sizes)
    vectors = np.eye(128)[cluster_ids] + 0.002 * rng.normal(
        size=(len(cluster_ids), 128)
    )
    original_verified_links = near_vectors._verified_links

    def spy_verified_links(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_verified_links(tiles_df, *args)

    monkeypatch.setattr(near_vectors, "_verified_links", spy_verified_links)
    rows = sorted(
        find_near_duplicate_vectors(
            table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
        ).collect()
    )
    assert [row.n_links + 1 for row in rows] == np.repeat(
        cluster_sizes, cluster_sizes
    ).tolist()
    assert [row.component_id for row in rows] == np.searchsorted(
        cluster_ids, cluster_ids
    ).tolist()
    n_tables, _ = choose_lsh_params(len(cluster_ids), 0.95, 1e-3)
    assert tile_row_counts[0] < 0.05 * n_tables * len(cluster_ids)


@pytest.mark.parametrize("n_vectors", [0, 1000, 10**9])
def test_lsh_params_meet_target_miss_rate_at_any_scale(n_vectors):
    n_tables, n_bits = choose_lsh_params(n_vectors, 0.95, 1e-3)
    assert (
        1 - (1 - math.acos(0.95) / math.pi) ** n_bits
    ) ** n_tables <= 1e-3 and 2**n_bits > n_vectors


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0] * 8),
        (2, [1e300] * 8),
        (3, [1e-320] * 8),
        (3, [1e-320] * 8),
        (4, [-1.0] * 8),
        (None, [1.0] * 8),
    ]
    invalid_rows = list(enumerate(INVALID_VECTORS * 2, 10))
    embeddings_df = table(
        spark, valid_rows + invalid_rows, EMBEDDINGS_SCHEMA
    ).selectExpr("*", "0 AS node", "0 AS content", "0 AS kept")
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
        (None, 0, None, True),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows]
    assert to_sorted_tuples(
        find_near_duplicate_vectors(embeddings_df).collect()
    ) == to_sorted_tuples(expected)
    assert find_near_duplicate_vectors(embeddings_df.limit(0)).collect() == []
