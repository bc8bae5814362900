from functools import reduce

import numpy as np
import pytest

from stayrank.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from stayrank.llm.neighbours import (
    SearchSettings,
    exact_neighbours,
    nearest_neighbours,
    compute_recall,
    tune_index,
)
from stayrank.llm.queries import embedding_neighbours
from stayrank.queries.tables import read_table
from tests.llm.corpus import EMBEDDINGS_SCHEMA, INVALID_VECTORS, cosine_matrix, table


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_fast_transform_matches_hadamard_matrix():
    assert hadamard_transform(np.eye(16)) == pytest.approx(
        reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4) / 4
    )


def test_probes_start_with_own_bucket_and_match_full_ranking():
    lsh = CrossPolytopeLSH(10, tables=2, hashes=2)
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(50, 10)))
    all_probes = lsh.probes(vectors, 1, 32 * 32)
    assert (np.sort(all_probes) == np.arange(32 * 32, 2 * 32 * 32)).all()
    assert (all_probes[:, 0] == lsh.buckets(vectors, 1)).all()
    assert (all_probes[:, :20] == lsh.probes(vectors, 1, 20)).all()


def test_close_neighbours_need_few_probes():
    rng = np.random.default_rng(1)
    queries = l2_normalize(rng.normal(size=(300, 64)))
    lsh, n_probes = tune_index(
        queries,
        l2_normalize(queries + 0.04 * rng.normal(size=(300, 64))),
        10**8,
        SearchSettings(),
    )
    assert lsh.hashes == 4 and n_probes < 50


def test_recall_and_scores_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.1, 9, (3000, 1))
    vectors[::3] = vectors[0] + 0.02 * rng.normal(size=(1000, 24))
    similarities = cosine_matrix(vectors) - 9 * np.eye(3000)
    embeddings_df = table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    exact_df = exact_neighbours(embeddings_df, queries_df)
    assert [row.vec_id for row in sorted(exact_df.collect())] == np.argsort(
        -similarities[::10]
    )[:, :5].ravel().tolist()

    approximate_df = nearest_neighbours(
        embeddings_df,
        queries_df,
        settings=SearchSettings(tuning_queries=60, tile_vectors=64),
    )
    rows = sorted(approximate_df.collect())
    assert compute_recall(approximate_df, exact_df) >= 0.9
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in range(0, 3000, 10) for rank in range(1, 6)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [similarities[row.query_id, row.vec_id] for row in rows], abs=1e-14
    )


def test_handles_ties_and_edge_case_rows(spark):
    ones, opposite = [1.0] * 8, [-2.0] * 8
    rows = [
        *((n, ones) for n in range(20, 0, -1)),
        (2, ones),
        (None, ones),
        (30, opposite),
        *enumerate(INVALID_VECTORS, 40),
    ]
    embeddings_df = table(spark, rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "0 AS score", "0 AS cell"
    )
    actual = sorted(
        nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id = 3 OR vec_id >= 30"), k=3
        ).collect()
    )
    assert [row[:3] for row in actual] == [
        (3, 1, 1),
        (3, 2, 2),
        (3, 3, 4),
        (30, 1, 1),
        (30, 2, 2),
        (30, 3, 3),
    ]


def test_handles_fewer_than_k_rows(spark):
    embeddings_df = table(
        spark, [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 1.0])], EMBEDDINGS_SCHEMA
    )
    assert sorted(
        nearest_neighbours(embeddings_df, embeddings_df.filter("vec_id = 0")).collect()
    ) == [(0, 1, 2, 0), (0, 2, 1, -1)]
    assert nearest_neighbours(embeddings_df.limit(0), embeddings_df).collect() == []
    assert nearest_neighbours(embeddings_df, embeddings_df.limit(0)).collect() == []


def test_embedding_neighbours_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embeddings_df = read_table(spark, data_dir, "embeddings")
    assert (
        compute_recall(
            embedding_neighbours(spark, data_dir),
            exact_neighbours(embeddings_df, embeddings_df.filter("vec_id % 50 = 0")),
        )
        >= 0.9
    )
