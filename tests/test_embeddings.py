"""Test the distributed SVD and the embeddings built on it against NumPy's dense SVD."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from stayrank.operators import svd
from stayrank.operators.embeddings import Affinity
from stayrank.operators.joins import MAX_BROADCAST_VALUES_SETTING
from stayrank.queries import embeddings
from stayrank.queries.embeddings_sql import (
    DESTINATION_HOTEL_MATRIX,
    SEARCH_HOTEL_MATRIX,
)
from tests.comparison import create_duckdb_connection
from tests.made_up import make_labelled_log


def query_dense_matrix(data_dir, sql) -> pd.DataFrame:
    entries_pdf = create_duckdb_connection(data_dir).sql(sql).df()
    return entries_pdf.pivot(
        index=entries_pdf.columns[0], columns="prop_id", values="relevance"
    ).fillna(0)


def max_captured_energy(matrix, rank=20) -> float:
    return (np.linalg.svd(matrix, compute_uv=False)[:rank] ** 2).sum()


def assert_leading_components(matrix, vectors, rank):
    matrix = np.asarray(matrix)
    component_mask = np.arange(vectors.shape[1]) < rank
    np.testing.assert_allclose(vectors.T @ vectors, np.diag(component_mask), atol=1e-7)
    norms = np.linalg.norm(matrix @ vectors, axis=0)
    assert (norms[1:] <= norms[:-1] * (1 + 1e-6)).all()
    assert (norms**2).sum() >= 0.99 * max_captured_energy(matrix, rank)
    assert not vectors[~matrix.any(axis=0)].any()


def factorize(spark, matrix, n_components):
    rows, columns = np.nonzero(matrix)
    entries_df = spark.createDataFrame(
        pa.table({"row": rows, "column": columns, "value": matrix[rows, columns]})
    )
    factors = svd.truncated_svd(entries_df, n_components)
    left, right = (np.zeros((n, n_components)) for n in matrix.shape)
    for vectors, factors_df in ((left, factors.rows), (right, factors.columns)):
        for row in factors_df.collect():
            vectors[row.id] = row.vector
    return left, right, factors.singular_values


def test_low_rank_matrix_is_reconstructed_with_zero_padded_factors(spark):
    rng = np.random.default_rng(0)
    matrix = rng.integers(0, 3, (90, 3)) @ rng.integers(0, 3, (3, 80))
    left, right, singular_values = factorize(spark, matrix, 20)
    assert_leading_components(matrix, right, 3)
    np.testing.assert_allclose(left @ right.T, matrix, atol=1e-9)
    np.testing.assert_allclose(
        singular_values, np.linalg.svd(matrix, compute_uv=False)[:3]
    )


@pytest.mark.parametrize("hot_cell", [5, 5e4, 5e8])
def test_smaller_components_stay_accurate_with_outlier_entry(spark, hot_cell):
    matrix = np.random.default_rng(1).choice(
        [0.0, 1, 5], (300, 200), p=[0.97, 0.015, 0.015]
    )
    matrix[0, 0] = hot_cell
    _, right, singular_values = factorize(spark, matrix, 6)
    assert_leading_components(matrix, right, 6)
    np.testing.assert_allclose(
        singular_values, np.linalg.svd(matrix, compute_uv=False)[:6], rtol=0.01
    )


def test_factors_from_many_partitions_are_merged_on_executors(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(svd, "_MAX_COLLECTED_FACTORS", 2)
    matrix = np.random.default_rng(2).random((30, 25))
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_leading_components(matrix, factorize(spark, matrix, 4)[1], 4)


def test_factors_too_large_to_broadcast_give_the_same_result(
    spark, settings, tiny_groups
):
    matrix = np.random.default_rng(3).choice([0.0, 1, 5], (90, 40), p=[0.9, 0.05, 0.05])
    matrix[0], matrix[:, 0] = 1, 5
    with settings({MAX_BROADCAST_VALUES_SETTING: 100}):
        shuffle_result = factorize(spark, matrix, 4)
    for actual, expected in zip(shuffle_result, factorize(spark, matrix, 4)):
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_embeddings_use_fewer_components_than_hotels(spark):
    log_df = make_labelled_log(
        spark,
        srch_destination_id=[1, 2, 2],
        prop_id=[1, 2, 1],
        click_bool=[1] * 3,
        booking_bool=[1, 0, 0],
    )
    hotel_vectors = np.array(
        [
            row.v
            for row in Affinity.fit(log_df)
            .hotels.table("v")
            .orderBy("prop_id")
            .collect()
        ]
    )
    assert_leading_components([[5, 0], [1, 1]], hotel_vectors, 1)


def test_log_without_clicks_gives_zero_embeddings(spark):
    log_df = make_labelled_log(spark, prop_id=[1, 2, 3])
    for row in Affinity.fit(log_df).apply_with_flag(log_df).collect():
        assert row.both_seen and row.svd_hotel == row.svd_user == [0.0] * 20


def test_hotel_factors_are_the_leading_singular_vectors(spark, sample_dir):
    matrix = query_dense_matrix(sample_dir, SEARCH_HOTEL_MATRIX)
    factors_pdf = (
        embeddings.hotel_latent_factors(spark, sample_dir)
        .toPandas()
        .set_index("prop_id")
        .sort_index()
    )
    assert factors_pdf.index.equals(matrix.columns)
    assert_leading_components(matrix, factors_pdf.to_numpy(), 20)


def test_hotel_factors_are_joined_to_every_row(spark, odd_dir):
    matrix = query_dense_matrix(odd_dir, SEARCH_HOTEL_MATRIX)
    result_pdf = embeddings.attach_hotel_factors(spark, odd_dir).toPandas()
    assert result_pdf["hotel_seen"].equals(result_pdf["prop_id"].isin(matrix.columns))
    assert not result_pdf[~result_pdf["hotel_seen"]].filter(like="svd").to_numpy().any()
    seen_pdf = (
        result_pdf[result_pdf["hotel_seen"]]
        .filter(regex="prop_id|svd")
        .drop_duplicates()
        .set_index("prop_id")
        .sort_index()
    )
    assert_leading_components(
        matrix, seen_pdf.to_numpy(), min(20, np.linalg.matrix_rank(matrix))
    )


def test_destination_embeddings_equal_matrix_times_hotel_embeddings(spark, sample_dir):
    matrix = query_dense_matrix(sample_dir, DESTINATION_HOTEL_MATRIX)
    result_pdf = (
        embeddings.destination_hotel_embeddings(spark, sample_dir)
        .toPandas()
        .sort_values("entity_id")
    )
    destination_vectors, hotel_vectors = (
        np.stack(group["embedding"]) for _, group in result_pdf.groupby("entity")
    )
    assert_leading_components(matrix, hotel_vectors, 20)
    np.testing.assert_allclose(destination_vectors, matrix @ hotel_vectors, atol=1e-9)


def test_interactions_are_zero_for_unseen_destination_or_hotel(spark, odd_dir):
    matrix = query_dense_matrix(odd_dir, DESTINATION_HOTEL_MATRIX)
    for row in embeddings.embedding_interaction_features(spark, odd_dir).collect():
        assert row.both_seen == (
            row.srch_destination_id in matrix.index and row.prop_id in matrix.columns
        )
        np.testing.assert_array_equal(
            row.svd_interact, np.multiply(row.svd_user, row.svd_hotel)
        )
        relevance = (
            matrix.at[row.srch_destination_id, row.prop_id] if row.both_seen else 0
        )
        assert row.svd_dot_product == pytest.approx(relevance, abs=1e-9)


def test_recommendations_are_ranked_by_reconstructed_relevance(
    spark, sample_dir, tiny_groups
):
    result_pdf = embeddings.destination_hotel_recommendations(
        spark, sample_dir
    ).toPandas()
    energy = max_captured_energy(
        query_dense_matrix(sample_dir, DESTINATION_HOTEL_MATRIX)
    )
    assert (
        0.99 * energy
        <= (result_pdf["relevance"] * result_pdf["score"]).sum()
        <= energy * (1 + 1e-9)
    )
    result_pdf = result_pdf.sort_values(["score", "prop_id"], ascending=[False, True])
    assert (
        result_pdf["rank_in_destination"]
        == result_pdf.groupby("srch_destination_id").cumcount() + 1
    ).all()


def test_svd_raises_when_not_converged(spark):
    entries_df = spark.range(6400).selectExpr(
        "id DIV 80 AS row", "id % 80 AS column", "xxhash64(id) % 7 AS value"
    )
    with pytest.raises(ArithmeticError, match="after 2 iterations"):
        svd.truncated_svd(entries_df, 3, max_iterations=2)
