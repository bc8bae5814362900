"""Relevance matrices, embeddings and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.expressions import to_aliased_columns
from stayrank.operators.cleaning import union_with_tag
from stayrank.operators.embeddings import (
    Affinity,
    add_matrix_indexes,
    build_destination_relevance_matrix,
    expand_vector,
    fit_hotel_factors,
    build_search_relevance_matrix,
)
from stayrank.operators.history import DESTINATION, HOTEL
from stayrank.queries.tables import read_combined_logs, read_labelled_log


def search_hotel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total relevance by search and hotel, with dense row and column indexes."""
    return add_matrix_indexes(
        build_search_relevance_matrix(read_labelled_log(spark, data_dir)), "srch_id"
    )


def destination_hotel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return maximum relevance by destination and hotel, with dense row and column indexes."""
    return add_matrix_indexes(
        build_destination_relevance_matrix(read_labelled_log(spark, data_dir)),
        DESTINATION,
    )


def hotel_latent_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 latent factors per hotel, learned from click co-occurrence."""
    factors = fit_hotel_factors(read_labelled_log(spark, data_dir)).table("svd_feature")
    return factors.select(HOTEL, *to_aliased_columns(expand_vector("svd_feature")))


def attach_hotel_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join latent hotel factors to every impression in both logs, using zeros for unseen hotels."""
    factors = fit_hotel_factors(read_labelled_log(spark, data_dir))
    df = factors.attach_with_flag(
        read_combined_logs(spark, data_dir), "svd_feature", "hotel_seen"
    )
    return df.select(
        "log_name",
        "row_id",
        HOTEL,
        "hotel_seen",
        *to_aliased_columns(expand_vector("svd_feature"))
    )


def destination_hotel_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return destination and hotel embeddings whose dot product approximates relevance."""
    affinity = Affinity.fit(read_labelled_log(spark, data_dir))
    embeddings = {"destination": affinity.destinations, "hotel": affinity.hotels}
    dfs = {
        entity: embedding.table("embedding").toDF("entity_id", "embedding")
        for entity, embedding in embeddings.items()
    }
    return union_with_tag(dfs, "entity")


def embedding_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both embeddings and their element-wise and dot products for every impression in both logs."""
    df = Affinity.fit(read_labelled_log(spark, data_dir)).apply_with_flag(
        read_combined_logs(spark, data_dir)
    )
    feature_cols = (
        "both_seen",
        "svd_user",
        "svd_hotel",
        "svd_interact",
        "svd_dot_product",
    )
    return df.select("log_name", "row_id", DESTINATION, HOTEL, *feature_cols)


def destination_hotel_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each destination's hotels by the relevance predicted from the embeddings."""
    log_df = read_labelled_log(spark, data_dir)
    return Affinity.fit(log_df).recommend(build_destination_relevance_matrix(log_df))
