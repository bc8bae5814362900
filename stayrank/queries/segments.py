"""Queries that build trip profiles and traveller segments."""

from pyspark.sql import DataFrame, SparkSession

from stayrank.operators.segments import (
    SEGMENT_COLUMNS,
    Scaler,
    attach_segments,
    pooled_segments,
    trip_profiles,
)
from stayrank.plans.analysis_runs import assign_holdout_segments, run_segment_features
from stayrank.queries.tables import (
    LABELLED_TABLE,
    UNLABELLED_TABLE,
    read_combined_logs,
    read_labelled_log,
    get_table_path,
    read_unlabelled_log,
)
from stayrank.sources.storage import checkpoint, new_scratch_path


def search_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 19-feature trip profile of each search in both logs."""
    return trip_profiles(read_combined_logs(spark, data_dir), ["log_name", "srch_id"])


def standardized_search_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the trip profiles of both logs with a scaler fitted on the labelled searches."""
    profiles_df = checkpoint(search_profiles(spark, data_dir))
    return Scaler.fit(profiles_df.filter("log_name = 'train'")).apply(profiles_df)


def search_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each search to one of six traveller segments fitted on the training searches only."""
    return assign_holdout_segments(
        read_labelled_log(spark, data_dir), read_unlabelled_log(spark, data_dir)
    )


def train_segment_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each impression's traveller segment and its one-hot encoding, fitted on the training searches only."""
    paths = (
        get_table_path(data_dir, LABELLED_TABLE),
        get_table_path(data_dir, UNLABELLED_TABLE),
        output or new_scratch_path(spark, "segments"),
    )
    return run_segment_features(spark, *paths).result.select(
        "fold", "row_id", "srch_id", *SEGMENT_COLUMNS
    )


def pooled_segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression's traveller segment and its one-hot encoding, fitted on both logs combined."""
    logs_df = read_combined_logs(spark, data_dir)
    return attach_segments(
        logs_df.select("log_name", "row_id", "srch_id"), pooled_segments(logs_df)[1]
    )
