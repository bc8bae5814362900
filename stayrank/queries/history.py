"""Hotel, destination and country profiles, and the target encodings derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.expressions import to_aliased_columns
from stayrank.operators import history, plain_stats
from stayrank.operators.groups import Groups
from stayrank.operators.history import (
    DESTINATION,
    DESTINATION_RATE_COLUMNS,
    HOTEL,
    PERFORMANCE_COLUMNS,
    REVENUE_COLUMNS,
    History,
    RevenueProfile,
)
from stayrank.plans.analysis_runs import run_encoding
from stayrank.queries.tables import (
    LABELLED_TABLE,
    UNLABELLED_TABLE,
    read_combined_logs,
    read_labelled_log,
    get_table_path,
    read_unlabelled_log,
)
from stayrank.sources.storage import new_scratch_path


def global_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global priors for booking rate, click rate, position and revenue."""
    return history.aggregate_outcomes(
        read_labelled_log(spark, data_dir), keys=[]
    ).select(*to_aliased_columns(history.PRIOR_AGGREGATES))


def destination_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination's booking and click rates, smoothed toward the global rates."""
    return History.fit(
        read_labelled_log(spark, data_dir), [DESTINATION]
    ).destination_profile()


def hotel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's position, impression count and rates smoothed toward its modal destination."""
    profile = History.fit(read_labelled_log(spark, data_dir)).hotel_profile()
    return profile.select(HOTEL, "modal_destination_id", *PERFORMANCE_COLUMNS)


def destination_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of booking revenue per destination."""
    return history.aggregate_destination_revenue(read_labelled_log(spark, data_dir))


def hotel_revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booked hotel's smoothed and total revenue, with its main destination's revenue statistics."""
    return RevenueProfile.fit(read_labelled_log(spark, data_dir)).hotels


def hotel_plain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsmoothed rates, search counts and mean attributes per hotel."""
    return plain_stats.hotel_stats(read_labelled_log(spark, data_dir))


def approx_hotel_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate count of distinct searches per hotel."""
    return plain_stats.approximate_search_counts(read_labelled_log(spark, data_dir))


def country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking and click rates per hotel country."""
    return plain_stats.country_stats(read_labelled_log(spark, data_dir))


def position_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clicks and bookings by display position, for normal and random result ordering."""
    return plain_stats.position_bias(read_labelled_log(spark, data_dir))


def _compute_loo_features(
    spark: SparkSession, data_dir: str, keys: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    log_df = read_labelled_log(spark, data_dir)
    return (
        History.fit(log_df, keys)
        .leave_search_out(log_df, Groups.of(log_df, ["srch_id"]))
        .select("row_id", *feature_cols)
    )


def loo_destination_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leave-one-search-out destination rates for each labelled impression."""
    return _compute_loo_features(
        spark, data_dir, [DESTINATION], DESTINATION_RATE_COLUMNS
    )


def loo_hotel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leave-one-search-out hotel performance features for each labelled impression."""
    return _compute_loo_features(
        spark, data_dir, [HOTEL, DESTINATION], PERFORMANCE_COLUMNS
    )


def loo_hotel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leave-one-search-out hotel revenue features for each labelled impression."""
    return _compute_loo_features(spark, data_dir, [HOTEL], REVENUE_COLUMNS)


def apply_hotel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hotel performance features for unlabelled impressions, with fallbacks for unseen hotels."""
    encoder = History.fit(read_labelled_log(spark, data_dir))
    return encoder.apply(read_unlabelled_log(spark, data_dir)).select(
        "row_id", *PERFORMANCE_COLUMNS
    )


def apply_revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hotel revenue features for unlabelled impressions, with defaults for hotels with no bookings."""
    profile = RevenueProfile.fit(read_labelled_log(spark, data_dir))
    return profile.apply(
        read_unlabelled_log(spark, data_dir).select("row_id", HOTEL)
    ).drop(HOTEL)


def apply_plain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsmoothed hotel and country statistics for both logs, with cold-start rates imputed."""
    df = plain_stats.PlainStats.fit(read_labelled_log(spark, data_dir)).apply(
        read_combined_logs(spark, data_dir)
    )
    return df.select(
        "log_name", "row_id", *plain_stats.HOTEL_STATS, *plain_stats.COUNTRY_STATS
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unlabelled rows that use each fallback level."""
    return history.cold_start_report(
        read_labelled_log(spark, data_dir), read_unlabelled_log(spark, data_dir)
    )


def hotel_performance_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write both logs with hotel performance features, and return the audit of nulls, ranges and drift."""
    input_paths = get_table_path(data_dir, LABELLED_TABLE), get_table_path(
        data_dir, UNLABELLED_TABLE
    )
    return run_encoding(
        spark, *input_paths, output_path or new_scratch_path(spark, "encoded")
    ).result
