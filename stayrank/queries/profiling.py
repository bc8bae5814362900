"""Data profiling queries for the labelled log."""

from pyspark.sql import DataFrame, SparkSession

from stayrank.operators import profiling
from stayrank.plans.analysis_runs import run_exploration
from stayrank.queries.tables import LABELLED_TABLE, read_labelled_log, get_table_path
from stayrank.schema import COMPETITOR_RATES, columns_of_type

# Feature columns whose distributions are profiled.
HISTOGRAM_COLUMNS = (
    "price_usd",
    "prop_starrating",
    "prop_review_score",
    "prop_log_historical_price",
    "promotion_flag",
    "prop_location_score1",
    "prop_location_score2",
    "visitor_hist_starrating",
    "visitor_hist_adr_usd",
    "srch_query_affinity_score",
    "orig_destination_distance",
    *COMPETITOR_RATES,
)

# Quartiles, plus the thresholds for the well-located persona (p80) and the price cap (p99).
SKETCHED_PERCENTILES = (25, 50, 75, 80, 99)


def log_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts per column, price outlier statistics and the 20 highest outlier prices."""
    return run_exploration(spark, get_table_path(data_dir, LABELLED_TABLE))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram for each column in ``HISTOGRAM_COLUMNS``."""
    return profiling.compute_histograms(
        read_labelled_log(spark, data_dir), HISTOGRAM_COLUMNS
    )


def column_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each int and double column."""
    log_df = read_labelled_log(spark, data_dir)
    return profiling.describe(log_df, columns_of_type(log_df, "int", "double"))


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each continuous column in a single pass."""
    log_df = read_labelled_log(spark, data_dir)
    return profiling.approx_quantiles(
        log_df, columns_of_type(log_df, "double"), SKETCHED_PERCENTILES
    )
