"""Input tables that the queries expect in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from stayrank.operators.cleaning import union_logs
from stayrank.ranker.trees import Tree, load_trees
from stayrank.sources.logs import read_log

LABELLED_TABLE = "train_impressions"
UNLABELLED_TABLE = "test_impressions"
FEED_TABLE = "impression_feed"
CSV_LINES_TABLE = "log_csv_lines"
RANKING_LINES_TABLE = "ranking_lines"
RANKER_TREES_TABLE = "ranker_trees"

TABLES = (
    LABELLED_TABLE,
    UNLABELLED_TABLE,
    FEED_TABLE,
    CSV_LINES_TABLE,
    RANKING_LINES_TABLE,
    RANKER_TREES_TABLE,
)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without casting or cleaning it."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_labelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the impressions whose outcomes are known."""
    return read_log(spark, get_table_path(data_dir, LABELLED_TABLE))


def read_unlabelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the impressions to be ranked."""
    return read_log(spark, get_table_path(data_dir, UNLABELLED_TABLE))


def read_combined_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of both logs, with ``log_name`` identifying each row's source."""
    return union_logs(
        read_labelled_log(spark, data_dir), read_unlabelled_log(spark, data_dir)
    )


def read_ranker_trees(spark: SparkSession, data_dir: str) -> list[Tree]:
    """Load the trees of the stored ranker."""
    return load_trees(read_table(spark, data_dir, RANKER_TREES_TABLE))
