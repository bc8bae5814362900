"""Queries that ingest and validate raw CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.expressions import with_expressions
from stayrank.functions.outcomes import POSITION_VALUE
from stayrank.operators.cleaning import union_logs
from stayrank.queries.tables import CSV_LINES_TABLE, read_table
from stayrank.sources import csv_exports
from stayrank.sources.logs import read_log
from stayrank.sources.storage import get_published_path, publishing, new_scratch_path


def _ingest_csv_lines(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    output = output or new_scratch_path(spark, "exports")
    with publishing(spark, output) as staging_dir:
        csv_exports.write_parsed_lines(
            csv_exports.parse_lines(read_table(spark, data_dir, CSV_LINES_TABLE)),
            staging_dir,
        )
    return csv_exports.read_parsed_lines(spark, get_published_path(output))


def load_logs(
    spark: SparkSession, labelled_path: str, unlabelled_path: str
) -> DataFrame:
    """Read both logs from tables or CSV files and union them into a typed DataFrame with a numeric position."""
    logs_df = union_logs(
        read_log(spark, labelled_path), read_log(spark, unlabelled_path)
    )
    return with_expressions(logs_df, {"position": POSITION_VALUE})


def csv_log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the exports, write the accepted and quarantined rows, and return the accepted rows."""
    return csv_exports.select_accepted(_ingest_csv_lines(spark, data_dir, output))


def csv_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the exports and return the quarantined lines with the rejection reason and first invalid column."""
    return csv_exports.select_quarantined(_ingest_csv_lines(spark, data_dir, output))


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each export has the required columns and no malformed or invalid lines."""
    return csv_exports.validate_files(read_table(spark, data_dir, CSV_LINES_TABLE))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export, which helps detect numeric columns delivered as strings."""
    return csv_exports.infer_column_types(read_table(spark, data_dir, CSV_LINES_TABLE))
