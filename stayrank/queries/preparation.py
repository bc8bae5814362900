"""Queries that clean, label and split the logs."""

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.expressions import with_expressions, to_aliased_columns
from stayrank.functions.outcomes import LABELS
from stayrank.operators import splits
from stayrank.operators.cleaning import (
    PriceCap,
    build_downcast_expressions,
    union_with_tag,
    union_logs,
)
from stayrank.operators.profiling import profile_downcast_losses
from stayrank.plans.analysis_runs import write_sample
from stayrank.queries.tables import read_labelled_log, read_unlabelled_log
from stayrank.schema import ID_COLUMNS
from stayrank.sources.storage import publishing, new_scratch_path


def _read_logs_by_name(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "train": read_labelled_log(spark, data_dir),
        "test": read_unlabelled_log(spark, data_dir),
    }


def log_head_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the first rows of both logs, with all columns, for quick experiments and return their IDs."""
    sample_df = write_sample(
        *_read_logs_by_name(spark, data_dir).values(),
        output or new_scratch_path(spark, "sample"),
    )
    return sample_df.select("log_name", *ID_COLUMNS)


def narrow_numeric_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both logs with numeric columns downcast to 32 bits and report the precision loss per column."""
    loss_reports = {}
    with publishing(
        spark, output or new_scratch_path(spark, "narrowed")
    ) as staging_dir:
        for log_name, log_df in _read_logs_by_name(spark, data_dir).items():
            casts = build_downcast_expressions(log_df)
            with_expressions(log_df, casts).write.parquet(f"{staging_dir}/{log_name}")
            loss_reports[log_name] = profile_downcast_losses(log_df, casts)
    return union_with_tag(loss_reports, "log_name")


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relevance grade and numeric display position of each labelled impression."""
    return read_labelled_log(spark, data_dir).select(
        "row_id", *to_aliased_columns(LABELS)
    )


def stacked_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both logs, adding an ``is_train`` flag that identifies each row's source."""
    return union_with_tag(
        {
            1: read_labelled_log(spark, data_dir),
            0: read_unlabelled_log(spark, data_dir),
        },
        "is_train",
    )


def price_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap prices in both logs at the 99th percentile of the labelled log's prices."""
    logs = _read_logs_by_name(spark, data_dir)
    capped_df = PriceCap.fit(logs["train"]).apply(union_with_tag(logs, "log_name"))
    return capped_df.select("log_name", "row_id", "price_usd", "price_usd_was_capped")


def price_cap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the price cap and the number of capped rows in each log."""
    logs = _read_logs_by_name(spark, data_dir)
    return union_logs(*map(PriceCap.fit(logs["train"]).report, logs.values()))


def search_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row to a fold, holding out exactly 20% of the searches."""
    return splits.add_exact_fold(read_labelled_log(spark, data_dir)).select(
        "row_id", "srch_id", "fold"
    )


def stable_search_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each search to a deterministic fold that does not change as the log grows."""
    searches_df = splits.count_rows_per_search(read_labelled_log(spark, data_dir))
    return splits.add_stable_fold(searches_df).select("srch_id", "fold", "n_rows")


def search_group_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled log sorted by search and return each search's row count and offset."""
    log_df = read_labelled_log(spark, data_dir)
    with publishing(spark, output or new_scratch_path(spark, "ordered")) as staging_dir:
        splits.order_by_search(log_df).write.parquet(staging_dir)
    return splits.compute_search_layout(log_df)
