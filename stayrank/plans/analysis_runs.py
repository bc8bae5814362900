"""End-to-end jobs that profile or encode logs without training a ranker."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.expressions import with_expressions, double, to_aliased_columns
from stayrank.functions.outcomes import RELEVANCE
from stayrank.operators.audits import audit_encodings
from stayrank.operators.cleaning import head, union_logs
from stayrank.operators.groups import Groups
from stayrank.operators.history import (
    DESTINATION_RATE_COLUMNS,
    REVENUE_COLUMNS,
    History,
)
from stayrank.operators.joins import can_broadcast
from stayrank.operators.ndcg import ndcg_by_search, group_by_with_padding
from stayrank.operators.personas import build_hotel_catalog
from stayrank.operators.profiling import (
    describe,
    profile_missing_values,
    find_outliers,
    top_values,
)
from stayrank.operators.segments import Segmenter, attach_segments, trip_profiles
from stayrank.operators.splits import add_stable_fold
from stayrank.plans.ranking_runs import Run
from stayrank.ranker.trees import SCORE_DECIMALS
from stayrank.sources.logs import read_log
from stayrank.sources.sinks import figures, write_report, write_summary
from stayrank.sources.storage import (
    checkpoint,
    get_published_path,
    publishing,
    write_table,
)

N_TOP_OUTLIERS = 20

# Number of rows taken from each log for the development sample.
SAMPLE_ROWS = {"train": 500_000, "test": 5_000}


def write_sample(
    labelled_df: DataFrame, unlabelled_df: DataFrame, output_path: str
) -> DataFrame:
    """Publish the first rows of both logs, with all columns, and return their union."""
    spark = labelled_df.sparkSession
    with publishing(spark, output_path) as output_dir:
        for log_df, (name, n_rows) in zip(
            (labelled_df, unlabelled_df), SAMPLE_ROWS.items()
        ):
            head(log_df, n_rows).write.parquet(f"{output_dir}/{name}")
    return union_logs(
        *(
            spark.read.parquet(f"{get_published_path(output_path)}/{name}")
            for name in SAMPLE_ROWS
        )
    )


def run_exploration(
    spark: SparkSession, path: str, column: str = "price_usd"
) -> DataFrame:
    """Report null statistics for the log and outliers in ``column`` as (section, item, amount) rows."""
    log_df = read_log(spark, path)
    null_stats = profile_missing_values(log_df).selectExpr(
        "stack(2, 'null_count', column_name, double(n_null), 'null_percent', column_name, null_percent)"
        " AS (section, item, amount)"
    )
    threshold, outliers = find_outliers(log_df, column)
    outliers = checkpoint(outliers.select(column))
    summary = describe(outliers, [column]).selectExpr(
        f"{double(threshold)} AS threshold",
        "n_values AS count",
        *(f"{name}_value AS {name}" for name in ("mean", "std", "min", "max")),
        "p25",
        "p50",
        "p75",
    )
    base_name = column.removesuffix("_usd")
    top_outliers = top_values(outliers, column, N_TOP_OUTLIERS)
    top_outliers = top_outliers.selectExpr(
        f"'top_{base_name}s'", "string(place)", "double(value)"
    )
    return reduce(
        DataFrame.union,
        [null_stats, figures(summary, f"'{base_name}_outliers'"), top_outliers],
    )


def run_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per hotel in the log, with its persona flags."""
    return build_hotel_catalog(read_log(spark, path))


def run_encoding(
    spark: SparkSession, labelled_path: str, unlabelled_path: str, output_path: str
) -> Run:
    """Publish both logs with hotel performance features, and audit the new features."""
    labelled_df = read_log(spark, labelled_path)
    unlabelled_df = read_log(spark, unlabelled_path)
    history = History.fit(labelled_df)
    search_groups = Groups.of(labelled_df, ["srch_id"])
    encoded_logs = {
        "train": history.leave_search_out(labelled_df, search_groups),
        "test": history.apply(unlabelled_df),
    }
    with publishing(spark, output_path) as output_dir:
        train_df, test_df = (
            write_table(
                log_df.drop(*DESTINATION_RATE_COLUMNS, *REVENUE_COLUMNS),
                f"{output_dir}/{name}",
            )
            for name, log_df in encoded_logs.items()
        )
        audit_df = checkpoint(audit_encodings(train_df, test_df))
        write_summary(audit_df, f"{output_dir}/audit", ["log_name", "feature"])
        unseen_count = "count_if(hotel_n_appearances = 0)"
        cold_start = test_df.selectExpr(
            f"{unseen_count} AS n_rows",
            f"try_divide({unseen_count}, count(*)) AS share",
        )
        report_sections = [
            figures(describe(train_df, ["hotel_booking_rate"]), "'train_booking_rate'"),
            figures(describe(test_df, ["hotel_booking_rate"]), "'test_booking_rate'"),
            figures(cold_start, "'test_unseen_hotels'"),
        ]
        write_report(report_sections, f"{output_dir}/report")
    return Run(get_published_path(output_path), audit_df)


def build_leakage_report(labelled_df: DataFrame) -> DataFrame:
    """Compare the NDCG of unsmoothed and smoothed booking rates on the training and validation folds.

    An encoding that scores much higher on 'train' than on 'valid' indicates target leakage.
    """
    log_df = add_stable_fold(with_expressions(labelled_df, {"relevance": RELEVANCE}))
    history = History.fit(log_df.filter("fold = 'train'"))
    search_groups = Groups.of(log_df, ["srch_id"])
    df = history.with_plain_booking_rate().leave_search_out(
        log_df, search_groups, held_out="fold = 'valid'"
    )
    unpivot_expr = "stack(2, 'plain', prop_book_rate, 'smoothed', hotel_booking_rate) AS (encoding, rate)"
    df = df.selectExpr("fold", "srch_id", "row_id", "relevance", unpivot_expr)
    df = with_expressions(df, {"score": f"round(rate, {SCORE_DECIMALS})"})
    levels = {"encoding": ["plain", "smoothed"], "fold": ["train", "valid"]}
    ndcg_df = ndcg_by_search(df, list(levels), graded=log_df)
    return group_by_with_padding(ndcg_df, levels).agg(
        *to_aliased_columns({"n_searches": "count(ndcg)", "mean_ndcg": "avg(ndcg)"})
    )


def assign_holdout_segments(
    labelled_df: DataFrame, unlabelled_df: DataFrame
) -> DataFrame:
    """Assign a traveller segment to the searches in every fold, fitting centroids on 'train' only."""
    profiles = add_stable_fold(
        trip_profiles(union_logs(labelled_df, unlabelled_df), ["log_name", "srch_id"])
    )
    profiles = checkpoint(
        with_expressions(profiles, {"fold": "if(log_name = 'test', 'test', fold)"})
    )
    segments = Segmenter.fit(profiles.filter("fold = 'train'")).assign(profiles)
    return segments.select("fold", "srch_id", "user_cluster", "squared_distance")


def run_segment_features(
    spark: SparkSession, labelled_path: str, unlabelled_path: str, output_path: str
) -> Run:
    """Publish the 'train', 'valid' and 'test' folds, with each search's traveller segment joined to its rows."""
    labelled_df = read_log(spark, labelled_path)
    unlabelled_df = read_log(spark, unlabelled_path)
    logs_df = with_expressions(
        add_stable_fold(union_logs(labelled_df, unlabelled_df)),
        {"fold": "if(log_name = 'test', 'test', fold)"},
    )
    segments = assign_holdout_segments(labelled_df, unlabelled_df)
    with publishing(spark, output_path) as output_dir:
        # Write each fold separately, because partitionBy would sort the wide rows by fold.
        for fold in ("train", "valid", "test"):
            fold_df, fold_segments = (
                df.filter(f"fold = '{fold}'")
                for df in (logs_df.drop("log_name"), segments)
            )
            if not can_broadcast(fold_segments, 2 * fold_segments.count()):
                fold_df = Groups.of(fold_df, ["srch_id"]).together(fold_df)
            fold_df = attach_segments(fold_df, fold_segments)
            fold_df.drop("fold").write.parquet(f"{output_dir}/fold={fold}")
    return Run(
        get_published_path(output_path),
        spark.read.schema(fold_df.schema).parquet(get_published_path(output_path)),
    )
