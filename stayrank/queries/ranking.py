"""Queries that rank hotels with a stored model or a heuristic and evaluate the rankings."""

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.expressions import with_expressions
from stayrank.functions.outcomes import RELEVANCE
from stayrank.operators.audits import audit_ranking_files, score_ranking_files
from stayrank.operators.groups import Groups
from stayrank.operators.history import History
from stayrank.operators.ndcg import compare_rankings, ndcg_by_search
from stayrank.operators.within_search import add_result_rank
from stayrank.plans.analysis_runs import build_leakage_report
from stayrank.plans.ranking_runs import export_ranking
from stayrank.queries.tables import (
    RANKING_LINES_TABLE,
    RANKER_TREES_TABLE,
    read_combined_logs,
    read_labelled_log,
    read_table,
    read_ranker_trees,
    read_unlabelled_log,
)
from stayrank.ranker.curves import early_stop, ndcg_curve
from stayrank.ranker.gradients import compute_gradients
from stayrank.ranker.settings import BROAD, TUNED
from stayrank.ranker.trees import SCORE_DECIMALS, add_scores, importance
from stayrank.schema import ID_COLUMNS, numeric_columns
from stayrank.session import create_small_dataframe
from stayrank.sources.sinks import read_ranking, write_summary
from stayrank.sources.storage import publishing, new_scratch_path


def _read_log_with_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_expressions(
        read_labelled_log(spark, data_dir), {"relevance": RELEVANCE}
    )


def booking_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hotels in each unlabelled search by smoothed booking rate."""
    log_df = read_unlabelled_log(spark, data_dir)
    rates_df = (
        History.fit(read_labelled_log(spark, data_dir))
        .apply(log_df)
        .select(*ID_COLUMNS, "hotel_booking_rate")
    )
    return add_result_rank(
        rates_df,
        Groups.of(log_df, ["srch_id"]),
        f"round(hotel_booking_rate, {SCORE_DECIMALS})",
    )


def stored_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every unlabelled impression with the stored ranker."""
    scored_df = add_scores(
        read_unlabelled_log(spark, data_dir), read_ranker_trees(spark, data_dir)
    )
    return scored_df.select(*ID_COLUMNS, "score")


def ranking_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the unlabelled log with the stored ranker, publish it as CSV and return the written lines."""
    log_df = read_unlabelled_log(spark, data_dir)
    trees = read_ranker_trees(spark, data_dir)
    return read_ranking(
        spark,
        export_ranking(log_df, trees, output or new_scratch_path(spark, "ranking")),
    )


def search_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored ranker's NDCG@5 for each labelled search."""
    return ndcg_by_search(
        add_scores(
            _read_log_with_relevance(spark, data_dir),
            read_ranker_trees(spark, data_dir),
        )
    )


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored ranker's mean NDCG@5 on the labelled log after each boosting round."""
    return ndcg_curve(
        _read_log_with_relevance(spark, data_dir), read_ranker_trees(spark, data_dir)
    )


def early_stopping_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored ranker's early stopping round for each preset's patience setting."""
    curve = [ndcg for _, ndcg in sorted(validation_curve(spark, data_dir).collect())]
    results = (
        {"patience": patience, **early_stop(curve, patience)._asdict()}
        for patience in (TUNED.patience, BROAD.patience)
    )
    schema = "patience int, best_round int, best_ndcg double, stop_round int, stopped_early boolean"
    return create_small_dataframe(spark, results, schema)


def ranking_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the LambdaRank gradient and Hessian of each labelled impression from the stored ranker's scores."""
    return compute_gradients(
        add_scores(
            _read_log_with_relevance(spark, data_dir),
            read_ranker_trees(spark, data_dir),
        )
    )


def feature_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the stored ranker's features by total gain, including unused ones, and publish the result as CSV."""
    candidate_features = [
        name
        for name in numeric_columns(read_unlabelled_log(spark, data_dir))
        if name not in ID_COLUMNS
    ]
    importance_df = importance(
        read_table(spark, data_dir, RANKER_TREES_TABLE), candidate_features
    )
    with publishing(
        spark, output or new_scratch_path(spark, "importance")
    ) as staging_dir:
        write_summary(
            importance_df, staging_dir, ["importance_rank"], ["feature", "importance"]
        )
    return importance_df


def baseline_ndcg_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the NDCG@5 of baselines that rank by display position, price, review score or location score."""
    return compare_rankings(read_labelled_log(spark, data_dir))


def encoding_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training and validation NDCG@5 of plain and smoothed booking rates to detect target leakage."""
    return build_leakage_report(read_labelled_log(spark, data_dir))


def ranking_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each submitted ranking file is a complete, correctly ordered ranking of its log."""
    return audit_ranking_files(
        read_table(spark, data_dir, RANKING_LINES_TABLE),
        read_combined_logs(spark, data_dir),
    )


def ranking_file_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean NDCG@5 of each submitted ranking of the labelled log."""
    lines_df = read_table(spark, data_dir, RANKING_LINES_TABLE).filter(
        "log_name = 'train'"
    )
    return score_ranking_files(lines_df, read_labelled_log(spark, data_dir))
