"""End-to-end job tests, from input paths to published files."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from stayrank import cli
from stayrank.functions.outcomes import RELEVANCE
from stayrank.operators.ndcg import ndcg_by_search
from stayrank.queries import ingest, preparation, ranking, tables
from stayrank.sources.storage import get_published_path


@pytest.fixture(scope="module")
def data_dir(data_root):
    """Return the path of a dataset with enough validation searches to distinguish a ranker from a baseline."""
    return str(data_root / "sf0.01")


def read_csv(csv_dir) -> pd.DataFrame:
    return pd.concat(
        [pd.read_csv(path) for path in sorted(Path(csv_dir).glob("*.csv"))],
        ignore_index=True,
    )


def read_report(output_dir) -> pd.Series:
    return read_csv(f"{output_dir}/report").set_index(["section", "item"])["amount"]


def assert_beats_price_baseline(spark, data_dir, ranked_df):
    log = tables.read_labelled_log(spark, data_dir).selectExpr(
        "row_id", "price_usd", f"{RELEVANCE} AS relevance"
    )
    joined_df = ranked_df.join(log, "row_id")
    model_ndcg, baseline_ndcg = (
        ndcg_by_search(scored_df).selectExpr("avg(ndcg)").first()[0]
        for scored_df in (
            joined_df,
            joined_df.withColumn("score", -joined_df.price_usd),
        )
    )
    assert model_ndcg > baseline_ndcg


def assert_exported(ranked_df, export_dir):
    pdf = ranked_df.toPandas().sort_values(
        ["srch_id", "score", "row_id"], ascending=[True, False, True]
    )
    assert np.isfinite(pdf["score"]).all()
    assert (pdf["rank_in_search"] == pdf.groupby("srch_id").cumcount() + 1).all()
    pd.testing.assert_frame_equal(
        read_csv(export_dir), pdf[["srch_id", "prop_id"]].reset_index(drop=True)
    )


def run_command(spark, *argv):
    args = cli.parse(list(map(str, argv)))
    return args.job(spark, args)


def assert_saved_model_reproduces_ranking(spark, data_dir, output_dir):
    log_path = tables.get_table_path(data_dir, tables.UNLABELLED_TABLE)
    rerun_dir = run_command(
        spark,
        "rank",
        log_path,
        f"{output_dir}/model",
        Path(output_dir).parent / "again",
    )
    pd.testing.assert_frame_equal(
        read_csv(f"{rerun_dir}/ranking"), read_csv(f"{output_dir}/test_ranking")
    )
    assert (
        read_report(rerun_dir)["ranking", "rows_ranked"]
        == read_report(output_dir)["test_ranking", "rows_read"]
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.csv_log_ingest,
        preparation.log_head_sample,
        preparation.narrow_numeric_columns,
        preparation.search_group_layout,
        ranking.feature_importance,
    ],
)
def test_queries_can_be_rerun_with_same_output_path(spark, odd_dir, tmp_path, query):
    first_count, second_count = (
        query(spark, odd_dir, str(tmp_path)).count() for _ in range(2)
    )
    assert first_count == second_count and sorted(
        path.name for path in tmp_path.iterdir()
    ) == ["_earlier", "current"]


def test_encode_command_writes_encoded_logs_and_report(spark, odd_dir, tmp_path):
    paths = (
        tables.get_table_path(odd_dir, name)
        for name in (tables.LABELLED_TABLE, tables.UNLABELLED_TABLE)
    )
    output_dir = run_command(spark, "encode", *paths, tmp_path)
    log = tables.read_unlabelled_log(spark, odd_dir)
    encoded_pdf = pd.read_parquet(f"{output_dir}/test")
    assert (
        list(encoded_pdf.columns[:-4]) == log.columns
        and len(encoded_pdf) == log.count()
    )
    report = read_report(output_dir)
    assert report["test_unseen_hotels", "share"] == pytest.approx(
        (encoded_pdf["hotel_n_appearances"] == 0).mean()
    )
    assert report["test_booking_rate", "p75"] == pytest.approx(
        encoded_pdf["hotel_booking_rate"].quantile(0.75)
    )


def test_explore_command_reports_outliers_for_requested_column(
    spark, odd_dir, tmp_path
):
    log_path = tables.get_table_path(odd_dir, tables.LABELLED_TABLE)
    report = read_csv(
        run_command(
            spark,
            "explore",
            log_path,
            tmp_path,
            "--column",
            "orig_destination_distance",
        )
    )
    assert (report["section"] == "orig_destination_distance_outliers").sum() == 9


@pytest.mark.parametrize(
    "job, inputs, result",
    [
        (
            "sample",
            [tables.LABELLED_TABLE, tables.UNLABELLED_TABLE],
            "*/test/*.parquet",
        ),
        ("catalog", [tables.LABELLED_TABLE], "*/*.parquet"),
        (
            "rank",
            [tables.UNLABELLED_TABLE, tables.RANKER_TREES_TABLE],
            "current/ranking/*.csv",
        ),
        (
            "follow-log",
            [tables.LABELLED_TABLE, tables.FEED_TABLE],
            "impressions/changes/*/*.parquet",
        ),
        (
            "follow-hotels",
            [tables.LABELLED_TABLE, tables.FEED_TABLE],
            "hotel_profile/*/summary/*.parquet",
        ),
        (
            "follow-destinations",
            [tables.FEED_TABLE],
            "destination_profile/*/summary/*.parquet",
        ),
        ("follow-days", [tables.FEED_TABLE], "daily_outcomes/*/summary/*.parquet"),
        (
            "follow-ranking",
            [tables.UNLABELLED_TABLE, tables.RANKER_TREES_TABLE],
            "ranking/changes/*/*.parquet",
        ),
        ("enrich", [tables.LABELLED_TABLE, tables.FEED_TABLE], "enriched/*/*.parquet"),
    ],
)
def test_commands_write_output_files(spark, odd_dir, tmp_path, job, inputs, result):
    run_command(
        spark, job, *(tables.get_table_path(odd_dir, name) for name in inputs), tmp_path
    )
    assert list(tmp_path.glob(result))


@pytest.mark.parametrize("job", ["tune", "select-features"])
def test_tuning_and_feature_selection_list_best_trial_first(
    spark, sample_dir, tmp_path, job
):
    trials = read_csv(
        run_command(
            spark,
            job,
            tables.get_table_path(sample_dir, tables.LABELLED_TABLE),
            tmp_path,
            "--rounds",
            1,
        )
    )
    assert (
        len(trials) == 8
        and trials["valid_ndcg"].is_monotonic_decreasing
        and trials["selected"][0]
    )
