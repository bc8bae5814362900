"""Tests for shuffle volume and per-task sort size when tables exceed the broadcast or task size limits."""

import re

import numpy as np
import pytest

from stayrank.operators import groups, svd
from stayrank.operators.joins import MAX_BROADCAST_VALUES_SETTING
from stayrank.queries import history, history_sql, ranking, ranking_sql, segments
from tests.comparison import assert_same_rows, create_duckdb_connection

ROWS_PER_TASK = 100


def get_final_plan(df) -> str:
    """Execute ``df`` and return its final physical plan, including shuffle statistics."""
    df.collect()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffle_row_counts(df, column: str) -> list[int]:
    """Return the row count of each shuffle stage whose output includes ``column``."""
    plan = get_final_plan(df)
    stages = re.findall(
        r"ShuffleQueryStage \((\d+)\), Statistics\(.*rowCount=([^,)]+)", plan
    )
    matching_node_ids = re.findall(
        rf"\((\d+)\) ShuffleQueryStage\nOutput .*\b{column}#", plan
    )
    return [
        int(float(n_rows)) for node_id, n_rows in stages if node_id in matching_node_ids
    ]


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(groups, "_SORTED_TASK_ROWS", ROWS_PER_TASK)


def assert_correct_with_bounded_tasks(df, data_dir: str, sql: str) -> None:
    """Assert that log rows are shuffled once, average at most ``ROWS_PER_TASK`` per task, and ``df`` matches ``sql``."""
    (n_rows,) = get_shuffle_row_counts(df, "row_id")
    partition_counts = re.findall(
        r"hashpartitioning\(srch_id#.*, (\d+)\), REPARTITION_BY_NUM", get_final_plan(df)
    )
    assert partition_counts and n_rows / int(partition_counts[0]) <= ROWS_PER_TASK
    assert_same_rows(
        df.toArrow(), create_duckdb_connection(data_dir).sql(sql).to_arrow_table()
    )


def test_lookup_columns_of_hot_keys_are_not_shuffled(spark, settings):
    hotel_expr = (
        "CASE WHEN id = 0 THEN NULL WHEN id % 10 = 0 THEN id ELSE id % 10 END AS hotel"
    )
    df = spark.range(400).selectExpr("id AS row_id", "id div 10 AS search", hotel_expr)
    hotels_df = spark.range(2, 300).selectExpr(
        "id AS hotel", "array(id, -id) AS vector"
    )
    with settings({MAX_BROADCAST_VALUES_SETTING: 40}):
        joined_df = groups.partition_with_lookups(
            df, groups.Groups.of(df, ["search"]), {"hotel": hotels_df}
        )
        assert get_shuffle_row_counts(joined_df, "row_id") == [440]
    assert sorted(joined_df.collect()) == sorted(
        df.join(hotels_df, "hotel", "left").select(joined_df.columns).collect()
    )


def test_leakage_report_bounds_rows_per_task(spark, sample_dir, tiny_tasks):
    report_df = ranking.encoding_leakage_report(spark, sample_dir)
    assert_correct_with_bounded_tasks(
        report_df, sample_dir, ranking_sql.ENCODING_LEAKAGE_REPORT
    )


@pytest.mark.parametrize("max_values", [100, 10**6])
def test_leave_search_out_bounds_rows_and_lookup_matches_per_task(
    spark, sample_dir, settings, tiny_tasks, max_values
):
    with settings({MAX_BROADCAST_VALUES_SETTING: max_values}):
        encoded_df = history.loo_hotel_performance(spark, sample_dir)
        assert_correct_with_bounded_tasks(
            encoded_df, sample_dir, history_sql.LOO_HOTEL_PERFORMANCE
        )


@pytest.mark.parametrize("max_values", [100, 10**6])
def test_svd_computes_vectors_for_sparse_rows_only_once(
    spark, settings, monkeypatch, max_values
):
    rng = np.random.default_rng(0)
    dense = np.zeros((600, 120))
    dense[np.arange(900) % 600, (120 * rng.random(900) ** 3).astype(int)] = rng.choice(
        [1, 5], 900
    )
    entries = [
        (int(row), int(column), float(dense[row, column]))
        for row, column in np.argwhere(dense)
    ]
    vector_counts, original_sum_by = [], svd._sum_by

    def sum_by_spy(*args):
        vectors_df = original_sum_by(*args)
        vector_counts.append(vectors_df.count())
        return vectors_df

    monkeypatch.setattr(svd, "_sum_by", sum_by_spy)
    with settings({MAX_BROADCAST_VALUES_SETTING: max_values}):
        factors = svd.truncated_svd(
            spark.createDataFrame(entries, ["row", "column", "value"]), 3
        )
    assert vector_counts.count(600) == 1
    np.testing.assert_allclose(
        factors.singular_values, np.linalg.svd(dense)[1][:3], rtol=1e-5
    )


def test_baseline_ndcg_comparison_bounds_rows_per_task(spark, sample_dir, tiny_tasks):
    report_df = ranking.baseline_ndcg_comparison(spark, sample_dir)
    assert_correct_with_bounded_tasks(
        report_df, sample_dir, ranking_sql.BASELINE_NDCG_COMPARISON
    )


def test_segment_features_are_written_without_sorting_impressions(
    spark, sample_dir, tmp_path
):
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.sparkContext.setJobDescription(str(tmp_path))
    try:
        written_df = segments.train_segment_features(spark, sample_dir, str(tmp_path))
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        status_store.executionsList()
    )
    plans = "".join(
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == str(tmp_path)
    )
    sort_inputs = re.findall(r"\) Sort\b.*\nInput (.*)", plans)
    assert sort_inputs and not any(
        re.search(r"\b(row_id|_order)#", columns) for columns in sort_inputs
    )
    assert {row.fold for row in written_df.collect()} == {"train", "valid", "test"}
