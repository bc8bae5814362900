"""Tests for shuffles in feature query plans when lookup tables are too large to broadcast."""

import re

import pytest

from stayrank.operators import svd
from stayrank.operators.joins import MAX_BROADCAST_VALUES_SETTING
from stayrank.queries import history


@pytest.fixture(autouse=True)
def small_broadcasts(settings):
    with settings(
        {MAX_BROADCAST_VALUES_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


def get_shuffle_exchanges(df) -> list[tuple[int, str]]:
    """Return the column count and partitioning arguments of each shuffle exchange."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        (int(n_columns), keys)
        for n_columns, keys in re.findall(
            r"\) Exchange\nInput \[(\d+)\].*\nArguments: (.*)", plan
        )
    ]


@pytest.mark.parametrize("query", [history.apply_plain_stats])
def test_large_hotel_lookup_does_not_trigger_shuffle_by_country(
    spark, sample_dir, query
):
    shuffle_keys = [keys for _, keys in get_shuffle_exchanges(query(spark, sample_dir))]
    assert any("prop_id" in keys for keys in shuffle_keys) and not any(
        "prop_country_id" in keys for keys in shuffle_keys
    )


@pytest.mark.parametrize("side, n_ids", [("row", 5000), ("column", 6)])
def test_matrix_vector_join_does_not_reshuffle_cached_entries(
    spark, tiny_groups, side, n_ids
):
    entries_df = spark.range(30_000).selectExpr(
        "id div 6 AS row", "id % 6 AS column", "1 AS value"
    )
    vectors_df = spark.range(n_ids).selectExpr("id", "array(double(id)) AS vector")
    with svd._Matrix(entries_df) as matrix:
        joined_df = matrix.with_vectors(vectors_df, side, width=60)
        plan_above_cache = (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("InMemoryTableScan")[0]
        )
        assert (
            "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache
        )
        assert joined_df.filter(f"vector[0] = {side}").count() == 30_000
