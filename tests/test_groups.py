"""Tests that per-group operators return the same results whether or not large groups are sliced."""

import random
from itertools import accumulate, groupby

import pytest

from stayrank.operators.groups import (
    MAX_GROUP_ROWS_SETTING,
    Groups,
    add_group_aggregates,
    add_previous_value,
    add_row_numbers,
    add_running_totals,
    first_row_per_group,
    last_row_per_group,
    top_n_per_group,
)
from stayrank.operators.joins import join_lookup
from tests.made_up import column


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def rows():
    """Return sorted (key, score, id, amount) rows with one hot key and many tied scores."""
    rng = random.Random(0)
    scores = [0.0] * 5 + [1.5, -2.0, float("inf")]
    keys = ["hot 'é\\"] * 3 + ["a", "b"]
    return sorted(
        (
            rng.choice([*keys, str(n)]),
            rng.choice(scores),
            2**60 + n,
            rng.choice([None, 1, 7]),
        )
        for n in range(600)
    )


@pytest.fixture(params=[15, 10_000], ids=["sliced", "whole"])
def table(request, spark, settings, rows):
    with settings({MAX_GROUP_ROWS_SETTING: request.param}):
        yield spark.createDataFrame(
            rows, "key string, score double, id long, amount long"
        ).repartition(3)


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def test_running_totals_reset_per_group(table, rows):
    sum_exprs = {"place": "1", "total": "coalesce(amount, 0)"}
    result = add_running_totals(
        table, Groups.of(table, ["key"]), ["score", "id"], sum_exprs
    )
    expected = [
        (*row, row_number, total)
        for group in group_by_key(rows)
        for row_number, (row, total) in enumerate(
            zip(group, accumulate(row[3] or 0 for row in group)), 1
        )
    ]
    assert sorted(map(tuple, result.collect())) == expected


def test_global_row_numbers_are_consecutive(table, rows):
    numbered_df = add_row_numbers(table, Groups.of(table), ["id"], "place")
    assert column(numbered_df, "place", order="id") == list(range(1, len(rows) + 1))


def test_previous_value_crosses_slice_boundaries_and_preserves_nulls(table, rows):
    result = add_previous_value(
        table, Groups.of(table, ["key"]), ["score", "id"], "amount", "previous"
    )
    expected = [
        amount
        for group in group_by_key(rows)
        for amount in [None, *(row[3] for row in group[:-1])]
    ]
    assert [row.previous for row in sorted(result.collect())] == expected


def test_group_aggregates_are_added_to_every_row(table, rows):
    result = add_group_aggregates(table, Groups.of(table, ["key"]), {"n": "count(*)"})
    assert [row.n for row in sorted(result.collect())] == [
        len(group) for group in group_by_key(rows) for _ in group
    ]


def test_first_and_last_row_per_group_return_entire_rows(spark):
    df = spark.createDataFrame(
        [(1, 2, "late"), (1, 1, None), (2, 5, "only")], "key int, at int, note string"
    )
    assert sorted(first_row_per_group(df, ["key"], ["at"]).collect()) == [
        (1, 1, None),
        (2, 5, "only"),
    ]
    assert sorted(last_row_per_group(df, ["key"], ["at"]).collect()) == [
        (1, 2, "late"),
        (2, 5, "only"),
    ]


def test_row_numbering_spreads_skewed_group_across_partitions(spark, settings):
    df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, -1, id DIV 20) AS key")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings({MAX_GROUP_ROWS_SETTING: 500, **shuffle_conf}):
        numbered_df = add_row_numbers(df, Groups.of(df, ["key"]), ["id"], "place")
        partition_ids = numbered_df.selectExpr(
            "spark_partition_id() AS task", "place"
        ).toPandas()["task"]
    assert partition_ids.value_counts().max() < 60_000 / 8


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("id", "id % 2 AS key")
    plan = get_executed_plan(top_n_per_group(df, ["key"], ["id"], 5, "place"))
    assert "row_number(), 5, Partial" in plan


@pytest.mark.parametrize(
    "max_rows, broadcast", [(10, True), (10**9, False), (None, False)]
)
def test_lookup_is_broadcast_only_when_known_to_be_small(
    spark, settings, max_rows, broadcast
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            "Broadcast"
            in get_executed_plan(
                join_lookup(spark.range(99), spark.range(10), "id", max_rows)
            )
        ) == broadcast


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, settings):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, id) AS key"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(skew_conf):
        assert "skew=true" in get_executed_plan(
            join_lookup(df, df.groupBy("key").count(), "key")
        )
