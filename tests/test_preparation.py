"""Tests for cleaning, labelling and train/validation splits on small, hand-checkable inputs."""

import math

import pytest

from stayrank.functions.expressions import with_expressions
from stayrank.functions.outcomes import LABELS
from stayrank.operators.cleaning import (
    PriceCap,
    fill_missing,
    head,
    downcast_numeric,
    get_shared_features,
)
from stayrank.operators.splits import add_exact_fold, add_stable_fold
from stayrank.queries import preparation
from stayrank.queries.tables import read_labelled_log
from tests.made_up import column, make_labelled_log


def held_out(df):
    return {row.srch_id for row in df.filter("fold = 'valid'").collect()}


def test_position_parses_only_valid_numeric_strings(spark):
    valid_positions = ["3", " 3 ", "03", "+3", "3.0", "3e0"]
    invalid_positions = ["", "NaN", "3,0", "3th", "３", "3d", "1e999", "3\n", None]
    labelled_df = with_expressions(
        make_labelled_log(spark, position=valid_positions + invalid_positions), LABELS
    )
    assert column(labelled_df, "position_value") == [3.0] * len(valid_positions) + [
        None
    ] * len(invalid_positions)


def test_booking_has_highest_relevance_regardless_of_click(spark):
    log = make_labelled_log(
        spark, click_bool=[0, 1, 1, 0, None], booking_bool=[1, 1, None, 0, None]
    )
    assert column(with_expressions(log, LABELS), "relevance") == [5, 5, 1, 0, 0]


def test_price_cap_preserves_nulls(spark):
    log = make_labelled_log(spark, price_usd=[10, 10, 30, None, 20])
    capped_df = PriceCap.fit(log).apply(log)
    assert column(capped_df, "price_usd") == pytest.approx([10, 10, 29.7, None, 20])
    assert column(capped_df, "price_usd_was_capped") == [0, 0, 1, 0, 0]


def test_downcast_does_not_overflow_ids(spark):
    downcast_df = downcast_numeric(
        make_labelled_log(
            spark, prop_id=[2**31, 1], site_id=[-(2**31), None], price_usd=[1e300, 0.5]
        )
    )
    dtypes = dict(downcast_df.dtypes)
    assert [
        dtypes[name] for name in ("prop_id", "site_id", "price_usd", "position")
    ] == [
        "bigint",
        "int",
        "float",
        "string",
    ]
    assert column(downcast_df, "prop_id") == [2**31, 1]
    assert column(downcast_df, "price_usd") == [None, 0.5]


def test_fill_missing_replaces_null_nan_and_infinity(spark):
    log = make_labelled_log(spark, price_usd=[None, math.nan, -math.inf, 4])
    assert column(fill_missing(log, ["price_usd"]), "price_usd") == [
        -999,
        -999,
        -999,
        4,
    ]


def test_shared_features_exclude_id_outcome_and_string_columns(spark):
    common_schema = "row_id long, srch_id long, note string, click_bool int, extra float, price_usd double"
    labelled_df, unlabelled_df = (
        spark.createDataFrame([], schema)
        for schema in (f"only int, {common_schema}", common_schema)
    )
    assert get_shared_features(labelled_df, unlabelled_df) == ["extra", "price_usd"]


def test_head_handles_non_consecutive_row_ids(spark):
    assert column(
        head(make_labelled_log(spark, row_id=[900, -4, 17, 18, 2**40]), 3), "row_id"
    ) == [-4, 17, 18]


@pytest.mark.parametrize("n_searches", [1, 15, 1001])
def test_exact_split_holds_out_one_fifth_of_searches(spark, n_searches):
    searches_df = spark.range(n_searches).selectExpr("id * 7 AS srch_id")
    validation_ids = held_out(add_exact_fold(searches_df))
    assert len(validation_ids) == -(-n_searches // 5)
    assert (
        held_out(add_exact_fold(searches_df.union(searches_df.limit(9)).repartition(3)))
        == validation_ids
    )


def test_exact_split_is_uniform_over_ids_and_depends_on_seed(spark):
    searches_df = spark.range(5000).selectExpr("id AS srch_id")
    validation_ids = held_out(add_exact_fold(searches_df))
    assert 430 < sum(srch_id < 2500 for srch_id in validation_ids) < 570
    assert len(validation_ids & held_out(add_exact_fold(searches_df, seed=1))) < 300


def test_stable_split_preserves_folds_when_searches_are_added(spark):
    small_ids, large_ids = (
        held_out(add_stable_fold(spark.range(n).selectExpr("id AS srch_id")))
        for n in (500, 5000)
    )
    assert small_ids == {srch_id for srch_id in large_ids if srch_id < 500}
    assert 900 < len(large_ids) < 1100


def test_group_layout_offsets_match_written_log(spark, odd_dir, tmp_path):
    layout = preparation.search_group_layout(
        spark, odd_dir, f"{tmp_path}/log"
    ).collect()
    files = sorted(map(str, tmp_path.glob("log/current/*.parquet")))
    written_ids = [
        row.srch_id for path in files for row in spark.read.parquet(path).collect()
    ]
    assert len(written_ids) == sum(search.n_rows for search in layout)
    for search in layout:
        assert set(written_ids[search.first_offset :][: search.n_rows]) == {
            search.srch_id
        }


@pytest.mark.parametrize(
    "query", [preparation.log_head_sample, preparation.narrow_numeric_columns]
)
def test_prepared_logs_are_written_with_all_rows_and_columns(
    spark, odd_dir, tmp_path, query
):
    query(spark, odd_dir, str(tmp_path))
    log = read_labelled_log(spark, odd_dir)
    written_df = spark.read.parquet(f"{tmp_path}/current/train")
    assert written_df.columns == log.columns
    assert column(written_df, "position") == column(log, "position")
    assert (tmp_path / "current" / "test" / "_SUCCESS").exists()
