"""Test row-level and within-search features on inputs small enough to check by hand."""

from datetime import datetime

from stayrank.functions import features
from stayrank.functions.expressions import to_aliased_columns
from stayrank.operators.groups import Groups
from stayrank.operators.splits import add_stable_fold
from stayrank.operators.within_search import add_deviations, add_measure_ranks
from stayrank.queries.tables import read_labelled_log
from tests.made_up import NIGHT_TIMESTAMP, column, make_labelled_log


def values(log_df, expressions):
    return [
        tuple(row)
        for row in log_df.orderBy("row_id")
        .select(*to_aliased_columns(expressions))
        .collect()
    ]


def test_calendar_features_ignore_session_time_zone(spark):
    log_df = make_labelled_log(
        spark, date_time=[datetime(2024, 1, 1, 23, 59), NIGHT_TIMESTAMP]
    )
    assert values(log_df, features.CALENDAR_FEATURES) == [(1, 0, 23), (9, 6, 2)]


def test_unit_prices_guard_zero_divisors_and_propagate_nulls(spark):
    log_df = make_labelled_log(
        spark,
        price_usd=[120, 120],
        srch_length_of_stay=[0, None],
        srch_adults_count=[2, 0],
        srch_children_count=[1, None],
    )
    price_features = {
        **features.UNIT_PRICE_FEATURES,
        **features.PARTY_UNIT_PRICE_FEATURES,
    }
    assert values(log_df, price_features) == [
        (120, 60, 120, 40),
        (None, 120, None, None),
    ]


def test_competitor_features_ignore_null_rates(spark):
    log_df = make_labelled_log(
        spark,
        comp1_rate=[1, None],
        comp2_rate=[1, None],
        comp5_rate=[-1, None],
        comp8_rate=[0, None],
    )
    assert values(log_df, features.COMPETITOR_FEATURES) == [
        (4, 2, 1, 1, 0.25, 1, 0.5),
        (0, 0, 0, 0, None, 0, 0.0),
    ]


def test_ties_get_average_rank_and_missing_columns_are_skipped(spark):
    log_df = make_labelled_log(spark, price_usd=[10, 10, 30, None, 20]).drop(
        "prop_starrating"
    )
    ranked_df = add_measure_ranks(log_df, Groups.of(log_df, ["srch_id"]))
    assert column(ranked_df, "price_usd_rank") == [1.5, 1.5, 4, None, 3]
    assert column(ranked_df, "price_pct_rank") == [0.375, 0.375, 1, None, 0.75]
    assert "prop_starrating_rank" not in ranked_df.columns


def test_zscore_is_null_for_constant_and_single_row_searches(spark):
    log_df = make_labelled_log(
        spark, srch_id=[1, 1, 1, 1, 2], price_usd=[0.1, 0.1, 0.1, None, 5]
    )
    deviations_df = add_deviations(log_df, Groups.of(log_df, ["srch_id"]))
    assert column(deviations_df, "price_usd_diff") == [0, 0, 0, None, 0]
    assert column(deviations_df, "price_usd_zscore") == [None] * 5
    assert column(deviations_df, "price_usd_zscore_guarded") == [0, 0, 0, None, None]
