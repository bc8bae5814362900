"""Tests for smoothed target encodings on an eight-row log, with expected values derived from the formulas."""

import numpy as np
import pytest
from stayrank.operators.groups import Groups
from stayrank.operators.history import PERFORMANCE_COLUMNS, REVENUE_COLUMNS, History
from tests.made_up import column, make_labelled_log


@pytest.fixture(scope="module")
def log(spark):
    return make_labelled_log(
        spark,
        srch_id=[1, 1, 1, 2, 2, 3, 3, 4],
        srch_destination_id=[10, 10, 10, 10, 10, 20, 20, 30],
        prop_id=[100, 101, 102, 100, 101, 100, 102, 103],
        position=["1", "2", "3", "2", "1", "1", "2", "1"],
        click_bool=[1, 0, 1, 0, 1, 1, 0, 0],
        booking_bool=[1, 0, 0, 0, 1, 1, 0, 0],
        gross_bookings_usd=[200, None, 55, None, 90, 400, None, None],
    )


@pytest.fixture(scope="module")
def history(log):
    return History.fit(log)


def assert_encoded(df, expected):
    actual = (
        df.orderBy("row_id").select(*PERFORMANCE_COLUMNS, *REVENUE_COLUMNS).collect()
    )
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_priors_ignore_revenue_on_unbooked_rows(history):
    assert list(history.smoothing.priors.values()) == [8, 0.375, 0.5, 1.625, 230]


def test_training_encodings_exclude_all_rows_of_same_search(log, history):
    expected = [
        (0.390137, 0.5, 1.617188, 2, 235.483871, 400),
        (0.402722, 0.516129, 1.604839, 1, 225.483871, 90),
        (0.370464, 0.483871, 1.637097, 1, 230, 0),
        (0.410511, 0.545455, 1.585938, 2, 234.375, 600),
        (0.359238, 0.498534, 1.637097, 1, 230, 0),
        (0.382812, 0.5, 1.617188, 2, 229.032258, 200),
        (0.362903, 0.516129, 1.669355, 1, 230, 0),
        (0.375, 0.5, 1.625, 0, 230, 0),
    ]
    assert_encoded(history.leave_search_out(log, Groups.of(log, ["srch_id"])), expected)


def test_unseen_hotels_fall_back_to_destination_then_priors(spark, history):
    df = make_labelled_log(
        spark, srch_destination_id=[10, 99, 10, 99], prop_id=[100, 102, 999, 999]
    )
    expected = [
        (0.404762, 0.528139, 1.598485, 3, 234.375, 600),
        (0.354911, 0.513393, 1.679688, 2, 230, 0),
        (0.378571, 0.514286, 1.625, 0, 230, 0),
        (0.375, 0.5, 1.625, 0, 230, 0),
    ]
    assert_encoded(history.apply(df), expected)


def test_smoothing_weight_is_configurable(log):
    profile_df = History.fit(log, weight=0).hotel_profile()
    assert column(profile_df, "hotel_avg_gross_usd", order="prop_id") == [
        300,
        90,
        None,
        None,
    ]


def test_leave_search_out_preserves_precision_with_extreme_values(spark):
    log = make_labelled_log(
        spark, srch_id=[1, 2], booking_bool=[1, 1], gross_bookings_usd=[1e18, 123.45]
    )
    encoded_df = History.fit(log).leave_search_out(log, Groups.of(log, ["srch_id"]))
    assert column(encoded_df, "hotel_total_gross_usd") == [123.45, 1e18]
