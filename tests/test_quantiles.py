"""Tests for exact quantiles against NumPy and for the error bounds of approximate quantiles."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from stayrank.operators.profiling import describe, compute_histograms, approx_quantiles
from stayrank.operators.quantiles import (
    find_cutoff_value,
    compute_order_statistics,
    compute_quantiles,
)

PROBABILITIES = [0, 0.25, 0.5, 0.8, 0.99, 1]


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(0)
    return {
        "wide": rng.standard_cauchy(30_000) ** 3,
        "crowded": 1 + rng.integers(0, 10**6, 30_000) * 2.0**-52,
        "clustered": np.append(1e9 + rng.normal(0, 1e-4, 29_999), 1.001e9),
        "tied": np.where(rng.random(30_000) < 0.6, 0.0, rng.random(30_000)),
    }


def test_quantiles_match_numpy(spark, samples):
    actual = compute_quantiles(
        spark.createDataFrame(pa.table(samples)), list(samples), PROBABILITIES
    )
    for name, values in samples.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, PROBABILITIES), rtol=1e-11
        )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40)
)
def test_order_statistics_match_sorted_values_at_every_rank(spark, values):
    df = spark.createDataFrame(pa.table({"x": values}))
    assert compute_order_statistics(df, ["x"], range) == {
        "x": (len(values), dict(enumerate(sorted(values))))
    }


def test_quantile_weights_are_treated_as_frequencies(spark):
    df = spark.createDataFrame(
        [(1.0, None, 3), (5.0, None, 1)], "x double, void double, n long"
    )
    assert compute_quantiles(df, ["x", "void"], [0.5, 0.75], weight="n") == {
        "x": [1.0, 2.0],
        "void": [None, None],
    }


def test_cutoff_is_exact_for_integers_beyond_double_precision(spark):
    ids = [-(2**63), *range(2**62, 2**62 + 50), 2**63 - 1]
    df = spark.createDataFrame(pa.table({"id": ids}))
    actual = [
        find_cutoff_value(df, "id", lambda size: count) for count in (0, 1, 20, 99)
    ]
    assert actual == [None, ids[0], ids[19], ids[-1]]


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame(pa.table({"price": [10.0, 10.0, 30.0, None, 20.0]}))
    assert describe(df, ["price"]).first()[1:] == pytest.approx(
        (4, 17.5, 9.574271, 10, 10, 15, 22.5, 30)
    )


def test_histograms_match_numpy_and_skip_missing_columns(spark):
    columns = {"halves": np.arange(101) / 20, "constant": np.ones(101)}
    bins = compute_histograms(
        spark.createDataFrame(pa.table(columns)), [*columns, "absent"]
    ).toPandas()
    assert set(bins["column_name"]) == set(columns)
    for name, actual in bins.sort_values("bin_no").groupby("column_name"):
        counts, edges = np.histogram(columns[name], 50)
        assert actual["n_values"].tolist() == counts.tolist()
        assert actual["bin_start"].tolist() == edges[:-1].tolist()


def test_approx_quantiles_return_input_values_within_rank_error(spark, samples):
    df = (
        spark.createDataFrame(pa.table(samples))
        .repartition(7)
        .selectExpr("*", "double(NULL) AS void")
    )
    for name, percentile, n, value in approx_quantiles(
        df, df.columns, [25, 80, 99]
    ).collect():
        if name == "void":
            assert (n, value) == (0, None)
            continue
        assert n == 30_000 and value in samples[name]
        assert (samples[name] < value).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (samples[name] <= value).sum() >= (percentile / 100 - 0.001) * n - 1
