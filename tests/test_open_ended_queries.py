"""Invariant checks on edge-case data for queries that have no exact SQL reference result."""

import numpy as np
import pandas as pd
import pytest

from stayrank.queries import history, preparation, profiling, tables
from stayrank.schema import LABELLED_LOG_SCHEMA


@pytest.fixture(scope="module")
def log(odd_dir):
    return pd.read_parquet(
        tables.get_table_path(odd_dir, tables.LABELLED_TABLE)
    ).replace([np.inf, -np.inf], np.nan)


def test_holdout_split_preserves_rows_and_assigns_each_search_to_one_fold(
    spark, odd_dir, log
):
    split_pdf = preparation.search_holdout_split(spark, odd_dir).toPandas()
    search_folds = split_pdf[["srch_id", "fold"]].drop_duplicates()
    assert (
        sorted(split_pdf["row_id"]) == sorted(log["row_id"])
        and search_folds["srch_id"].is_unique
    )
    assert (search_folds["fold"] == "valid").sum() == -(-len(search_folds) // 5)


def test_approx_search_counts_are_close_to_exact_counts(spark, odd_dir, log):
    actual = (
        history.approx_hotel_search_counts(spark, odd_dir)
        .toPandas()
        .set_index("prop_id")
        .sort_index()
    )
    exact = log.groupby("prop_id")["srch_id"].agg(["size", "nunique"])
    assert actual["n_rows"].equals(exact["size"])
    assert (actual["approx_n_queries"] - exact["nunique"]).abs().max() <= 2


def test_approx_quantiles_ignore_missing_values_and_are_monotonic(spark, odd_dir, log):
    actual = (
        profiling.approx_column_quantiles(spark, odd_dir)
        .toPandas()
        .sort_values("percentile_no")
    )
    assert set(actual["column_name"]) == {
        name for name, dtype in LABELLED_LOG_SCHEMA.items() if dtype == "double"
    }
    for name, estimates in actual.groupby("column_name"):
        values = log[name].dropna()
        assert (estimates["n_values"] == len(values)).all()
        if values.empty:
            assert estimates["approx_value"].isna().all()
            continue
        assert estimates["approx_value"].is_monotonic_increasing
        for probability, value in zip(
            estimates["percentile_no"] / 100, estimates["approx_value"]
        ):
            assert (
                (values < value).sum() - 1
                <= probability * len(values)
                <= (values <= value).sum() + 1
            )
