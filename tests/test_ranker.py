"""Tests for LambdaMART against brute-force reference implementations and on held-out searches."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from stayrank.operators.ndcg import ndcg_by_search
from stayrank.ranker.gradients import compute_gradients
from stayrank.ranker.trees import Node, add_scores
from tests.made_up import column

FEATURES = ["price", "stars", "noise"]


def make_searches(seed: int, n_searches: int) -> pd.DataFrame:
    """Generate searches of 12 hotels each, where relevance favours high star ratings and low, non-missing prices."""
    rng = np.random.default_rng(seed)
    n_rows = n_searches * 12
    pdf = pd.DataFrame(
        {
            "row_id": range(n_rows),
            "srch_id": np.arange(n_rows) % n_searches,
            "stars": rng.integers(0, 6, n_rows),
        }
    )
    pdf["price"] = np.where(
        rng.random(n_rows) < 0.15, np.nan, rng.integers(1, 40, n_rows)
    )
    pdf["noise"] = rng.integers(0, 9, n_rows)
    utility = pdf["stars"] - pdf["price"].fillna(50) / 10 + rng.normal(0, 1, n_rows)
    ranks = utility.groupby(pdf["srch_id"]).rank(ascending=False)
    return pdf.assign(
        relevance=np.select([ranks == 1, ranks <= 3], [5, 1], 0).astype("int32")
    )


def reference_gradients(relevance, scores, truncation_level, normalize):
    """Compute lambda gradients and Hessians for one search by looping over all pairs."""
    gains, truncation_level = [
        2**grade - 1 for grade in relevance
    ], truncation_level or len(scores)
    ranks = np.argsort(np.argsort(-np.asarray(scores), kind="stable"))
    ideal_dcg = sum(
        gain / math.log2(rank + 2)
        for rank, gain in enumerate(sorted(gains, reverse=True)[:truncation_level])
    )
    result = np.zeros((2, len(gains)))
    lambda_sum = 0
    all_tied = max(scores) == min(scores)
    for i, j in np.ndindex(len(gains), len(gains)):
        if gains[i] > gains[j] and min(ranks[i], ranks[j]) < truncation_level:
            delta_ndcg = (
                (gains[i] - gains[j])
                * abs(1 / math.log2(ranks[i] + 2) - 1 / math.log2(ranks[j] + 2))
                / ideal_dcg
            )
            if normalize and not all_tied:
                delta_ndcg /= 0.01 + abs(scores[i] - scores[j])
            p = 1 / (1 + math.exp(min(scores[i] - scores[j], 700)))
            result[0, [i, j]] += [p * delta_ndcg, -p * delta_ndcg]
            result[1, [i, j]] += p * (1 - p) * delta_ndcg
            lambda_sum += 2 * p * delta_ndcg
    return result * (
        math.log2(1 + lambda_sum) / lambda_sum if normalize and lambda_sum else 1
    )


def mean_ndcg(df) -> float:
    return ndcg_by_search(df).selectExpr("avg(ndcg)").first()[0]


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(make_searches(0, 80)).coalesce(2).checkpoint()


@pytest.fixture(scope="module")
def valid(spark):
    return spark.createDataFrame(make_searches(1, 60)).coalesce(2).checkpoint()


@pytest.mark.parametrize("score_spread", [0, 12, 5000])
def test_gradients_of_oversized_search_match_all_pairs_reference(
    spark, tiny_groups, score_spread
):
    pdf = make_searches(2, 50).assign(
        srch_id=1, score=np.random.default_rng(0).normal(0, score_spread, 600).round(1)
    )
    actual = (
        compute_gradients(spark.createDataFrame(pdf))
        .orderBy("row_id")
        .drop("row_id")
        .collect()
    )
    expected = reference_gradients(
        pdf["relevance"].tolist(), pdf["score"].tolist(), 600, False
    )
    np.testing.assert_allclose(np.transpose(actual), expected, rtol=1e-9, atol=1e-12)


def test_scoring_handles_very_deep_tree(spark):
    nodes = [
        node
        for n in range(1500)
        for node in (Node("x", n, False, 2 * n + 1, 2 * n + 2), Node(leaf_value=n))
    ]
    df = spark.createDataFrame(
        [(0, 3.0), (1, 1200.5), (2, None), (3, -math.inf)], "row_id int, x double"
    )
    assert column(add_scores(df, [[*nodes, Node(leaf_value=-1)]]), "score") == [
        3,
        1201,
        -1,
        -1,
    ]
