"""Check that the boosting optimisations reduce work without changing results."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from stayrank.ranker import trees
from stayrank.ranker.trees import Node, add_scores, route_to_leaves
from tests.made_up import column as column_of
from tests.test_ranker import FEATURES, make_searches


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(make_searches(0, 80)).coalesce(2)


def test_split_with_equal_leaf_labels_skips_column_read():
    tree = [
        Node("x", 0, True, 1, 2),
        Node(),
        Node("absent", 0, True, 3, 4),
        Node(),
        Node(),
    ]
    leaf_labels = route_to_leaves(
        tree, np.array([0, 7, 0, 300, 300]), {"x": np.array([0, 1, np.nan])}, 3
    )
    assert leaf_labels.tolist() == [7, 300, 7]


def random_tree(rng: np.random.Generator, n_splits: int) -> list[Node]:
    tree, leaves = [Node(leaf_value=0.5)], [0]
    for _ in range(n_splits):
        split = FEATURES[rng.integers(3)], float(rng.integers(9)), bool(rng.integers(2))
        tree[leaves.pop(rng.integers(len(leaves)))] = Node(
            *split, len(tree), len(tree) + 1
        )
        leaves += [len(tree), len(tree) + 1]
        tree += [Node(leaf_value=rng.normal()), Node(leaf_value=rng.normal())]
    return tree


def predict_row(tree: list[Node], row: dict) -> float:
    node = tree[0]
    while node.feature is not None:
        go_left = (
            node.missing_left
            if np.isnan(row[node.feature])
            else row[node.feature] <= node.threshold
        )
        node = tree[node.left_child if go_left else node.right_child]
    return node.leaf_value


def test_mask_based_scores_match_row_by_row_traversal(train):
    ensemble = [
        random_tree(np.random.default_rng(n_splits), n_splits)
        for n_splits in (0, 1, 2, 40, 127, 600)
    ]
    *_, expected = np.cumsum(
        [
            [predict_row(t, row) for row in make_searches(0, 80).to_dict("records")]
            for t in ensemble
        ],
        0,
    )
    assert (
        column_of(add_scores(train, ensemble, rounded=False), "score")
        == expected.tolist()
    )


@pytest.mark.parametrize("room, n_tests", [(1 << 20, 54), (0, 1000)])
def test_router_caches_split_results_within_memory_limit(monkeypatch, room, n_tests):
    monkeypatch.setattr(trees, "_MAX_OUTCOME_BYTES", room)
    calls, rng = [], np.random.default_rng(0)
    router = trees.TreeRouter(
        dict.fromkeys(FEATURES, np.ones(5)),
        5,
        lambda values, _: calls.append(1) or values > 0,
    )
    for _ in range(20):
        router.output(trees.Walk.of(random_tree(rng, 50)))
    assert len(calls) == n_tests
