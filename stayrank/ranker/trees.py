"""Tree ensemble serialization and batch scoring."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.functions.expressions import to_aliased_columns, quoted
from stayrank.schema import require_columns
from stayrank.session import ship_package, create_small_dataframe

# Scores are rounded so that floating-point summation order cannot break ties.
SCORE_DECIMALS = 9

# Every task holds the whole model in memory; 3,000 trees of 127 leaves have 759,000 nodes.
MAX_MODEL_NODES = 4_000_000

# Per-batch memory budget for cached split results.
_MAX_OUTCOME_BYTES = 32 << 20

TREE_SCHEMA = (
    "tree_id bigint, nodes array<struct<feature: string, threshold: double, missing_left: boolean,"
    " left_child: int, right_child: int, split_gain: double, leaf_value: double, n_rows: bigint>>"
)


class Node(NamedTuple):
    """A tree node: a split that sends values <= ``threshold`` left, or a leaf if ``feature`` is None."""

    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    left_child: int | None = None
    right_child: int | None = None
    split_gain: float | None = None
    leaf_value: float | None = None
    n_rows: int | None = None


Tree = Sequence[Node]
Columns = Mapping[str, np.ndarray]


def _goes_left(values: np.ndarray, split: Node) -> np.ndarray:
    return (
        ~(values > split.threshold) if split.missing_left else values <= split.threshold
    )


class RoutingStep(NamedTuple):
    """A split to evaluate, the label bits flipped by going left, and whether each child has further steps."""

    split: Node
    flipped: tuple[int, ...]
    more_left: bool
    more_right: bool


@cache
def _set_bit_positions(number: int) -> tuple[int, ...]:
    return tuple(bit for bit in range(number.bit_length()) if number >> bit & 1)


def _right_first_preorder(tree: Tree) -> list[int]:
    """Return node indices in depth-first preorder, visiting the right child before the left."""
    order, stack = [], [0]
    while stack:
        order.append(index := stack.pop())
        if tree[index].feature is not None:
            stack += [tree[index].left_child, tree[index].right_child]
    return order


def _build_routing_steps(
    tree: Tree, labels: Sequence[int] | Mapping[int, int]
) -> tuple[list[RoutingStep], int]:
    """Return the steps that affect a row's label, in right-first preorder, and the rightmost leaf's label."""
    rightmost_labels, steps = {}, {}
    for index in reversed(_right_first_preorder(tree)):
        node = tree[index]
        if node.feature is None:
            rightmost_labels[index] = labels[index]
            continue
        left, right = node.left_child, node.right_child
        rightmost_labels[index] = rightmost_labels[right]
        if (
            (
                flipped_bits := _set_bit_positions(
                    rightmost_labels[left] ^ rightmost_labels[right]
                )
            )
            or left in steps
            or right in steps
        ):
            steps[index] = RoutingStep(
                node, flipped_bits, left in steps, right in steps
            )
    return list(reversed(steps.values())), rightmost_labels[0]


class Walk(NamedTuple):
    """A tree compiled for ``TreeRouter``: its routing steps and its leaf values indexed by label."""

    turns: Sequence[RoutingStep]
    values: np.ndarray

    @classmethod
    def of(cls, tree: Tree) -> "Walk":
        """Compile a tree, labelling its leaves from right to left so that most steps flip a single bit."""
        leaves = [
            index
            for index in _right_first_preorder(tree)
            if tree[index].feature is None
        ]
        steps, _ = _build_routing_steps(
            tree, {index: label for label, index in enumerate(leaves)}
        )
        return cls(steps, np.array([tree[index].leaf_value or 0.0 for index in leaves]))


class TreeRouter:
    """Routes a batch through trees using bitmasks with one bit per row. Identical splits share a cached result."""

    def __init__(self, columns: Columns, n_rows: int, goes_left: Callable = _goes_left):
        self._columns = columns
        self._n_rows = n_rows
        self._goes_left = goes_left
        self._everyone = np.packbits(np.ones(n_rows, bool))
        self._outcomes: dict[tuple, np.ndarray] = {}
        self._max_outcomes = _MAX_OUTCOME_BYTES // max(len(self._everyone), 1024)

    def _outcome(self, split: Node) -> np.ndarray:
        if (mask := self._outcomes.get(cache_key := split[:3])) is None:
            mask = np.packbits(self._goes_left(self._columns[split.feature], split))
            if len(self._outcomes) < self._max_outcomes:
                self._outcomes[cache_key] = mask
        return mask

    def labels(
        self, steps: Sequence[RoutingStep], rightmost_label: int = 0
    ) -> np.ndarray:
        """Return each row's leaf label: ``rightmost_label`` XOR the flipped bits of every left branch taken."""
        bit_planes, stack = {}, [self._everyone]
        for split, flipped_bits, more_left, more_right in steps:
            node_mask = stack.pop()
            left_mask = node_mask & self._outcome(split)
            for bit in flipped_bits:
                bit_planes[bit] = (
                    bit_planes[bit] ^ left_mask if bit in bit_planes else left_mask
                )
            if more_left:
                stack.append(left_mask)
            if more_right:
                stack.append(node_mask ^ left_mask)
        labels = np.full(
            self._n_rows,
            rightmost_label,
            np.min_scalar_type(rightmost_label | 1 << max(bit_planes, default=0)),
        )
        for bit, plane in bit_planes.items():
            labels ^= np.unpackbits(plane, count=self._n_rows) * labels.dtype.type(
                1 << bit
            )
        return labels

    def output(self, compiled_tree: Walk) -> np.ndarray:
        """Return one tree's contribution to each row's score."""
        return compiled_tree.values.take(self.labels(compiled_tree.turns), mode="wrap")


def route_to_leaves(
    tree: Tree,
    labels: np.ndarray,
    columns: Columns,
    n_rows: int,
    goes_left: Callable = _goes_left,
) -> np.ndarray:
    """Return the label of the leaf that each row of a batch reaches.

    ``labels`` holds a non-negative integer per node. Splits whose leaves all share a label are not evaluated.
    """
    return TreeRouter(columns, n_rows, goes_left).labels(
        *_build_routing_steps(tree, labels.tolist())
    )


def get_used_features(trees: Iterable[Tree]) -> list[str]:
    """Return the sorted names of the features used by at least one split."""
    return sorted({node.feature for tree in trees for node in tree} - {None})


def model_input_exprs(features: Iterable[str]) -> dict[str, str]:
    """Return SQL expressions that cast features to double, keyed by aliases that avoid column name collisions."""
    return {
        f"_input_{index}": f"double({quoted(name)})"
        for index, name in enumerate(features)
    }


def _to_numpy_with_nan(column: pa.Array) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False)
    return np.where(np.isinf(values), np.nan, values)


def extract_input_arrays(table: pa.Table, features: Iterable[str]) -> Columns:
    """Return a batch's ``model_input_exprs`` columns as arrays keyed by feature, with NaN for nulls and infinities."""
    return {
        name: _to_numpy_with_nan(table[f"_input_{index}"])
        for index, name in enumerate(features)
    }


def add_scores(
    df: DataFrame,
    trees: Sequence[Tree],
    name: str = "score",
    start: str = "0D",
    rounded: bool = True,
) -> DataFrame:
    """Add a score column: ``start`` plus the tree outputs, computed on Arrow batches of only the used features."""
    features = get_used_features(trees)
    require_columns(df, features, "the table to score")
    ship_package(df.sparkSession)
    compiled_trees = list(map(Walk.of, trees))

    @F.arrow_udf("double")
    def score(base_scores: pa.Array, *values: pa.Array) -> pa.Array:
        router = TreeRouter(
            dict(zip(features, map(_to_numpy_with_nan, values))), len(base_scores)
        )
        scores = np.array(base_scores)
        for compiled_tree in compiled_trees:
            scores += router.output(compiled_tree)
        return pa.array(scores.round(SCORE_DECIMALS) + 0.0 if rounded else scores)

    return df.withColumn(
        name, score(*map(F.expr, [start, *model_input_exprs(features).values()]))
    )


def load_trees(trees_df: DataFrame) -> list[Tree]:
    """Collect an ensemble stored as one (tree_id, nodes) row per tree, after validating its size."""
    n_nodes = trees_df.selectExpr("coalesce(sum(size(nodes)), 0)").first()[0]
    if n_nodes > MAX_MODEL_NODES:
        raise ValueError(
            f"{n_nodes} nodes exceed {MAX_MODEL_NODES}; score the trees in portions"
        )
    arrow_table = trees_df.select("tree_id", "nodes").toArrow().sort_by("tree_id")
    return [
        tuple(Node(**node) for node in nodes)
        for nodes in arrow_table["nodes"].to_pylist()
    ]


def tree_record(tree_id: int, tree: Tree) -> dict:
    """Serialize a tree as a record matching ``TREE_SCHEMA``."""
    return {"tree_id": tree_id, "nodes": [node._asdict() for node in tree]}


def trees_to_dataframe(spark: SparkSession, trees: Sequence[Tree]) -> DataFrame:
    """Convert an ensemble to the DataFrame format that ``load_trees`` reads."""
    return create_small_dataframe(
        spark, starmap(tree_record, enumerate(trees, 1)), TREE_SCHEMA
    ).coalesce(1)


def explode_tree_nodes(trees_df: DataFrame) -> DataFrame:
    """Explode a stored ensemble into one row per node."""
    nodes_df = trees_df.selectExpr(
        "int(tree_id) AS tree_no", "posexplode(nodes) AS (node_no, node)"
    )
    return nodes_df.select("tree_no", "node_no", "node.*")


def importance(trees_df: DataFrame, candidate_features: Sequence[str]) -> DataFrame:
    """Compute the split count and total gain per feature, including unused ``candidate_features``."""
    splits_df = (
        explode_tree_nodes(trees_df)
        .filter("feature IS NOT NULL")
        .select("feature", "split_gain")
    )
    candidates_df = create_small_dataframe(
        trees_df.sparkSession,
        ({"feature": f} for f in candidate_features),
        splits_df.schema.toDDL(),
    )
    agg_exprs = {
        "n_splits": "count(split_gain)",
        "importance": "coalesce(sum(split_gain), 0D)",
        "unused": "count(split_gain) = 0",
    }
    rank_expr = "row_number() OVER (ORDER BY round(importance, 6) DESC, feature) AS importance_rank"
    return (
        splits_df.union(candidates_df)
        .groupBy("feature")
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr("*", rank_expr)
    )
