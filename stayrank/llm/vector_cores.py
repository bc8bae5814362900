"""Find clusters of near-duplicate vectors whose matches can be counted without pairwise comparison.

Vectors within half the threshold angle of a centroid all match each other; they form a *core*. Such
clusters show up as dense hash buckets, regardless of their share of the table. Vectors in those buckets
are assigned to a pseudo-random leader, the leader's matches are averaged into a centroid, and each
assigned vector is compared with it. Cores are only an optimisation: missing one loses no matches.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.expressions import to_aliased_columns
from stayrank.llm.batches import to_list_array
from stayrank.llm.vectors import l2_normalize
from stayrank.operators.joins import broadcast_if_small
from stayrank.sources.storage import Workspace

# Smaller buckets are cheap enough to compare pairwise.
DENSE_BUCKET_THRESHOLD = 64

# Keep sampling new leaders while at least this fraction of the assigned vectors ends up in cores.
_MIN_USEFUL_FRACTION = 0.2


def _assign_leaders(members_df: DataFrame, max_hamming_distance: int) -> DataFrame:
    """Return ``node, leader``. All buckets rank nodes by the same hash, so a cluster gets one leader across hash tables."""
    agg_exprs = {
        "turn": "min(xxhash64(node))",
        "leader": "min_by(node, xxhash64(node))",
        "leading_sketch": "min_by(sketch, xxhash64(node))",
        "crowded": f"count(*) >= {DENSE_BUCKET_THRESHOLD}",
    }
    leaders_df = (
        members_df.groupBy("bucket")
        .agg(*to_aliased_columns(agg_exprs))
        .filter("crowded")
    )
    return (
        members_df.join(broadcast_if_small(leaders_df), "bucket")
        .filter(f"bit_count(sketch ^ leading_sketch) <= {max_hamming_distance}")
        .groupBy("node")
        .agg(F.expr("min_by(leader, turn) AS leader"))
    )


def _filter_near_centroid(
    batch: pa.RecordBatch, dimension: int, min_cosine: float
) -> pa.RecordBatch:
    embeddings, centroids = (
        l2_normalize(batch[name], dimension) for name in ("embedding", "centre")
    )
    return batch.filter(np.einsum("ij,ij->i", embeddings, centroids) >= min_cosine)


def _recompute_centroids(
    assigned_df: DataFrame, dimension: int, threshold: float
) -> DataFrame:
    """Return ``leader, centre``: the mean direction of the assigned vectors that match their current ``centre``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = _filter_near_centroid(batch, dimension, threshold)
            leaders, leader_idx = np.unique(
                matches["leader"].to_numpy(), return_inverse=True
            )
            sums = np.zeros((len(leaders), dimension))
            np.add.at(sums, leader_idx, l2_normalize(matches["embedding"], dimension))
            totals = to_list_array(
                sums.ravel(), dimension * np.arange(len(leaders) + 1)
            )
            yield pa.record_batch([leaders, totals], ["leader", "total"])

    return (
        assigned_df.mapInArrow(compute_partial_sums, "leader long, total array<double>")
        .selectExpr("leader", "posexplode(total) AS (axis, value)")
        .groupBy("leader", "axis")
        .agg(F.expr("sum(value) AS value"))
        .groupBy("leader")
        .agg(F.expr("sort_array(collect_list(struct(axis, value))).value AS centre"))
    )


def _filter_core_members(
    assigned_df: DataFrame, dimension: int, threshold: float
) -> DataFrame:
    """Keep the vectors within half the threshold angle of their ``centre``, with a margin for rounding error."""
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _filter_near_centroid(batch, dimension, min_cosine).select(
                ["node", "copies", "leader"]
            )

    return assigned_df.mapInArrow(
        filter_partition, "node long, copies long, leader long"
    )


def find_cores(
    members_df: DataFrame,
    vectors_df: DataFrame,
    dimension: int,
    threshold: float,
    max_hamming_distance: int,
    workspace: Workspace,
) -> DataFrame:
    """Return ``node, root, partners`` for each vector in a core.

    ``root`` is the core's smallest node id, and ``partners`` is the sum of ``copies`` over its other vectors.
    ``members_df`` (node, sketch, bucket) lists the dense buckets, and ``vectors_df`` has ``node, copies,
    embedding``. Vectors whose sketches differ in more than ``max_hamming_distance`` bits are treated as unrelated.
    """
    vectors_df = vectors_df.select("node", "copies", "embedding")
    cores_df = vectors_df.selectExpr(
        "node", "node AS root", "copies AS partners"
    ).limit(0)
    while True:
        assigned_df = workspace.stage(
            _assign_leaders(members_df, max_hamming_distance).join(vectors_df, "node")
        )
        n_assigned, n_leaders = assigned_df.selectExpr(
            "count(*)", "count(DISTINCT leader)"
        ).first()
        if not n_assigned:
            return cores_df
        n_values = n_leaders * (dimension + 3)
        leaders_df = assigned_df.select("leader").distinct()
        centroids_df = vectors_df.selectExpr(
            "node AS leader", "embedding AS centre"
        ).join(leaders_df, "leader")
        centroids_df = _recompute_centroids(
            assigned_df.join(broadcast_if_small(centroids_df, n_values), "leader"),
            dimension,
            threshold,
        )
        with_centroids_df = assigned_df.join(
            broadcast_if_small(workspace.stage(centroids_df), n_values), "leader"
        )
        core_members_df = workspace.stage(
            _filter_core_members(with_centroids_df, dimension, threshold)
        )

        totals_df = core_members_df.groupBy("leader").agg(
            F.expr("min(node) AS root"), F.expr("sum(copies) AS total")
        )
        with_totals_df = core_members_df.join(
            broadcast_if_small(totals_df, n_values), "leader"
        )
        cores_df = cores_df.union(
            with_totals_df.selectExpr("node", "root", "total - copies AS partners")
        )
        if core_members_df.count() < _MIN_USEFUL_FRACTION * n_assigned:
            return cores_df
        members_df = members_df.join(core_members_df, "node", "anti")
