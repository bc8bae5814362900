"""Exact Jaccard similarity self-join of sets, using recursive Voronoi partitioning.

Each set is assigned to the region of its nearest pivot. If x and y are within the distance threshold
e and y's pivot is p, the triangle inequality gives d(x, p) <= d(x, x's pivot) + 2e. Sets within that
bound are also replicated to p's region as "visitors". They are only replicated to earlier pivots and
are never compared with other visitors, so each matching pair is compared exactly once.

Regions too large for one task are split by Spark, level by level; the rest are split further in
memory. When pivots no longer shrink a region, it falls back to an exact tiled join. If tiling would
need more replicas of a set than it has rare shingles, the region is first exploded by rare shingle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.llm.batches import flatten_lists, rebatch_by_group
from stayrank.llm.components import find_component_roots
from stayrank.llm.neighbourhoods import SimilaritySettings
from stayrank.llm.tiles import FIRST_FREE_FLAG, pairs_to_compare, replicate_into_tiles
from stayrank.llm.words import mix64
from stayrank.schema import to_ddl
from stayrank.sources.storage import Workspace

# Sets that match their region's pivot are already in the same connected component.
_LINKED_TO_PIVOT_FLAG = FIRST_FREE_FLAG
_MAX_DEPTH = 56

# A virtual pivot at this distance from every set satisfies the triangle inequality. It collects the
# outliers that are far from all real pivots, which would otherwise fall within every replication bound.
_OUTER_DISTANCE = 0.5

_IN_MEMORY_PIVOT_COUNT = 16
_MAX_LEAF_SETS = 32
_MATRIX_COLUMNS = 2048

# Splitting is only worthwhile if it reduces the work to at most this fraction of the parent region's.
_SHRINKAGE = 0.9

_SET_COLUMNS = {
    "node": "long",
    "copies": "long",
    "centrality": "double",
    "rarest": "array<long>",
    "shingles": "array<long>",
}


@dataclass(frozen=True)
class RegionLimits:
    """Per-task size limits and the pivot count for splitting larger regions. These do not affect results."""

    sets: int = 1000
    shingles: int = 1_500_000
    pivots: int = 128


class _RegionSplit(NamedTuple):
    """``member[i]`` is assigned or replicated to region ``pivot[i]``; the last region holds the outliers."""

    member: np.ndarray
    pivot: np.ndarray
    visits: np.ndarray
    linked: np.ndarray


def _visitor_flag(depth: int) -> int:
    return _LINKED_TO_PIVOT_FLAG << (depth + 1)


def _intersection_union_sizes(
    sets: pa.Array, pivots: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of every set (row) with every pivot (column)."""
    shingles, offsets = flatten_lists(sets)
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    set_idx = np.repeat(np.arange(len(sets)), np.diff(offsets))[order]
    pivot_shingles, pivot_offsets = flatten_lists(pivots)
    intersection = np.zeros((len(sets), len(pivots)), np.int64)
    for column, pivot in enumerate(np.split(pivot_shingles, pivot_offsets[1:-1])):
        starts = np.searchsorted(sorted_shingles, pivot)
        ends = np.searchsorted(sorted_shingles, pivot, "right")
        n_matches = ends - starts
        match_idx = np.arange(n_matches.sum()) + np.repeat(
            ends - np.cumsum(n_matches), n_matches
        )
        intersection[:, column] = np.bincount(set_idx[match_idx], minlength=len(sets))
    return (
        intersection,
        np.diff(offsets)[:, None] + np.diff(pivot_offsets) - intersection,
    )


def _select_diverse_pivots(candidates: pa.Array) -> list[int]:
    """Greedily select the indices of candidates farther than ``_OUTER_DISTANCE`` from all those already selected."""
    intersection, union = _intersection_union_sizes(candidates, candidates)
    selected = []
    for candidate_idx, distances in enumerate(1 - intersection / union):
        if (distances[selected] > _OUTER_DISTANCE).all():
            selected.append(candidate_idx)
    return selected


def voronoi_split(
    sets: pa.Array, pivots: pa.Array, similarity: SimilaritySettings
) -> _RegionSplit:
    """Assign each set to its nearest pivot and replicate it to earlier pivots within its distance bound."""
    numerator, denominator = similarity.ratio
    intersection, union = _intersection_union_sizes(sets, pivots)
    distances = np.column_stack(
        [1 - intersection / union, np.full(len(sets), _OUTER_DISTANCE)]
    )
    nearest = distances.argmin(axis=1)
    bound = (
        distances.min(axis=1, keepdims=True) + 2 * (1 - numerator / denominator) + 1e-9
    )
    member, pivot = np.nonzero(
        (distances <= bound) & (np.arange(len(pivots) + 1) <= nearest[:, None])
    )
    is_match = np.column_stack(
        [intersection * denominator >= union * numerator, np.zeros(len(sets), bool)]
    )
    return _RegionSplit(
        member, pivot, pivot != nearest[member], is_match[member, pivot]
    )


def _brute_force_join(
    sets: pa.Array, flags: np.ndarray, similarity: SimilaritySettings
) -> np.ndarray:
    """Return a leaf's matching pairs. The matrix product skips shingles found in only one set or in all sets."""
    shingles, offsets = flatten_lists(sets)
    sizes = np.diff(offsets)
    order = np.argsort(shingles)
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order]
    doc_freq = np.unique_counts(shingles[order]).counts
    is_informative = (doc_freq > 1) & (doc_freq < len(sets))
    set_idx = set_idx[np.repeat(is_informative, doc_freq)]
    col_idx = np.repeat(np.arange(is_informative.sum()), doc_freq[is_informative])

    intersection = np.full(
        (len(sets), len(sets)), (doc_freq == len(sets)).sum(), np.int32
    )
    for start in range(0, is_informative.sum(), _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(col_idx, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros((len(sets), col_idx[chunk][-1] - start + 1), np.float32)
        incidence[set_idx[chunk], col_idx[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int32)
    numerator, denominator = similarity.ratio
    is_match = pairs_to_compare(flags)
    for row, size in enumerate(sizes):
        is_match[row] &= intersection[row] >= -(
            -(size + sizes) * numerator // (numerator + denominator)
        )
    return np.array(np.nonzero(is_match), np.int32)


def join_region(
    sets: pa.Array, flags: np.ndarray, similarity: SimilaritySettings, depth: int = 0
) -> np.ndarray:
    """Return all matching pairs that share no flag, as a (2, n) array of indices into ``sets``."""
    if len(sets) < 2 or np.bitwise_and.reduce(flags):
        return np.zeros((2, 0), np.int64)
    if len(sets) > _MAX_LEAF_SETS and depth < _MAX_DEPTH:
        candidates = sets.take(
            np.random.default_rng(depth).choice(
                len(sets), _IN_MEMORY_PIVOT_COUNT, replace=False
            )
        )
        split = voronoi_split(
            sets, candidates.take(_select_diverse_pivots(candidates)), similarity
        )
        if (np.bincount(split.pivot) ** 2).sum() <= _SHRINKAGE * len(sets) ** 2:
            pairs = []
            for pivot in np.unique(split.pivot):
                members = split.member[split.pivot == pivot]
                is_visitor = split.visits[split.pivot == pivot]
                child_flags = flags[members] | is_visitor * _visitor_flag(depth)
                pairs.append(
                    members[
                        join_region(
                            sets.take(members), child_flags, similarity, depth + 1
                        )
                    ]
                )
            return np.hstack(pairs)
    return _brute_force_join(sets, flags, similarity)


def _join_tiles(
    tiles_df: DataFrame, similarity: SimilaritySettings, depth: int
) -> DataFrame:
    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, groups in rebatch_by_group(batches, "region", "tile"):
            nodes, flags, copies = (
                batch[name].to_numpy() for name in ("node", "flags", "copies")
            )
            roots = nodes.copy()
            match_counts = np.zeros(len(batch), np.int64)
            for rows in groups:
                left, right = join_region(
                    batch["shingles"][rows], flags[rows], similarity, depth
                )
                roots[rows] = nodes[rows][
                    find_component_roots(rows.stop - rows.start, left, right)
                ]
                np.add.at(match_counts[rows], left, copies[rows][right])
                np.add.at(match_counts[rows], right, copies[rows][left])
            yield pa.record_batch(
                [nodes, roots, match_counts], ["node", "root", "partners"]
            ).filter(match_counts > 0)

    return (
        tiles_df.select("region", "tile", "node", "flags", "copies", "shingles")
        .repartition("region", "tile")
        .sortWithinPartitions("region", "tile", "node")
        .mapInArrow(join_partition, "node long, root long, partners long")
    )


def _split_regions(
    df: DataFrame,
    similarity: SimilaritySettings,
    n_pivots: int,
    depth: int,
    count_links: bool,
) -> DataFrame:
    """Run one level of partitioning, cogrouping each block of a region with the region's pivot candidates."""
    candidates_df = (
        df.groupBy(
            "region", "blocks", F.expr(f"pmod(xxhash64(node, {depth}), {n_pivots})")
        )
        .agg(
            F.expr(
                "max_by(struct(node, centrality, shingles), struct(centrality, node)) AS best"
            )
        )
        .selectExpr("region", "explode(sequence(0L, blocks - 1)) AS block", "best.*")
    )

    def split_block(members: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by(
            [("centrality", "descending"), ("node", "ascending")]
        )
        pivots = candidates.take(
            _select_diverse_pivots(candidates["shingles"].combine_chunks())
        )
        split = voronoi_split(
            members["shingles"].combine_chunks(),
            pivots["shingles"].combine_chunks(),
            similarity,
        )
        members = members.take(split.member)
        nodes = members["node"].to_numpy()
        parent_regions = members["region"].to_numpy().view(np.uint64)
        flags = members[
            "flags"
        ].to_numpy() & ~_LINKED_TO_PIVOT_FLAG | split.visits * _visitor_flag(depth)
        updated_columns = {
            "region": mix64(
                mix64(parent_regions) + split.pivot.astype(np.uint64) + np.uint64(1)
            ).view(np.int64),
            "flags": (
                flags if count_links else flags | split.linked * _LINKED_TO_PIVOT_FLAG
            ),
            "root": np.where(
                split.linked,
                pivots["node"].to_numpy().take(split.pivot, mode="clip"),
                nodes,
            ),
            "parent_load": members["load"],
        }
        return pa.table(
            {name: members[name] for name in _SET_COLUMNS} | updated_columns
        )

    schema = f"{to_ddl(_SET_COLUMNS)}, region long, flags long, root long, parent_load double"
    grouped_members = df.withColumn(
        "block", F.expr("pmod(xxhash64(node), blocks)")
    ).groupBy("region", "block")
    grouped_candidates = candidates_df.toDF(*candidates_df.columns).groupBy(
        "region", "block"
    )
    return grouped_members.cogroup(grouped_candidates).applyInArrow(split_block, schema)


def _explode_by_rare_shingle(df: DataFrame) -> DataFrame:
    """Create one region per rare shingle. A matching pair shares at least one region, possibly several."""
    exploded_df = df.withColumn("shingle", F.explode("rarest")).withColumn(
        "rarest", F.slice("rarest", 1, 0)
    )
    region_exprs = (
        "xxhash64(region, shingle) AS region",
        "flags",
        "node AS root",
        "double('inf') AS parent_load",
    )
    return exploded_df.selectExpr(*_SET_COLUMNS, *region_exprs)


def join_regions(
    df: DataFrame,
    similarity: SimilaritySettings,
    limits: RegionLimits,
    count_links: bool,
    workspace: Workspace,
) -> DataFrame:
    """Self-join the sets in each region; ``df`` has ``region, node, copies, centrality, rarest, shingles``.

    Returns ``node, root, partners``: edges with the same connected components as the matching pairs,
    and partial counts that sum to each set's number of matches, weighted by ``copies``. The counts are
    complete only with ``count_links``; without it, sets that match the pivot of a large region are not
    compared with each other.
    """
    df = workspace.stage(
        df.withColumns(
            {"flags": F.lit(0).cast("long"), "parent_load": F.lit(float("inf"))}
        )
    )
    load_expr = f"least(greatest({1 / limits.sets}D, size(shingles) / {limits.shingles}D), 0.5D)"
    is_settled = f"flags & {_LINKED_TO_PIVOT_FLAG} != 0"
    method_expr = f"""CASE WHEN load > 1 AND load <= {_SHRINKAGE} * parent_load THEN 'split'
        WHEN n_rarest BETWEEN 1 AND open_blocks - 1 AND NOT {count_links} THEN 'scatter' ELSE 'tile' END"""
    tile_dfs, pivot_edge_dfs = [], []
    for depth in range(_MAX_DEPTH + 1):
        regions_df = workspace.stage(
            df.groupBy("region")
            .agg(
                F.expr(f"sum({load_expr}) AS load"),
                F.expr(f"ceil(sum(if({is_settled}, 0, {load_expr}))) AS open_blocks"),
                F.expr(
                    f"ceil(sum(if({is_settled}, {load_expr}, 0))) AS settled_blocks"
                ),
                F.expr("max(parent_load) AS parent_load"),
                F.expr("avg(size(rarest)) AS n_rarest"),
                F.expr("count(*) > 1 AND bit_and(flags) = 0 AS has_pairs"),
            )
            .filter("has_pairs")
            .withColumn(
                "method", F.expr(method_expr if depth < _MAX_DEPTH else "'tile'")
            )
            .selectExpr(
                "region",
                "method",
                "load",
                "ceil(load) AS blocks",
                "open_blocks",
                "settled_blocks",
            )
        )
        to_tile_df, to_split_df, to_explode_df = (
            df.drop("root").join(regions_df.filter(F.col("method") == method), "region")
            for method in ("tile", "split", "scatter")
        )
        tile_dfs.append(replicate_into_tiles(to_tile_df, "region", is_settled))
        if regions_df.filter("method != 'tile'").isEmpty():
            break
        split_df = _split_regions(
            to_split_df, similarity, limits.pivots, depth, count_links
        )
        df = workspace.stage(split_df.union(_explode_by_rare_shingle(to_explode_df)))
        pivot_edge_dfs.append(
            df.filter("node != root").selectExpr("node", "root", "0L AS partners")
        )
    return reduce(
        DataFrame.union,
        pivot_edge_dfs,
        _join_tiles(reduce(DataFrame.unionByName, tile_dfs), similarity, depth),
    )
