"""Near-duplicate embedding detection with random-hyperplane LSH, exact cosines and connected components.

A random hyperplane separates two vectors with probability angle / pi (Charikar, 2002). Each table
hashes a vector to its signs against several hyperplanes, and vectors that share a bucket are
compared exactly, in the first table where they collide. Longer hashes keep buckets nearly empty as the
input grows, and more tables keep the false negative rate fixed. A sketch of additional sign bits
filters out most false positives before any vector is shuffled.

Groups of duplicates take linear time. Identical vectors are deduplicated, and links within a tight cluster
of near duplicates are only counted (see ``vector_cores``). Any remaining bucket skew is handled by tiling.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.expressions import to_aliased_columns
from stayrank.llm.batches import to_list_array, rebatch_by_group
from stayrank.llm.components import connected_components, find_component_roots
from stayrank.llm.tiles import pairs_to_compare, replicate_into_tiles
from stayrank.llm.vector_cores import DENSE_BUCKET_THRESHOLD, find_cores
from stayrank.llm.vectors import (
    deduplicate_by_id,
    l2_normalize,
    filter_valid_vectors,
    infer_dimension,
)
from stayrank.session import ship_package
from stayrank.sources.storage import Workspace, stage

_HASH_BATCH_SIZE = 1024

# The sketch filter gets this fraction of the miss rate budget; the LSH tables get the rest.
_SKETCH_BITS, _SKETCH_MISS_SHARE = 63, 0.01


def choose_lsh_params(
    n_vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the table count and bits per table that miss a pair at ``threshold`` at no more than ``miss_rate``."""
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    n_bits = max(n_vectors, 2).bit_length() + 2
    return (
        math.ceil(
            math.log(miss_rate * (1 - _SKETCH_MISS_SHARE))
            / math.log1p(-min(bit_match_prob**n_bits, 0.99))
        ),
        n_bits,
    )


def _max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the smallest Hamming distance cutoff that keeps the sketch filter within its miss rate budget."""
    bit_mismatch_prob = math.acos(threshold) / math.pi
    distance_pmf = [
        math.comb(_SKETCH_BITS, n)
        * bit_mismatch_prob**n
        * (1 - bit_mismatch_prob) ** (_SKETCH_BITS - n)
        for n in range(_SKETCH_BITS + 1)
    ]
    return next(
        n
        for n in range(_SKETCH_BITS + 1)
        if sum(distance_pmf[n + 1 :]) <= miss_rate * _SKETCH_MISS_SHARE
    )


def _add_lsh_hashes(
    vectors: DataFrame, shape: tuple[int, int, int], seed: int
) -> DataFrame:
    """Add each vector's ``buckets`` (table index in the high bits, signs in the low bits) and its ``sketch``."""
    dimension, n_tables, n_bits = shape
    rng = np.random.default_rng(seed)
    planes = rng.standard_normal(shape)
    sketch_planes = rng.standard_normal((dimension, _SKETCH_BITS))

    @F.arrow_udf("buckets array<long>, sketch long")
    def hash_vectors(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for start in range(0, len(column), _HASH_BATCH_SIZE):
                unit_vectors = l2_normalize(
                    column[start : start + _HASH_BATCH_SIZE], dimension
                )
                signs = np.tensordot(unit_vectors, planes, 1) > 0
                buckets = (
                    signs @ (1 << np.arange(n_bits)) | np.arange(n_tables) << n_bits
                )
                sketch = (unit_vectors @ sketch_planes > 0) @ (
                    1 << np.arange(_SKETCH_BITS)
                )
                buckets = to_list_array(
                    buckets.ravel(), n_tables * np.arange(len(unit_vectors) + 1)
                )
                yield pa.StructArray.from_arrays(
                    [buckets, sketch], ["buckets", "sketch"]
                )

    return vectors.withColumn("place", hash_vectors("embedding")).select(
        "node", "copies", "embedding", "place.*"
    )


def _verified_links(
    tiles: DataFrame, shape: tuple[int, int, int], threshold: float
) -> DataFrame:
    """Return ``node, root, partners``: spanning edges of the verified links, with partial link counts."""
    dimension, n_tables, n_bits = shape

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, groups in rebatch_by_group(batches, "bucket", "tile"):
            nodes, flags, copies, cores = (
                batch[name].to_numpy() for name in ("node", "flags", "copies", "core")
            )
            unit_vectors = l2_normalize(batch["embedding"], dimension)
            table_ids = batch["bucket"].to_numpy() >> n_bits
            buckets = batch["buckets"].flatten().to_numpy().reshape(-1, n_tables)
            roots = nodes.copy()
            link_counts = np.zeros(len(batch), np.int64)
            for rows in groups:
                adjacency = unit_vectors[rows] @ unit_vectors[rows].T >= threshold
                np.fill_diagonal(adjacency, False)
                if not adjacency.any():
                    continue
                adjacency &= pairs_to_compare(flags[rows]) & (
                    cores[rows, None] != cores[rows]
                )
                left, right = np.nonzero(adjacency)
                for earlier_buckets in buckets[rows, : table_ids[rows.start]].T:
                    if not len(left):
                        break
                    is_new_pair = earlier_buckets[left] != earlier_buckets[right]
                    left = left[is_new_pair]
                    right = right[is_new_pair]
                roots[rows] = nodes[rows][
                    find_component_roots(len(adjacency), left, right)
                ]
                np.add.at(link_counts[rows], left, copies[rows][right])
                np.add.at(link_counts[rows], right, copies[rows][left])
            yield pa.record_batch(
                [nodes, roots, link_counts], ["node", "root", "partners"]
            ).filter(link_counts > 0)

    return (
        tiles.select(
            "bucket", "tile", "node", "flags", "copies", "core", "buckets", "embedding"
        )
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "node")
        .mapInArrow(verify_candidates, "node long, root long, partners long")
    )


def _find_candidate_buckets(
    hashed_vectors: DataFrame, max_distance: int, workspace: Workspace
) -> DataFrame:
    """Return ``bucket, node, sketch, crowded`` for buckets that may contain a link, without shuffling embeddings."""
    entries = hashed_vectors.selectExpr("node", "sketch", "explode(buckets) AS bucket")
    aggregations = {
        "n": "count(*)",
        "low": "min(sketch)",
        "high": "max(sketch)",
        "mixed": "bit_xor(sketch)",
    }
    # For up to three sketches, the min, max and XOR determine all pairwise Hamming distances.
    min_of_three_sql = (
        "least(bit_count(low ^ high), bit_count(mixed ^ low), bit_count(mixed ^ high))"
    )
    min_distance_sql = (
        f"CASE n WHEN 2 THEN bit_count(mixed) WHEN 3 THEN {min_of_three_sql} ELSE 0 END"
    )
    candidates = (
        entries.groupBy("bucket")
        .agg(*to_aliased_columns(aggregations))
        .filter(f"n > 1 AND {min_distance_sql} <= {max_distance}")
    )
    return entries.join(
        workspace.stage(
            candidates.selectExpr("bucket", f"n >= {DENSE_BUCKET_THRESHOLD} AS crowded")
        ),
        "bucket",
    )


def _tile_buckets(
    members: DataFrame, cores: DataFrame, tile_vectors: int, workspace: Workspace
) -> DataFrame:
    """Tile the buckets that contain more than one ``core``, treating a vector with no core as a singleton core."""
    members = members.join(cores, "node", "left").selectExpr(
        "bucket", "node", "coalesce(root, node) AS core"
    )
    aggregations = {
        "n": "sum(count)",
        "n_main": "max(count)",
        "main_core": "max_by(core, count)",
    }
    multi_core_buckets = workspace.stage(
        members.groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
        .agg(*to_aliased_columns(aggregations))
        .filter("n > n_main")
        .withColumn(
            "n_settled", F.expr(f"if(n > {tile_vectors} AND n_main > 1, n_main, 0)")
        )
        .selectExpr(
            "bucket",
            "main_core",
            f"ceil((n - n_settled) / {tile_vectors}) AS open_blocks",
            f"ceil(n_settled / {tile_vectors}) AS settled_blocks",
        )
    )
    members = members.join(multi_core_buckets, "bucket").withColumn("flags", F.lit(0))
    tiles = replicate_into_tiles(
        members, "bucket", settled="core = main_core AND settled_blocks > 0"
    )
    return tiles.select("node", "core", "bucket", "tile", "flags")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-3,
    seed: int = 0,
    tile_vectors: int = 512,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row of ``embeddings`` (vec_id, embedding).

    Vectors are linked only if their double-precision cosine similarity is at least ``threshold``. A pair
    exactly at the threshold is missed with probability at most ``miss_rate``, and closer pairs far less
    often. ``component_id`` is the smallest id in the connected component, and ``kept`` marks that row.

    A vector has no links if it or its id is null, if it is zero, contains a null or non-finite value, or
    does not have the most common dimension. Rows are deduplicated by id, using the greatest valid vector,
    and all rows with that id get its result. Empty input gives empty output. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    dimension, n_vectors = infer_dimension(embeddings)
    shape = (dimension, *choose_lsh_params(n_vectors, threshold, miss_rate))
    max_distance = _max_hamming_distance(threshold, miss_rate)
    with Workspace(spark) as workspace:
        content_hash = F.struct(
            F.xxhash64("embedding").alias("low"),
            F.xxhash64(F.lit(1), "embedding").alias("high"),
        )
        vectors = workspace.stage(
            deduplicate_by_id(filter_valid_vectors(embeddings, dimension)).withColumn(
                "content", content_hash
            )
        )
        distinct_vectors = workspace.stage(
            vectors.groupBy("content").agg(
                F.expr("min(vec_id) AS node"),
                F.expr("count(*) AS copies"),
                F.expr("first(embedding) AS embedding"),
            )
        )
        hashed_vectors = workspace.stage(_add_lsh_hashes(distinct_vectors, shape, seed))
        members = workspace.stage(
            _find_candidate_buckets(hashed_vectors, max_distance, workspace)
        )
        cores = find_cores(
            members.filter("crowded"),
            hashed_vectors,
            dimension,
            threshold,
            max_distance,
            workspace,
        )
        tiles = _tile_buckets(members, cores, tile_vectors, workspace).join(
            hashed_vectors, "node"
        )
        links = workspace.stage(_verified_links(tiles, shape, threshold).union(cores))

        results_by_content = (
            distinct_vectors.select("content", "node", "copies")
            .join(
                links.groupBy("node").agg(F.sum("partners").alias("partners")),
                "node",
                "left",
            )
            .join(connected_components(links.select("node", "root")), "node", "left")
            .selectExpr(
                "content",
                "copies - 1 + coalesce(partners, 0) AS n_links",
                "coalesce(root, node) AS root",
            )
            .filter("n_links > 0")
        )
        linked_vectors = vectors.select("vec_id", "content").join(
            results_by_content, "content"
        )
        result = embeddings.select(F.col("vec_id").cast("long")).join(
            linked_vectors, "vec_id", "left"
        )
        result = result.selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        return stage(result.withColumn("kept", F.expr("vec_id <=> component_id")))
