"""Approximate nearest neighbour search by cosine similarity: multiprobe cross-polytope LSH and exact reranking.

Every vector is indexed in one bucket per table, and a query probes the buckets most likely to contain
its neighbours. Buckets that differ only in their last hash form a *cell*, which is the shuffle key:
a query is shuffled once per cell, with the list of buckets to probe there. Skewed cells are split into
tiles, each task keeps a local top-k per query, and a final top-k merges the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.llm.batches import (
    to_list_array,
    flatten_lists,
    positions_within_runs,
    find_run_boundaries,
    rebatch_by_group,
)
from stayrank.llm.cross_polytope import CrossPolytopeLSH
from stayrank.llm.vectors import (
    deduplicate_by_id,
    l2_normalize,
    filter_valid_vectors,
    infer_dimension,
)
from stayrank.operators.joins import broadcast_if_small
from stayrank.session import ship_package
from stayrank.sources.storage import Workspace, stage

_PROBE_BATCH_SIZE = 128
_SCORE_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class SearchSettings:
    """Index tuning and partitioning settings.

    The probe count is the smallest that achieves ``target_recall`` on ``tuning_queries`` queries,
    sampled by a hash of their ids. If that would require more than ``max_probes`` per table, the
    buckets are made coarser instead.
    """

    tables: int = 6
    target_recall: float = 0.97
    tuning_queries: int = 200
    max_probes: int = 2048
    tile_vectors: int = 1024
    seed: int = 0


def _top_k_indices(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` distinct candidates."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[find_run_boundaries(query_ids[order], vec_ids[order])[:-1]]
    return order[
        positions_within_runs(np.diff(find_run_boundaries(query_ids[order]))) < k
    ]


def _generate_candidate_pairs(
    n_rows: int, axes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair a tile's queries with the rows in the buckets they probe. Rows must come first, sorted by bucket."""
    probed_axes = axes[n_rows:]
    starts = np.searchsorted(axes[:n_rows], probed_axes)
    ends = np.searchsorted(axes[:n_rows], probed_axes, "right")
    query_indices = np.repeat(
        np.arange(n_rows, len(offsets) - 1), np.diff(offsets[n_rows:])
    )
    return np.repeat(query_indices, ends - starts), np.repeat(
        starts, ends - starts
    ) + positions_within_runs(ends - starts)


def _paired_cosine_similarity(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's similarity separately, so that identical vectors tie exactly in any tile."""
    batch_size = max(1, _SCORE_BATCH_SIZE // unit_vectors.shape[1])
    scores = np.empty(len(left))
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i",
            unit_vectors.take(left[batch], 0),
            unit_vectors.take(right[batch], 0),
        )
    return scores


def _rerank_tile(
    tile: pa.RecordBatch, dimension: int, k: int, exclude_self: bool
) -> tuple[np.ndarray, ...]:
    """Return ``query_id, vec_id, score`` for each query's top ``k`` candidates in this tile, including ties."""
    ids = tile["vec_id"].to_numpy()
    n_rows = tile["is_query"].false_count
    query_indices, row_indices = _generate_candidate_pairs(
        n_rows, *flatten_lists(tile["axes"])
    )
    if exclude_self:
        ids_differ = ids[query_indices] != ids[row_indices]
        query_indices = query_indices[ids_differ]
        row_indices = row_indices[ids_differ]
    scores = _paired_cosine_similarity(
        l2_normalize(tile["embedding"], dimension), query_indices, row_indices
    )
    if n_rows > k:
        score_matrix = np.full((len(tile) - n_rows, n_rows), -np.inf)
        score_matrix[query_indices - n_rows, row_indices] = scores
        in_top_k = (
            scores
            >= np.partition(score_matrix, -k, axis=1)[:, -k][query_indices - n_rows]
        )
        query_indices = query_indices[in_top_k]
        row_indices = row_indices[in_top_k]
        scores = scores[in_top_k]
    return ids[query_indices], ids[row_indices], scores


def _search_cells(
    corpus: DataFrame,
    probes: DataFrame,
    n_cells: int,
    dimension: int,
    k: int,
    exclude_self: bool,
    tile_vectors: int,
) -> DataFrame:
    """Rerank ``corpus`` rows for ``probes``. Both have ``vec_id, embedding, axes`` and a ``cell`` (one of ``n_cells``)."""

    def rerank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in rebatch_by_group(
            batches, "cell", "row_block", "query_block"
        ):
            tile_results = [
                _rerank_tile(batch[tile], dimension, k, exclude_self) for tile in tiles
            ]
            columns = [np.concatenate(parts) for parts in zip(*tile_results)]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"]).take(
                _top_k_indices(*columns, k)
            )

    combined = corpus.withColumn("is_query", F.lit(False)).unionByName(
        probes.withColumn("is_query", F.lit(True))
    )
    block_counts = combined.groupBy("cell").agg(
        F.expr(f"ceil(count_if(NOT is_query) / {tile_vectors}) AS row_blocks"),
        F.expr(f"ceil(count_if(is_query) / {tile_vectors}) AS query_blocks"),
    )
    candidates = (
        combined.join(
            broadcast_if_small(
                block_counts.filter("row_blocks > 0 AND query_blocks > 0"), 3 * n_cells
            ),
            "cell",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, if(is_query, row_blocks, query_blocks) - 1)) AS other",
        )
        .selectExpr(
            *combined.columns,
            "if(is_query, other, pmod(xxhash64(vec_id), row_blocks)) AS row_block",
            "if(is_query, pmod(xxhash64(vec_id), query_blocks), other) AS query_block",
        )
        .repartition("cell", "row_block", "query_block")
        .sortWithinPartitions(
            "cell", "row_block", "query_block", "is_query", F.col("axes")[0]
        )
        .mapInArrow(rerank_partition, "query_id long, vec_id long, score double")
    )
    # dense_rank gives a candidate found in several tables a single rank, and Spark prunes by it before the shuffle.
    rank_sql = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        candidates.selectExpr("query_id", rank_sql, "vec_id", "score")
        .filter(f"rank <= {k}")
        .distinct()
    )


def _brute_force_search(
    corpus: DataFrame, queries: DataFrame, *search_args
) -> DataFrame:
    single_bucket_exprs = ("vec_id", "embedding", "0L AS cell", "array(0) AS axes")
    return _search_cells(
        corpus.selectExpr(*single_bucket_exprs),
        queries.selectExpr(*single_bucket_exprs),
        1,
        *search_args,
    )


def _assign_cells(
    vectors: DataFrame, lsh: CrossPolytopeLSH, n_probes: int | None = None
) -> DataFrame:
    """Add the cell and last axis of each vector's buckets, or of the buckets it probes if ``n_probes`` is set."""
    buckets_per_cell = lsh.axes if lsh.hashes > 1 else 1
    batch_size = _PROBE_BATCH_SIZE if n_probes else 16 * _PROBE_BATCH_SIZE

    @F.arrow_udf("array<struct<cell: long, axes: array<int>>>")
    def compute_cells(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for start in range(0, len(column), batch_size):
                unit_vectors = l2_normalize(
                    column[start : start + batch_size], lsh.dimension
                )
                buckets_by_table = [
                    (
                        lsh.probes(unit_vectors, table, n_probes)
                        if n_probes
                        else lsh.buckets(unit_vectors, table)
                    )
                    for table in range(lsh.tables)
                ]
                buckets = np.sort(np.column_stack(buckets_by_table), axis=1)
                cells, axes = np.divmod(buckets.ravel(), buckets_per_cell)
                cell_offsets = find_run_boundaries(
                    cells, np.arange(buckets.size) // buckets.shape[1]
                )
                cell_fields = [
                    pa.array(cells[cell_offsets[:-1]]),
                    to_list_array(axes.astype(np.int32), cell_offsets),
                ]
                vector_offsets = np.searchsorted(
                    cell_offsets, buckets.shape[1] * np.arange(len(unit_vectors) + 1)
                )
                yield to_list_array(
                    pa.StructArray.from_arrays(cell_fields, ["cell", "axes"]),
                    vector_offsets,
                )

    return vectors.withColumn("places", compute_cells("embedding"))


def tune_index(
    queries: np.ndarray, neighbours: np.ndarray, n_rows: int, settings: SearchSettings
) -> tuple[CrossPolytopeLSH, int]:
    """Return the finest LSH tables and fewest probes that reach the target recall on these query-neighbour pairs."""
    lsh = CrossPolytopeLSH(queries.shape[1], settings.tables, 1, settings.seed)
    if not len(queries):
        return lsh, 1
    unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
    for n_hashes in range(max(2, round(math.log(n_rows, lsh.axes))), 0, -1):
        lsh = replace(lsh, hashes=n_hashes)
        probe_limit = settings.max_probes if n_hashes > 1 else lsh.axes
        required_probes = np.full(len(queries), probe_limit + 1)
        for table in range(lsh.tables):
            hits = (
                lsh.probes(unique_queries, table, probe_limit)[query_indices]
                == lsh.buckets(neighbours, table)[:, None]
            )
            required_probes = np.where(
                hits.any(axis=1),
                np.minimum(required_probes, hits.argmax(axis=1) + 1),
                required_probes,
            )
        n_probes = int(
            np.quantile(required_probes, settings.target_recall, method="higher")
        )
        if n_probes <= probe_limit:
            break
    return lsh, n_probes


def _prepare_search_inputs(
    embeddings: DataFrame, queries: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame, int, int]:
    ship_package(embeddings.sparkSession)
    dimension, n_rows = infer_dimension(embeddings)
    corpus, valid_queries = (
        workspace.stage(deduplicate_by_id(filter_valid_vectors(df, dimension)))
        for df in (embeddings, queries)
    )
    return corpus, valid_queries, dimension, n_rows


def exact_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 5, exclude_self: bool = True
) -> DataFrame:
    """Return the ground truth for ``nearest_neighbours`` by comparing all queries with all rows, block by block."""
    with Workspace(embeddings.sparkSession) as workspace:
        corpus, valid_queries, dimension, _ = _prepare_search_inputs(
            embeddings, queries, workspace
        )
        return stage(
            _brute_force_search(
                corpus,
                valid_queries,
                dimension,
                k,
                exclude_self,
                SearchSettings.tile_vectors,
            )
        )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` approximate neighbours, with exact cosines.

    Both inputs have ``vec_id, embedding``, and every row is indexed. Ties are broken by the smaller id. A
    query whose probes yield fewer than ``k`` rows falls back to brute force, so it gets fewer than ``k``
    results only if the corpus is too small. With ``exclude_self``, a query never matches the row with its id.

    A vector is dropped if it or its id is null, if it is zero, contains a null or non-finite value, or
    does not have the most common dimension in ``embeddings``. Rows are deduplicated by id, keeping the
    greatest valid vector. The result is empty if either input is. Other columns are ignored.
    """
    with Workspace(embeddings.sparkSession) as workspace:
        corpus, valid_queries, dimension, n_rows = _prepare_search_inputs(
            embeddings, queries, workspace
        )
        search_args = (dimension, k, exclude_self, settings.tile_vectors)

        sample = valid_queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(
            settings.tuning_queries
        )
        ground_truth = broadcast_if_small(
            workspace.stage(_brute_force_search(corpus, sample, *search_args)),
            4 * k * settings.tuning_queries,
        )
        pairs = corpus.join(ground_truth, "vec_id").join(
            sample.toDF("query_id", "query"), "query_id"
        )
        pairs = pairs.select("query", "embedding").toArrow()
        lsh, n_probes = tune_index(
            *(l2_normalize(column, dimension) for column in pairs.columns),
            n_rows,
            settings,
        )

        index, probes = (
            workspace.stage(df).selectExpr("vec_id", "embedding", "inline(places)")
            for df in (
                _assign_cells(corpus, lsh),
                _assign_cells(valid_queries, lsh, n_probes),
            )
        )
        n_cells = lsh.tables * lsh.axes ** max(lsh.hashes - 1, 1)
        results = workspace.stage(_search_cells(index, probes, n_cells, *search_args))
        complete_query_ids = results.filter(f"rank = {k}").select("query_id")
        fallback_queries = workspace.stage(
            valid_queries.join(complete_query_ids.toDF("vec_id"), "vec_id", "anti")
        )
        if fallback_queries.isEmpty():
            return stage(results)
        return stage(
            results.join(complete_query_ids, "query_id", "semi").union(
                _brute_force_search(corpus, fallback_queries, *search_args)
            )
        )


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours present in ``results``, or 1 if there are none."""
    joined = ground_truth.join(
        results.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]
