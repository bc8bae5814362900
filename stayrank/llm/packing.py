"""Pack token chunks into fixed-length training sequences using Sum-of-Squares bin packing.

Let N(g) be the number of open sequences with g tokens of remaining capacity. Each chunk is placed
to minimize the sum of N(g)^2 (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006).
This keeps a few sequences open at every remaining capacity, so most later chunks find an exact fit.

Chunks are hash-partitioned into shards of bounded size, each with the same length distribution as
the corpus, and the shards are packed independently.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayrank.llm.batches import rebatch_by_group
from stayrank.session import ship_package
from stayrank.sources.storage import stage

_NO_GAP_SENTINEL = 1 << 30


def place_by_sum_of_squares(
    lengths: np.ndarray, capacity: int, free_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length to a bin in input order and return the bin ids and offsets.

    Ties are broken by best fit. Once ``free_bins`` bins exist, a new bin is opened only for a chunk
    that fits in no existing bin.
    """
    gap_counts = np.zeros(capacity + 1, np.int32)
    bins_by_gap = defaultdict(list)
    bin_ids, offsets, n_bins = [], [], 0
    for length in lengths.tolist():
        gap = capacity
        if length < capacity:
            # deltas[r] is the change in the sum of squares if the chunk leaves r tokens of capacity.
            candidate_counts = gap_counts[length:capacity]
            deltas = np.where(
                candidate_counts > 0,
                2 * (gap_counts[: capacity - length] - candidate_counts + 1),
                _NO_GAP_SENTINEL + 1,
            )
            deltas[0] -= 1
            best_residual = int(deltas.argmin())
            new_bin_cost = (
                2 * gap_counts[capacity - length] + 1
                if n_bins < free_bins
                else _NO_GAP_SENTINEL - 1
            )
            if deltas[best_residual] <= new_bin_cost:
                gap = best_residual + length
        if gap == capacity:
            bin_id, n_bins = n_bins, n_bins + 1
        else:
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            gap_counts[gap - length] += 1
        bin_ids.append(bin_id)
        offsets.append(capacity - gap)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def _pack_shard(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack with and without opening bins eagerly and use the fewest bins, since partly filled bins waste space."""
    min_bins = -(-int(lengths.sum()) // capacity)
    packings = (
        place_by_sum_of_squares(lengths, capacity, free_bins)
        for free_bins in (min_bins, 0)
    )
    return min(packings, key=lambda packing: packing[0].max())


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, shard_pieces: int = 20_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Within a shard, chunks are placed by descending length, with ties in input order. Duplicate rows are
    packed separately, and empty input gives empty output. Existing ``sequence_id`` and ``offset`` columns
    are replaced; all others pass through.
    Raises ValueError if a length is null or outside the range 1 to ``capacity``.
    """
    ship_package(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")
    indexed_df = stage(
        chunks.select(
            F.struct("*").alias("piece"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    n_chunks, n_valid = indexed_df.agg(
        F.count("*"), F.count_if(F.col("piece.length").between(1, capacity))
    ).first()
    if n_valid < n_chunks:
        raise ValueError(
            f"{n_chunks - n_valid} pieces have no length between 1 and {capacity}"
        )
    n_shards = max(1, -(-n_chunks // shard_pieces))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shard_slices in rebatch_by_group(batches, "shard"):
            for shard_slice in shard_slices:
                shard = batch[shard_slice]
                bin_ids, offsets = _pack_shard(
                    shard["piece"].field("length").to_numpy(), capacity
                )
                sequence_ids = bin_ids * n_shards + shard["shard"][0].as_py()
                yield pa.record_batch(
                    [shard["piece"], sequence_ids, offsets],
                    ["piece", "sequence_id", "offset"],
                )

    return (
        indexed_df.withColumn("shard", F.pmod(F.xxhash64("number"), F.lit(n_shards)))
        .repartition(4 * n_shards, "shard")
        .sortWithinPartitions("shard", F.desc("piece.length"), "number")
        .mapInArrow(
            pack_partition,
            StructType([indexed_df.schema["piece"]])
            .add("sequence_id", "long")
            .add("offset", "long"),
        )
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``tokens`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.tokens", F.lit(b""), lambda acc, tokens: F.concat(acc, tokens)
            ).alias("tokens"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
