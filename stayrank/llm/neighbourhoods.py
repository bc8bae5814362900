"""Blocking for the Jaccard similarity join: partition a corpus into regions that no link can cross.

Unrelated texts are all at distance 1 from each other, so pivots cannot separate them. Two exact
filters therefore run before the metric join. The first drops documents with too many unique shingles
to match any other. The second is a prefix filter that groups the rest by their rarest shingles.
Both only generate candidates, and neither produces false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    positions_within_runs,
    split_batches,
)
from stayrank.llm.components import connected_components
from stayrank.llm.words import shingle_sets
from stayrank.operators.joins import broadcast_if_small
from stayrank.sources.storage import Workspace

# A sketch's prefix covers as many shingles as a match may lack, plus a margin of size // 8 + 3.
_SPARE_SHARE, _SPARE_SHINGLES = 8, 3


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are linked when their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that boundary cases use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def least_overlap_sql(self, size_expr: str) -> str:
        """Return SQL for the minimum overlap a set of this size has with any match, also a match's minimum size."""
        numerator, denominator = self.ratio
        return f"((bigint({size_expr}) * {numerator} + {denominator - 1}) div {denominator})"


def _compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    bounds = offsets.tolist()
    return pa.array(
        [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in zip(bounds, bounds[1:])
        ],
        pa.binary(),
    )


def compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Replace each ``text`` with its shingle set's size, fingerprint and prefix (lowest hashes), and add a ``node`` id."""
    numerator, denominator = similarity.ratio

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], similarity.width)
            sizes = np.diff(offsets)
            prefix_lengths = np.minimum(
                sizes,
                sizes * (denominator - numerator) // denominator
                + sizes // _SPARE_SHARE
                + _SPARE_SHINGLES,
            )
            prefixes = to_list_array(
                shingles[
                    np.repeat(offsets[:-1], prefix_lengths)
                    + positions_within_runs(prefix_lengths)
                ],
                lengths_to_offsets(prefix_lengths),
            )
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["row_key"],
                    sizes,
                    _compute_fingerprints(shingles, offsets),
                    prefixes,
                ],
                ["doc_id", "row_key", "n_shingles", "fingerprint", "shown"],
            )

    schema = "doc_id long, row_key long, n_shingles long, fingerprint binary, shown array<long>"
    return texts.mapInArrow(sketch_partition, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )


def filter_candidate_sketches(
    sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep the sketches that share enough prefix shingles (``shown``) with other sketches to have a match.

    Each prefix is longer, by a margin, than the number of shingles a match may lack. The prefixes of
    two matching sets therefore overlap by at least the smaller set's margin.
    """
    unique_shingle_counts = (
        sketches.selectExpr("node", "explode(shown) AS shingle")
        .groupBy("shingle")
        .agg(F.expr("bit_xor(node) AS node"), F.expr("count(*) AS holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.expr("count(*) AS n_own"))
    )
    min_match_size_sql = similarity.least_overlap_sql("n_shingles")
    margin_sql = f"least({min_match_size_sql}, {min_match_size_sql} div {_SPARE_SHARE} + {_SPARE_SHINGLES})"
    return (
        sketches.selectExpr(
            "node", "row_key", "fingerprint", "n_shingles", "size(shown) AS n_shown"
        )
        .join(unique_shingle_counts, "node", "left")
        .filter(f"n_shingles > 0 AND n_shown - coalesce(n_own, 0) >= {margin_sql}")
        .select("node", "row_key", "fingerprint")
    )


def compute_full_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``node, shingles`` for the sketches in ``candidates``, recomputed from their texts."""

    def recompute_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], similarity.width)
            yield pa.record_batch(
                [
                    batch["node"],
                    batch["fingerprint"],
                    _compute_fingerprints(shingles, offsets),
                    to_list_array(shingles, offsets),
                ],
                ["node", "expected", "found", "shingles"],
            )

    return (
        texts.join(broadcast_if_small(candidates, 6 * candidates.count()), "row_key")
        .select("node", "fingerprint", "text")
        .distinct()
        .mapInArrow(
            recompute_shingles,
            "node long, expected binary, found binary, shingles array<long>",
        )
        .filter("expected = found")
        .select("node", "shingles")
    )


def assign_regions(
    sets: DataFrame, similarity: SimilaritySettings, workspace: Workspace
) -> DataFrame:
    """Return the sets that have candidate matches, each with its ``region``, ``rarest`` shingles and ``centrality``.

    With shingles ordered by ascending document frequency, matching sets share a shingle in their prefixes,
    whose length is the number of shingles a match may lack plus one. Boilerplate therefore connects only
    documents that contain little else. Centrality is the mean document frequency of a set's shingles,
    counting unique ones as zero, and identifies good pivots.
    """
    postings = sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = workspace.stage(
        postings.groupBy("shingle")
        .agg(F.expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    prefix_length_sql = f"size(shared) - {similarity.least_overlap_sql('size')} + 1"
    prefixes = workspace.stage(
        postings.join(shared_shingles, "shingle")
        .groupBy("node", "size")
        .agg(
            F.expr("collect_list(struct(holders, shingle)) AS shared"),
            F.expr("sum(holders) / size AS centrality"),
        )
        .filter(f"{prefix_length_sql} > 0")
        .selectExpr(
            "node",
            "centrality",
            f"slice(sort_array(shared), 1, int({prefix_length_sql})).shingle AS rarest",
        )
    )
    blocking_keys = prefixes.selectExpr("node", "explode(rarest) AS shingle")
    min_node_by_shingle = broadcast_if_small(
        blocking_keys.groupBy("shingle").agg(F.min("node").alias("first"))
    )
    components = connected_components(
        blocking_keys.join(min_node_by_shingle, "shingle")
        .select("node", "first")
        .distinct()
    )
    node_regions = components.union(components.select("root", "root").distinct()).toDF(
        "node", "region"
    )
    return sets.join(node_regions, "node").join(prefixes, "node")
