"""Distributed truncated SVD for sparse matrices too large in both dimensions for one machine.

Uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011). Dense factors are DataFrames
of (id, vector), matrix multiplication is a join and an aggregation, and bases are orthonormalized
with a tall-skinny QR that collects only the small R factors to the driver.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.operators.groups import Groups, choose_num_partitions
from stayrank.operators.joins import can_broadcast
from stayrank.session import ship_package
from stayrank.sources.storage import checkpoint

_N_OVERSAMPLES = 40
_MIN_ITERATIONS = 4
_RANK_TOLERANCE = 1e-11
_MAX_CONDITION_NUMBER = 1e4
_OPPOSITE_AXIS = {"row": "column", "column": "row"}
_FACTOR_SCHEMA = "vector array<double>"
_MAX_COLLECTED_FACTORS = 256

# Multiplying by A and then A^T shuffles up to this many vectors per cell; the Gram matrix shuffles one per entry.
_VECTORS_PER_CELL = 3

# Up to this many pairs per cell, the Gram self-join shuffles fewer bytes than one matrix multiplication.
_MAX_PAIRS_PER_CELL = 20

# Limit the cells per row, because a single task generates all of a row's pairs in the self-join.
_MAX_PAIRED_CELLS = 1000


@dataclass(frozen=True)
class SVDFactors:
    """A rank-k factorization as DataFrames of (id, vector). Ids with no non-zero cell are omitted."""

    rows: DataFrame
    """U times Sigma, which equals the matrix times V."""

    columns: DataFrame
    """V: orthonormal components by descending singular value, zero-padded beyond the matrix's rank."""

    singular_values: np.ndarray
    n_rows: int
    n_columns: int


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _to_vectors(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _compute_r_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's vectors to their QR factor R, which has the same singular values."""
    r_factors = []
    for batch in batches:
        r_factors = [
            np.linalg.qr(np.vstack([*r_factors, _to_matrix(batch["vector"])]), mode="r")
        ]
    for r_factor in r_factors:
        yield pa.record_batch({"vector": _to_vectors(r_factor)})


def _multiply_dense(df: DataFrame, matrix: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def multiply_vectors(vectors: pa.Array) -> pa.Array:
        return _to_vectors(_to_matrix(vectors) @ matrix)

    return df.select("id", multiply_vectors("vector").alias("vector"))


@dataclass(frozen=True)
class _Block:
    """A checkpointed dense matrix with one vector per row or column id, depending on ``side``.

    ``lengths`` holds its singular values and ``axes`` its right singular vectors.
    """

    table: DataFrame
    side: str
    lengths: np.ndarray
    axes: np.ndarray

    @classmethod
    def store(cls, df: DataFrame, side: str) -> "_Block":
        df = checkpoint(df)
        r_factors = df.select("vector").mapInArrow(_compute_r_factor, _FACTOR_SCHEMA)
        if df.rdd.getNumPartitions() > _MAX_COLLECTED_FACTORS:
            r_factors = r_factors.repartition(_MAX_COLLECTED_FACTORS).mapInArrow(
                _compute_r_factor, _FACTOR_SCHEMA
            )
        _, sigma, vt = np.linalg.svd(
            _to_matrix(r_factors.toArrow()["vector"].combine_chunks()),
            full_matrices=False,
        )
        vt *= np.sign(
            np.take_along_axis(vt, np.abs(vt).argmax(axis=1, keepdims=True), axis=1)
        )
        above_tolerance = sigma > sigma[0] * _RANK_TOLERANCE
        return cls(df, side, sigma[above_tolerance], vt[above_tolerance].T)

    def basis(self, transform: np.ndarray | None = None) -> DataFrame:
        """Return an orthonormal basis of the column space, optionally right-multiplied by ``transform``."""
        to_basis = self.axes / self.lengths
        return _multiply_dense(
            self.table, to_basis if transform is None else to_basis @ transform
        )


def _sum_by(cells: DataFrame, side: str, terms: Iterable[str]) -> DataFrame:
    sum_exprs = ", ".join(f"sum(value * {term})" for term in terms)
    return cells.groupBy(F.expr(f"{side} AS id")).agg(
        F.expr(f"array({sum_exprs}) AS vector")
    )


class _PartitionedMatrix:
    """Cached cells, partitioned and sorted by row or column id so that joins shuffle only the vectors.

    Skewed ids are salted, and their vectors are replicated for each salt value (``piece``).
    """

    def __init__(self, cells: DataFrame, side: str):
        self._side = side
        self._ids = Groups.of(cells, [side])
        self._keys = [side, "piece"] if self._ids.oversized_rows else [side]
        self._n_partitions = choose_num_partitions(cells.sparkSession, self._ids.n_rows)
        self.cells = (
            self._placed(cells, "pmod(xxhash64(row, column), {})")
            .sortWithinPartitions(*self._keys)
            .persist()
        )
        # Materialize the cache; until then, Spark's planner does not use its partitioning.
        self.cells.count()

    def _placed(self, df: DataFrame, salt_template: str) -> DataFrame:
        if self._ids.oversized_rows:
            salt_expr = salt_template.format(
                f"coalesce(ceil(group_rows / {self._ids.limit}), 1L)"
            )
            df = df.join(self._ids.sizes, self._side, "left").selectExpr(
                *df.columns, f"{salt_expr} AS piece"
            )
        return df.repartition(self._n_partitions, *self._keys)

    def with_vectors(self, vectors: DataFrame) -> DataFrame:
        return self.cells.join(
            self._placed(vectors, "explode(sequence(0L, {} - 1))").hint("merge"),
            self._keys,
        )


class _Matrix:
    """A sparse matrix for repeated multiplication. Use as a context manager to unpersist cached data."""

    def __init__(self, cells: DataFrame):
        self.cells = checkpoint(
            cells.filter("value != 0").selectExpr(
                "row", "column", "double(value) AS value"
            )
        )
        count_exprs = (
            f"count(DISTINCT {side}) AS {side}" for side in ("row", "column")
        )
        self.n_ids = self.cells.selectExpr(*count_exprs).first().asDict()
        self._layouts: dict[str, _PartitionedMatrix] = {}
        self._derived = ExitStack()

    def __enter__(self) -> "_Matrix":
        return self

    def __exit__(self, *_) -> None:
        for partitioned in self._layouts.values():
            partitioned.cells.unpersist()
        self._derived.close()

    @cached_property
    def _gram(self) -> "_Matrix | None":
        """The Gram matrix A^T A, or None if it would be too dense or too expensive to compute."""
        row_sizes = self.cells.groupBy("row").agg(F.expr("double(count(*)) AS n"))
        n_cells, n_pairs, max_row_size = row_sizes.selectExpr(
            "sum(n)", "sum(n * n)", "max(n)"
        ).first()
        if n_pairs > _MAX_PAIRS_PER_CELL * n_cells or max_row_size > _MAX_PAIRED_CELLS:
            return None
        pairs = self.cells.join(
            self.cells.toDF("row", "partner", "weight"), "row"
        ).groupBy("partner", "column")
        gram_cells = pairs.agg(F.expr("sum(value * weight)")).toDF(
            "row", "column", "value"
        )
        gram = self._derived.enter_context(_Matrix(gram_cells))
        return gram if gram.cells.count() <= _VECTORS_PER_CELL * n_cells else None

    def with_vectors(self, vectors: DataFrame, side: str, width: int) -> DataFrame:
        """Join each cell to the vector of its row or column."""
        vectors = vectors.withColumnRenamed("id", side)
        if can_broadcast(vectors, self.n_ids[side] * width):
            return self.cells.join(F.broadcast(vectors), side)
        if side not in self._layouts:
            self._layouts[side] = _PartitionedMatrix(self.cells, side)
        return self._layouts[side].with_vectors(vectors)

    def _product(self, vectors: DataFrame, side: str, width: int) -> DataFrame:
        terms = (f"get(vector, {i})" for i in range(width))
        return _sum_by(
            self.with_vectors(vectors, side, width), _OPPOSITE_AXIS[side], terms
        )

    def multiply(self, block: _Block, times: int) -> _Block:
        """Multiply the block's basis ``times`` times, alternating between the matrix and its transpose."""
        vectors = block.basis()
        side = block.side
        width = len(block.lengths)
        if (side, times) == ("column", 2) and self._gram:
            return _Block.store(self._gram._product(vectors, side, width), side)
        for _ in range(times):
            vectors = self._product(vectors, side, width)
            side = _OPPOSITE_AXIS[side]
        return _Block.store(vectors, side)


def _has_converged(progress: list[float], tolerance: float) -> bool:
    """Check whether an increasing series is within ``tolerance`` of its geometrically extrapolated limit."""
    if len(progress) < _MIN_ITERATIONS:
        return False
    prev_gain, last_gain = np.diff(progress[-3:])
    return last_gain < 1e-9 or (
        last_gain < prev_gain and last_gain**2 / (prev_gain - last_gain) < tolerance
    )


def _iterate_until_converged(
    matrix: _Matrix, block: _Block, rank: int, tolerance: float, max_iterations: int
) -> _Block:
    progress = []
    is_ill_conditioned = block.lengths[0] > _MAX_CONDITION_NUMBER * block.lengths[-1]
    for _ in range(max_iterations):
        if is_ill_conditioned:
            # Orthonormalize between multiplications, or one very large cell would dominate the other components.
            block = matrix.multiply(matrix.multiply(block, times=1), times=1)
        else:
            block = matrix.multiply(block, times=2)
        squared_singular_values = block.lengths[:rank] ** (
            2 if is_ill_conditioned else 1
        )
        progress.append(np.log(squared_singular_values).mean())
        if _has_converged(progress, tolerance):
            return block
    raise ArithmeticError(
        f"the SVD is still improving after {max_iterations} iterations"
    )


def truncated_svd(
    cells: DataFrame,
    size: int,
    max_rank: int | None = None,
    seed: int = 42,
    tolerance: float = 0.005,
    max_iterations: int = 200,
) -> SVDFactors:
    """Compute the truncated SVD of an uncentred matrix given as distinct (row, column, value) cells.

    Vectors are zero-padded to ``size`` entries and use at most ``max_rank`` components. Iteration
    stops once the squared singular values are estimated to be, on average, within ``tolerance``
    of their limits. Raises ArithmeticError if that takes more than ``max_iterations``.
    """
    ship_package(cells.sparkSession)
    rank = size if max_rank is None else min(size, max_rank)
    with _Matrix(cells) as matrix:
        if rank < 1 or not matrix.n_ids["row"]:
            empty_df = matrix.cells.filter("false").selectExpr(
                "row AS id", "array(value) AS vector"
            )
            return SVDFactors(empty_df, empty_df, np.zeros(0), 0, 0)

        width = rank + _N_OVERSAMPLES
        random_exprs = (
            f"xxhash64({seed}L, {i}, row) * {2.0**-63}D" for i in range(width)
        )
        block = _Block.store(_sum_by(matrix.cells, "column", random_exprs), "column")
        # A rank-deficient block already spans the matrix's row space, so it needs no iteration.
        if len(block.lengths) == width:
            block = _iterate_until_converged(
                matrix, block, rank, tolerance, max_iterations
            )
        projection = matrix.multiply(block, times=1)

    rank = min(rank, len(projection.lengths))
    top_components = np.pad(projection.axes[:, :rank], ((0, 0), (0, size - rank)))
    row_factors = _multiply_dense(projection.table, top_components)
    column_factors = block.basis(top_components)
    return SVDFactors(
        row_factors,
        column_factors,
        projection.lengths[:rank],
        matrix.n_ids["row"],
        matrix.n_ids["column"],
    )
