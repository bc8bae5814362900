"""Exact quantiles without sorting the data or collecting a column in one task.

Spark's ``percentile`` holds every distinct value in a single aggregation buffer. Here each pass
counts values in a bounded number of ordered buckets, and the next pass refines only the buckets
that contain a target rank. Discrete columns finish in one pass, prices in two, and each further
pass narrows the range by another factor of 4,096.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.expressions import to_aliased_columns, quoted

_BUCKETS_PER_DOUBLING = 64
_BUCKETS_PER_RANGE = 4096


@dataclass(frozen=True)
class _ValueRange:
    """An inclusive range of a column's values; ``below`` is the number of values less than ``low``."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    below: int = 0


def unpivot_to_series(
    df: DataFrame, value_exprs: Iterable[str], *extra_exprs: str
) -> DataFrame:
    """Unpivot ``value_exprs`` into (series, value) rows, dropping nulls; ``series`` is the 0-based expression index."""
    long_df = df.selectExpr(
        f"posexplode(array({', '.join(value_exprs)})) AS (series, value)", *extra_exprs
    )
    return long_df.filter("value IS NOT NULL")


def _log_bucket_expr(value_expr: str, buckets_per_doubling: int) -> str:
    """Return SQL for a bucket index on a signed logarithmic scale, non-decreasing in ``value_expr``."""
    magnitude = f"floor(ln(abs(double({value_expr}))) * {buckets_per_doubling / math.log(2)}D + {1075 * buckets_per_doubling + 0.5}D)"
    return f"if({value_expr} = 0, 0L, if({value_expr} < 0, -1, 1) * {magnitude})"


def _compute_histograms(
    df: DataFrame, value_exprs: Sequence[str], bucket_expr: str, weight: str
) -> list[list[dict]]:
    """Return one histogram per expression: the total weight, min and max of each bucket, in ascending order."""
    grouped = unpivot_to_series(df, value_exprs, f"{weight} AS weight").groupBy(
        "series", F.expr(f"{bucket_expr} AS bucket")
    )
    buckets_df = grouped.agg(
        *to_aliased_columns(
            {"weight": "sum(weight)", "low": "min(value)", "high": "max(value)"}
        )
    )
    histograms = [[] for _ in value_exprs]
    for bucket in buckets_df.toArrow().sort_by("bucket").to_pylist():
        histograms[bucket["series"]].append(bucket)
    return histograms


def _compute_range_histograms(
    df: DataFrame, ranges: Sequence[_ValueRange], dtype: str, weight: str
) -> list[list[dict]]:
    lows = [f"{dtype}('{value_range.low!r}')" for value_range in ranges]
    highs = [f"{dtype}('{value_range.high!r}')" for value_range in ranges]
    values = [f"{dtype}({quoted(value_range.column)})" for value_range in ranges]
    in_range_exprs = [
        f"if({x} >= {low} AND {x} <= {high}, {x}, NULL)"
        for x, low, high in zip(values, lows, highs)
    ]
    low, high = (f"array({', '.join(bounds)})[series]" for bounds in (lows, highs))
    return _compute_histograms(
        df,
        in_range_exprs,
        f"floor((value - {low}) / ({high} - {low}) * {_BUCKETS_PER_RANGE})",
        weight,
    )


def compute_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int], Iterable[int]],
    dtype: str = "double",
    weight: str = "1",
) -> dict[str, tuple[int, dict[int, float]]]:
    """Return each column's non-null count n and its values at the 0-based ranks ``get_ranks(n)``.

    Values must be finite doubles or 64-bit integers, depending on ``dtype``. Each row counts ``weight`` times.
    """
    value_exprs = [f"{dtype}({quoted(name)})" for name in columns]
    histograms = _compute_histograms(
        df, value_exprs, _log_bucket_expr("value", _BUCKETS_PER_DOUBLING), weight
    )
    counts = {
        name: sum(bucket["weight"] for bucket in buckets)
        for name, buckets in zip(columns, histograms)
    }
    pending_ranks = {name: set(get_ranks(count)) for name, count in counts.items()}
    order_stats = {name: {} for name in columns}
    ranges = [_ValueRange(name) for name in columns]
    while True:
        next_ranges = []
        for value_range, buckets in zip(ranges, histograms):
            target_ranks, start = pending_ranks[value_range.column], value_range.below
            for bucket in buckets:
                low = bucket["low"]
                high = bucket["high"]
                end = start + bucket["weight"]
                bucket_ranks = {rank for rank in target_ranks if start <= rank < end}
                resolved_ranks = (
                    bucket_ranks if low == high else bucket_ranks & {start, end - 1}
                )
                order_stats[value_range.column].update(
                    {rank: low if rank == start else high for rank in resolved_ranks}
                )
                target_ranks -= resolved_ranks
                if bucket_ranks - resolved_ranks:
                    next_ranges.append(
                        _ValueRange(value_range.column, low, high, start)
                    )
                start = end
        if not next_ranges:
            return {name: (counts[name], order_stats[name]) for name in columns}
        ranges = next_ranges
        histograms = _compute_range_histograms(df, next_ranges, dtype, weight)


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    weight: str = "1",
) -> dict[str, list[float | None]]:
    """Compute linearly interpolated quantiles of several columns in shared passes, ignoring nulls."""

    def get_fractional_ranks(count: int) -> list[Fraction]:
        return [
            Fraction(str(probability)) * (count - 1) for probability in probabilities
        ]

    def get_adjacent_ranks(count: int) -> list[int]:
        return [
            round_fn(rank)
            for rank in get_fractional_ranks(count)
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(rank: Fraction, values_by_rank: dict[int, float]) -> float:
        low = Fraction(values_by_rank[math.floor(rank)])
        high = Fraction(values_by_rank[math.ceil(rank)])
        return float(low + (high - low) * (rank % 1))

    return {
        name: [
            interpolate(rank, values_by_rank) if count else None
            for rank in get_fractional_ranks(count)
        ]
        for name, (count, values_by_rank) in compute_order_statistics(
            df, columns, get_adjacent_ranks, weight=weight
        ).items()
    }


def quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Return the exact quantile of ``column`` at ``probability``."""
    return compute_quantiles(df, [column], [probability])[column][0]


def find_cutoff_value(
    df: DataFrame, column: str, get_limit: Callable[[int], int]
) -> int | None:
    """Return the largest of the ``get_limit(n)`` smallest of an integer column's n values, or None if none are selected."""
    order_stats = compute_order_statistics(
        df, [column], lambda count: [min(get_limit(count), count) - 1], "bigint"
    )
    return next(iter(order_stats[column][1].values()), None)
