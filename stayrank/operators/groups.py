"""Exact, skew-safe per-group analytics that never process a large group in a single task.

A window function sends each group to one task. That is the cheapest plan for searches of a few dozen
rows, but it fails when a hot key holds a large fraction of the table. ``Groups.of`` computes group sizes
first. The functions here then use plain windows if all groups are small, and otherwise pre-aggregate or
range-partition the oversized groups into ordered slices and merge the per-slice results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.functions.expressions import with_expressions, to_aliased_columns, quoted
from stayrank.operators.joins import (
    broadcast_if_small,
    join_lookup,
    get_max_broadcast_values,
)
from stayrank.operators.quantiles import compute_order_statistics
from stayrank.sources.storage import checkpoint

MAX_GROUP_ROWS_SETTING = "spark.stayrank.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000

WHOLE_GROUP_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 20
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 10_000, 4_000_000
_SORTED_TASK_ROWS = 250_000


def _get_max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class Groups:
    """Group size statistics for a DataFrame, identifying oversized groups (more than ``limit`` rows).

    They remain valid for any DataFrame with the same rows or a subset, so compute them on the cheapest one.
    Keys must not be null.
    """

    keys: tuple[str, ...]
    limit: int
    n_rows: int
    oversized_rows: int = 0
    sizes: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str] = (), limit: float = math.inf
    ) -> "Groups":
        """Compute group size statistics for ``df``. Without keys, all rows form one group."""
        limit = min(limit, _get_max_group_rows(df.sparkSession))
        sizes_df = df.groupBy(*keys).agg(F.expr("count(*) AS group_rows"))
        is_oversized = f"group_rows > {limit}"
        n_rows, oversized_rows, n_oversized = sizes_df.selectExpr(
            "coalesce(sum(group_rows), 0)",
            f"coalesce(sum(group_rows) FILTER (WHERE {is_oversized}), 0)",
            f"count_if({is_oversized})",
        ).first()
        if not n_oversized or not keys:
            return cls(tuple(keys), limit, n_rows, oversized_rows)
        sizes_df = broadcast_if_small(
            checkpoint(sizes_df.filter(is_oversized)),
            n_oversized * len(sizes_df.columns),
        )
        return cls(tuple(keys), limit, n_rows, oversized_rows, sizes_df)

    def together(self, df: DataFrame) -> DataFrame:
        """Repartition by the group keys if no group is oversized, so that several windows share one shuffle."""
        return (
            df
            if self.oversized_rows
            else partition_for_sorting(df, self.keys, self.n_rows)
        )

    def oversized(self, df: DataFrame) -> DataFrame:
        """Return the rows of oversized groups. Requires at least one such group."""
        return (
            df if self.oversized_rows == self.n_rows else self._filter(df, "left_semi")
        )

    def separately(
        self, df: DataFrame, operator: Callable[[DataFrame, "Groups"], DataFrame]
    ) -> DataFrame:
        """Apply ``operator`` to regular and oversized groups separately, so each uses its best plan."""
        if self.oversized_rows in (0, self.n_rows):
            return operator(df, self)
        regular_groups = Groups(
            self.keys, self.limit, self.n_rows - self.oversized_rows
        )
        oversized_df = operator(
            self.oversized(df), replace(self, n_rows=self.oversized_rows)
        )
        return operator(self._filter(df, "left_anti"), regular_groups).unionByName(
            oversized_df
        )

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self.sizes, list(self.keys), how).selectExpr(
            *map(quoted, df.columns)
        )


def choose_num_partitions(
    spark: SparkSession, n_rows: int, min_task_rows: int = _MIN_TASK_ROWS
) -> int:
    """Choose a partition count for an iterative job, using all cores unless tasks would be too small."""
    parallelism = min(
        math.ceil(n_rows / min_task_rows), spark.sparkContext.defaultParallelism
    )
    return max(1, parallelism, math.ceil(n_rows / _MAX_TASK_ROWS))


def deterministic_num_partitions(n_rows: int) -> int:
    """Return a partition count based only on the row count, for jobs whose result depends on partitioning."""
    return max(
        1,
        math.ceil(math.sqrt(n_rows / _MIN_TASK_ROWS)),
        math.ceil(n_rows / _MAX_TASK_ROWS),
    )


def partition_for_sorting(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``n_rows`` so that each task can sort in memory.

    By default, Spark sizes partitions by compressed bytes and caps their number at a fixed value.
    """
    if n_rows <= _SORTED_TASK_ROWS:
        return df.repartition(*keys)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        n_cores * math.ceil(n_rows / (n_cores * _SORTED_TASK_ROWS)), *keys
    )


def repartition_to_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work, if the input has fewer splits than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        len(df.inputFiles()) < n_cores and df.rdd.getNumPartitions() < n_cores
    )
    return df.repartition(n_cores, key) if needs_repartition else df


def window_clause(
    keys: Sequence[str], order: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a SQL ``OVER`` clause."""
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_by = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def _select_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    non_key_cols = ", ".join(quoted(name) for name in df.columns if name not in keys)
    selected_row = F.expr(
        f"{agg_func}(struct({non_key_cols}), struct({', '.join(order)})) AS _row"
    )
    return df.groupBy(*keys).agg(selected_row).select(*keys, "_row.*")


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, using partial aggregation before the shuffle."""
    return _select_row_per_group(df, keys, order, "min_by")


def last_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, using partial aggregation before the shuffle."""
    return _select_row_per_group(df, keys, order, "max_by")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: int, name: str
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in column ``name``.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so a group of any
    size contributes at most ``count`` rows per input partition.
    """
    return with_expressions(
        df, {name: f"row_number() {window_clause(keys, order)}"}
    ).filter(f"{name} <= {count}")


def add_group_aggregates(
    df: DataFrame,
    groups: Groups,
    aggregates: Mapping[str, str],
    subgroup_keys: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Add aggregates over each row's group, optionally subdivided by ``subgroup_keys``.

    If any group is oversized, the aggregates are precomputed and joined back. In that case they are
    computed from ``source`` if given, which must be a cheaper DataFrame with the same rows.
    """
    keys = [*groups.keys, *subgroup_keys]
    if not groups.oversized_rows:
        return with_expressions(
            df,
            {name: f"{sql} {window_clause(keys)}" for name, sql in aggregates.items()},
        )
    aggregates_df = checkpoint(
        (df if source is None else source)
        .groupBy(*keys)
        .agg(*to_aliased_columns(aggregates))
    )
    return join_lookup(df, aggregates_df, keys, aggregates_df.count())


def _find_hot_keys(df: DataFrame, key: str, max_keys: int) -> tuple[DataFrame, int]:
    """Return up to ``max_keys`` of the most frequent ``key`` values and the number of rows with any other value."""
    counts_df = checkpoint(df.groupBy(key).agg(F.expr("-count(*) AS _rarity")))
    n_keys, order_stats = compute_order_statistics(
        counts_df, ["_rarity"], lambda _: [max_keys], "bigint"
    )["_rarity"]
    if n_keys <= max_keys:
        return counts_df.select(key), 0
    is_cold = F.col("_rarity") >= order_stats[max_keys]
    return (
        counts_df.filter(~is_cold).select(key),
        counts_df.filter(is_cold).selectExpr("-sum(_rarity)").first()[0],
    )


def partition_with_lookups(
    df: DataFrame,
    groups: Groups,
    tables: Mapping[str, DataFrame],
    array_values: int = 0,
) -> DataFrame:
    """Repartition by group and join each lookup in ``tables`` on its own key. No group may be oversized.

    Hot keys, as many as fit in a broadcast, are broadcast-joined after the shuffle. For the remaining keys,
    only the distinct (group, key) pairs are joined. Their matches are unioned into the same shuffle as the
    input and propagated with a window, so wide rows are shuffled once and hot keys cause no skew.
    ``array_values`` is the number of array elements per lookup row.
    """
    combined_df = with_expressions(df, {"_is_row": "true"})
    hot_lookups = {}
    for key, lookup_df in tables.items():
        max_keys = get_max_broadcast_values(lookup_df) // (
            len(lookup_df.columns) + array_values
        )
        hot_keys_df, n_cold_rows = _find_hot_keys(df, key, max(max_keys, 0))
        groups = replace(groups, n_rows=groups.n_rows + n_cold_rows)
        packed_df = lookup_df.select(
            key, F.struct(*lookup_df.drop(key).columns).alias(f"_by_{key}")
        )
        hot_lookups[key] = packed_df.join(
            F.broadcast(hot_keys_df), key, "left_semi"
        ).toDF(key, f"_sent_{key}")
        cold_pairs_df = (
            df.select(*groups.keys, key)
            .join(F.broadcast(hot_keys_df), key, "left_anti")
            .distinct()
        )
        combined_df = combined_df.unionByName(
            join_lookup(cold_pairs_df, packed_df, key), allowMissingColumns=True
        )
    fill_exprs = {
        f"_by_{key}": f"first(_by_{key}, true) {window_clause([*groups.keys, key])}"
        for key in tables
    }
    enriched_df = with_expressions(groups.together(combined_df), fill_exprs).filter(
        "_is_row"
    )
    for key, lookup_df in hot_lookups.items():
        enriched_df = enriched_df.join(F.broadcast(lookup_df), key, "left")
    enriched_df = with_expressions(
        enriched_df,
        {f"_by_{key}": f"coalesce(_sent_{key}, _by_{key})" for key in tables},
    )
    return enriched_df.selectExpr(
        *map(quoted, df.columns), *(f"{name}.*" for name in fill_exprs)
    )


def _slice_oversized_groups(
    df: DataFrame, groups: Groups, order: Sequence[str]
) -> DataFrame:
    """Add a ``_slice`` id that is non-decreasing in ``order`` and splits oversized groups evenly.

    Slice boundaries come from a bounded sample of the sort keys. They affect only load balance, not results.
    """
    fields = ", ".join(
        f"{sql} AS key{i}" for i, sql in enumerate([*groups.keys, *order])
    )
    keyed_df = with_expressions(df, {"_key": f"struct({fields})"})
    target_slices = math.ceil(
        groups.oversized_rows / _get_max_group_rows(df.sparkSession)
    )
    n_slices = min(
        max(target_slices, df.sparkSession.sparkContext.defaultParallelism), _MAX_SLICES
    )
    fraction = min(1.0, n_slices * _SAMPLES_PER_SLICE / groups.oversized_rows)
    stride = max(1, round(fraction * groups.oversized_rows / n_slices))
    sample_df = (
        groups.oversized(keyed_df).select("_key").sample(fraction=fraction, seed=0)
    )
    boundaries_df = sample_df.selectExpr(
        f"filter(sort_array(collect_list(_key)), (key, i) -> (i + 1) % {stride} = 0) AS cuts"
    )
    boundaries_json, n_boundaries = boundaries_df.selectExpr(
        "to_json(cuts)", "size(cuts)"
    ).first()
    boundaries = F.from_json(
        F.lit(boundaries_json), boundaries_df.schema["cuts"].dataType
    )
    keyed_df = keyed_df.withColumn("_slice", F.lit(0))
    for bit in reversed(range(n_boundaries.bit_length())):
        candidate_slice = F.expr(f"_slice + {2**bit}")
        reaches_boundary = F.try_element_at(boundaries, candidate_slice) <= F.col(
            "_key"
        )
        keyed_df = keyed_df.withColumn(
            "_slice",
            F.when(reaches_boundary, candidate_slice).otherwise(F.col("_slice")),
        )
    return checkpoint(keyed_df.drop("_key"))


def _join_carryover(
    sliced_df: DataFrame, carryover_df: DataFrame, slice_keys: list[str]
) -> DataFrame:
    """Join carryover from earlier slices. It arises only at boundaries, so ``_MAX_SLICES`` bounds the broadcast."""
    carryover_cols = carryover_df.columns[len(slice_keys) :]
    joined_df = sliced_df.join(
        F.broadcast(carryover_df.dropna(how="all", subset=carryover_cols)),
        slice_keys,
        "left",
    )
    return joined_df.selectExpr(*map(quoted, sliced_df.columns), *carryover_cols)


def add_running_totals(
    df: DataFrame, groups: Groups, order: Sequence[str], value_exprs: Mapping[str, str]
) -> DataFrame:
    """Add a per-group cumulative sum of each of ``value_exprs``, including the current row.

    ``order`` must list ascending sort keys with no ties within a group.
    """
    running_frame = "ROWS UNBOUNDED PRECEDING"
    if not groups.oversized_rows:
        window = window_clause(groups.keys, order, running_frame)
        return with_expressions(
            df, {name: f"sum({sql}) {window}" for name, sql in value_exprs.items()}
        )

    sliced_df = _slice_oversized_groups(df, groups, order)
    slice_keys = [*groups.keys, "_slice"]
    sum_exprs = {name: f"sum({sql})" for name, sql in value_exprs.items()}
    preceding_window = window_clause(
        groups.keys, ["_slice"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    carryover_exprs = {
        f"_before_{name}": f"sum({name}) {preceding_window}" for name in value_exprs
    }
    slice_totals_df = (
        groups.oversized(sliced_df)
        .groupBy(*slice_keys)
        .agg(*to_aliased_columns(sum_exprs))
    )
    joined_df = _join_carryover(
        sliced_df,
        slice_totals_df.select(*slice_keys, *to_aliased_columns(carryover_exprs)),
        slice_keys,
    )
    window = window_clause(slice_keys, order, running_frame)
    total_exprs = {
        name: f"coalesce(_before_{name}, 0) + {sql} {window}"
        for name, sql in sum_exprs.items()
    }
    return with_expressions(joined_df, total_exprs).drop("_slice", *carryover_exprs)


def add_row_numbers(
    df: DataFrame, groups: Groups, order: Sequence[str], name: str
) -> DataFrame:
    """Add 64-bit row numbers within each group, starting at 1 and sorted by ``order``."""
    return add_running_totals(df, groups, order, {name: "1"})


def add_previous_value(
    df: DataFrame, groups: Groups, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the previous row's ``value`` within each group (``lag``), or null for the first row."""
    if not groups.oversized_rows:
        return with_expressions(
            df, {name: f"lag({value}) {window_clause(groups.keys, order)}"}
        )

    sliced_df = _slice_oversized_groups(df, groups, order)
    slice_keys = [*groups.keys, "_slice"]
    last_value = F.expr(f"max_by({value}, struct({', '.join(order)})) AS _last")
    last_values_df = groups.oversized(sliced_df).groupBy(*slice_keys).agg(last_value)
    carryover_df = last_values_df.selectExpr(
        *slice_keys, f"lag(_last) {window_clause(groups.keys, ['_slice'])} AS _carried"
    )
    window = window_clause(slice_keys, order)
    lag_expr = f"if(row_number() {window} = 1, _carried, lag({value}) {window})"
    return with_expressions(
        _join_carryover(sliced_df, carryover_df, slice_keys), {name: lag_expr}
    ).drop("_slice", "_carried")
