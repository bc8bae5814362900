"""Aggregates over an upsert table, maintained incrementally with per-batch deltas instead of recomputed."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayrank.functions.expressions import with_expressions, to_aliased_columns
from stayrank.sources.storage import (
    VersionStore,
    checkpoint,
    size_in_bytes,
    write_table,
)
from stayrank.streaming.tables import UpsertTable, worth_compacting

# Totals up to this size are republished after every batch.
_SMALL_TOTALS_BYTES = 64 << 20


@dataclass(frozen=True)
class AggregationSpec:
    """Additive aggregates grouped by ``keys``: integer aggregates in ``counts`` and double values in ``sums``.

    All may reference the ``derived`` columns, and ``counts`` must include a row count. Each double is stored
    as a decimal multiple of a power of 10 ** 10, its magnitude *band*. Retracting a value therefore cancels
    exactly, and extreme values never affect the precision of ordinary ones.
    """

    keys: Sequence[str]
    counts: Mapping[str, str]
    sums: Mapping[str, str]
    derived: Mapping[str, str]

    def of(self, df: DataFrame, sign: int = 1) -> DataFrame:
        """Return partial aggregates of ``df`` by key and band, negated if ``sign`` is -1. Counts go in band 0."""
        band_exprs = {
            f"_band_{name}": f"coalesce(floor((log10(abs({name})) + 2) / 10), 0)"
            for name in self.sums
        }
        df = with_expressions(
            with_expressions(with_expressions(df, self.derived), self.sums), band_exprs
        )
        df = with_expressions(
            df,
            {
                "band": f"explode(array_distinct(array({', '.join(['0L', *band_exprs])})))"
            },
        )
        agg_exprs = {
            name: f"coalesce({sql} FILTER (WHERE band = 0), 0)"
            for name, sql in self.counts.items()
        }
        for name in self.sums:
            scaled_expr = f"if(band = _band_{name}, coalesce({name}, 0D) / pow(1e5, band) / pow(1e5, band), 0D)"
            agg_exprs[name] = f"sum(CAST({scaled_expr} AS decimal(28, 18)))"
        signed_exprs = {
            name: sql if sign > 0 else f"-{sql}" for name, sql in agg_exprs.items()
        }
        return df.groupBy(*self.keys, "band").agg(*to_aliased_columns(signed_exprs))

    def folded(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key and band, dropping rows whose totals are all zero."""
        agg_exprs = {name: f"sum({name})" for name in (*self.counts, *self.sums)}
        totals_df = partials_df.groupBy(*self.keys, "band").agg(
            *to_aliased_columns(agg_exprs)
        )
        return totals_df.filter(" OR ".join(f"{name} != 0" for name in agg_exprs))

    def values(self, merged_df: DataFrame) -> DataFrame:
        """Combine the bands into one row per key, converting the sums back to doubles."""
        sum_exprs = {
            name: f"sum(double({name}) * pow(1e5, band) * pow(1e5, band))"
            for name in self.sums
        }
        return merged_df.groupBy(*self.keys).agg(
            *to_aliased_columns(
                {name: f"sum({name})" for name in self.counts} | sum_exprs
            )
        )


class IncrementalSummary:
    """An incrementally maintained, materialized summary of an ``UpsertTable``.

    The ``totals`` must be additive across distinct values of the key columns in ``scope``. ``finish``
    transforms them into the output table. Each batch appends only a delta to the totals. Deltas are merged
    and the output is published immediately while the totals are small, and otherwise once enough accumulate.
    """

    def __init__(
        self,
        table: UpsertTable,
        root: str,
        totals: AggregationSpec,
        finish: Callable[[DataFrame], DataFrame],
        scope: Sequence[str] | None = None,
    ):
        self.rows = table
        self._spark = table.spark
        self._scope = scope or table.keys
        self._totals, self._finish = totals, finish
        self._published = VersionStore(table.spark, root)
        self._corrections = VersionStore(table.spark, f"{root}_corrections")

    def _latest(self) -> tuple[int, list[str]]:
        """Return the last processed batch id, and the paths of the published totals and any later deltas."""
        published = self._published.committed()
        paths_by_batch = {max(published): f"{published[max(published)]}/totals"}
        paths_by_batch |= {
            batch_id: path
            for batch_id, path in self._corrections.committed().items()
            if batch_id > max(published)
        }
        return max(paths_by_batch), list(paths_by_batch.values())

    def _folded(self, paths: Sequence[str]) -> DataFrame:
        return self._totals.folded(self._spark.read.parquet(*paths))

    def _publish(self, merged_df: DataFrame, batch_id: int) -> None:
        previous_batch_id = max(self._published.committed(), default=0)
        with self._published.writing(batch_id) as version_dir:
            totals_df = self._totals.values(
                write_table(merged_df, f"{version_dir}/totals")
            )
            self._finish(totals_df).write.parquet(f"{version_dir}/summary")
        self._published.retire(before=previous_batch_id)
        self._corrections.retire(before=previous_batch_id + 1)

    def _correction(self, batch_id: int) -> DataFrame:
        """Return the delta for rows changed after ``batch_id``: their current aggregates minus their previous ones."""
        changed_keys_df = (
            self.rows.changes_after(batch_id).select(*self._scope).distinct()
        )
        versions_df = checkpoint(self.rows.versions_of(changed_keys_df))
        retractions_df = self._totals.of(
            self.rows.current(versions_df.filter(f"_batch <= {batch_id}")), sign=-1
        )
        return self._totals.folded(
            self._totals.of(self.rows.current(versions_df)).union(retractions_df)
        )

    def refresh(self) -> None:
        """Update the totals with every batch merged into the table, including those from an interrupted run."""
        batch_id = self.rows.last_batch()
        if not self._published.committed():
            self._publish(self._totals.of(self.rows.read()), batch_id)
        last_processed_id, paths = self._latest()
        if last_processed_id == batch_id:
            return
        published_size, *delta_sizes = (
            size_in_bytes(self._spark, path) for path in paths
        )
        if published_size <= _SMALL_TOTALS_BYTES or worth_compacting(
            published_size, delta_sizes
        ):
            self._publish(
                self._totals.folded(
                    self._spark.read.parquet(*paths).union(
                        self._correction(last_processed_id)
                    )
                ),
                batch_id,
            )
        else:
            with self._corrections.writing(batch_id) as delta_dir:
                self._correction(last_processed_id).write.parquet(delta_dir)

    def publish(self) -> None:
        """Merge any pending deltas and publish the summary, regardless of its size."""
        self.refresh()
        batch_id, paths = self._latest()
        if paths[1:]:
            self._publish(self._folded(paths), batch_id)

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of rows and update the totals."""
        self.rows.merge(batch_df)
        self.refresh()
        self.rows.compact_if_due()

    def read(self) -> DataFrame:
        """Return the summary as of the last batch, including unpublished deltas."""
        _, paths = self._latest()
        if paths[1:]:
            return self._finish(self._totals.values(self._folded(paths)))
        return self._spark.read.parquet(f"{self._published.latest()}/summary")
