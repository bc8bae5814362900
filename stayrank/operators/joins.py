"""Skew-tolerant many-to-one joins for lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.expressions import quoted

# At eight bytes per value, the default allows a 64 MB broadcast.
MAX_BROADCAST_VALUES_SETTING = "spark.stayrank.maxBroadcastValues"
DEFAULT_MAX_BROADCAST_VALUES = 8_000_000


def get_max_broadcast_values(df: DataFrame) -> int:
    """Return the session's broadcast threshold as a number of values (rows times columns)."""
    return int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_VALUES_SETTING, str(DEFAULT_MAX_BROADCAST_VALUES)
        )
    )


def can_broadcast(df: DataFrame, n_values: int | None) -> bool:
    """Return whether ``n_values``, an upper bound on rows times columns, is within the broadcast threshold."""
    return n_values is not None and n_values <= get_max_broadcast_values(df)


def broadcast_if_small(df: DataFrame, n_values: int | None = None) -> DataFrame:
    """Add a broadcast or rebalance hint to the smaller side of a join.

    ``n_values`` is a guaranteed upper bound on rows times columns, if known. Without a small enough
    bound the join shuffles, and adaptive query execution splits skewed partitions. It does so only
    if both sides come directly from a shuffle. The output of a ``groupBy`` on the join keys does
    not, so the rebalance hint adds one.
    """
    return F.broadcast(df) if can_broadcast(df, n_values) else df.hint("rebalance")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    max_rows: int | None = None,
    width: int | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one row per join key; unmatched rows get nulls.

    ``max_rows`` is a measured upper bound on the row count of ``lookup_df``, and ``width`` is the
    number of values per row if it has array columns.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    n_values = (
        None if max_rows is None else max_rows * (width or len(lookup_df.columns))
    )
    joined_df = df.join(broadcast_if_small(lookup_df, n_values), keys, "left")
    return joined_df.selectExpr(
        *map(quoted, dict.fromkeys([*df.columns, *lookup_df.columns]))
    )
