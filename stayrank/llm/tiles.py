"""Split the pairwise comparisons of a group that is too large for one task into tiles of bounded size.

Each row has a ``flags`` bitmask, and two rows in a tile are compared only if they share no flag.
"""

import numpy as np
from pyspark.sql import DataFrame

_FIRST_BLOCK, _SECOND_BLOCK = 1, 2

# Callers may use this bit and higher ones for their own exclusion flags.
FIRST_FREE_FLAG = 4


def replicate_into_tiles(
    df: DataFrame, group_col: str, settled: str = "false"
) -> DataFrame:
    """Replicate rows into tiles so that every pair within a ``group_col`` group is compared in exactly one tile.

    Rows matching the SQL predicate ``settled`` are not compared with each other, so the cost is linear
    for a group with only a few unsettled rows. Requires ``node``, ``flags``, and the per-group counts
    ``open_blocks`` and ``settled_blocks``. Adds a ``tile`` column.
    """
    passthrough_cols = [
        name
        for name in df.columns
        if name not in ("flags", "open_blocks", "settled_blocks")
    ]
    hash_expr = f"xxhash64(node, {group_col})"
    block_expr = f"if({settled}, open_blocks + pmod({hash_expr}, settled_blocks), pmod({hash_expr}, open_blocks))"
    max_partner_expr = f"open_blocks - 1 + if({settled}, 0, settled_blocks)"
    side_flag_expr = f"CASE WHEN block < partner THEN {_FIRST_BLOCK} WHEN block > partner THEN {_SECOND_BLOCK} ELSE 0 END"
    return (
        df.filter("open_blocks > 0")
        .selectExpr(
            "*",
            f"{block_expr} AS block",
            f"explode(sequence(0, {max_partner_expr})) AS partner",
        )
        .selectExpr(
            *passthrough_cols,
            f"flags | {side_flag_expr} AS flags",
            "shiftleft(bigint(least(block, partner)), 32) + greatest(block, partner) AS tile",
        )
    )


def pairs_to_compare(flags: np.ndarray) -> np.ndarray:
    """Return an upper-triangular boolean mask of the pairs that share no flag."""
    unique_flags, inverse = np.unique(flags, return_inverse=True)
    return np.triu((unique_flags[:, None] & unique_flags == 0)[inverse][:, inverse], 1)
