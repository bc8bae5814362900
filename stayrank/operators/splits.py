"""Train/validation splits and row ordering for training, always keeping a search's rows together."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.expressions import with_expressions
from stayrank.operators.groups import Groups, add_running_totals
from stayrank.operators.quantiles import find_cutoff_value
from stayrank.sources.storage import checkpoint

SEED = 42
VALID_SHARE = 0.2


def add_stable_fold(
    log_df: DataFrame, share: float = VALID_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column: 'valid' for approximately ``share`` of the searches and 'train' for the rest.

    The fold depends only on a seeded MD5 hash of the search id, so any engine can reproduce it,
    it needs no shuffle, and no search changes folds as the log grows.
    """
    hash_expr = f"left(md5(concat('{seed}:', string(srch_id))), 8)"
    return with_expressions(
        log_df,
        {
            "fold": f"if({hash_expr} <= '{math.ceil(share * 2**32) - 1:08x}', 'valid', 'train')"
        },
    )


def add_exact_fold(
    log_df: DataFrame, share: float = VALID_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column: 'valid' for exactly ``share`` of the searches, rounded up.

    The searches with the lowest seeded hashes are held out. The hash is collision-free on 64-bit ids,
    so one threshold separates the folds and the log itself is neither shuffled nor joined.
    """
    hash_expr = f"xxhash64({seed}L, bigint(srch_id))"
    hashes_df = checkpoint(
        log_df.select("srch_id").distinct().selectExpr(f"{hash_expr} AS draw")
    )
    cutoff = find_cutoff_value(
        hashes_df,
        "draw",
        lambda n_searches: math.ceil(n_searches * Fraction(str(share))),
    )
    held_out = "false" if cutoff is None else f"{hash_expr} <= {cutoff}L"
    return with_expressions(log_df, {"fold": f"if({held_out}, 'valid', 'train')"})


_SPLIT_METHODS = {"stable": add_stable_fold, "exact": add_exact_fold}


@dataclass(frozen=True)
class Split:
    """Train/validation split configuration, using the 'stable' or the 'exact' method."""

    method: str = "stable"
    share: float = VALID_SHARE
    seed: int = SEED

    def __post_init__(self):
        if self.method not in _SPLIT_METHODS or not 0 <= self.share <= 1:
            raise ValueError(
                f"a split needs a method out of {', '.join(_SPLIT_METHODS)} and a share from 0 to 1"
            )

    @classmethod
    def parse(cls, spec: str) -> "Split":
        """Parse a ``method:share:seed`` string; trailing fields are optional."""
        return cls(
            *(
                convert(field)
                for convert, field in zip((str, float, int), spec.split(":", 2))
            )
        )

    def apply(self, log_df: DataFrame) -> DataFrame:
        """Add the ``fold`` column using the configured method."""
        return _SPLIT_METHODS[self.method](log_df, self.share, self.seed)


def split_train_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the 'train' and 'valid' folds as separate DataFrames."""
    return df.filter("fold = 'train'"), df.filter("fold = 'valid'")


def count_rows_per_search(log_df: DataFrame) -> DataFrame:
    """Return the row count of each search."""
    return log_df.groupBy("srch_id").agg(F.expr("count(*) AS n_rows"))


def order_by_search(log_df: DataFrame) -> DataFrame:
    """Range-partition and sort the log so that each search's rows are contiguous."""
    return log_df.orderBy("srch_id", "row_id")


def compute_search_layout(log_df: DataFrame) -> DataFrame:
    """Return each search's row count, group index and start offset in ``order_by_search(log_df)``."""
    sizes_df = checkpoint(count_rows_per_search(log_df))
    running_total_exprs = {"searches_so_far": "1", "rows_so_far": "n_rows"}
    return add_running_totals(
        sizes_df, Groups.of(sizes_df), ["srch_id"], running_total_exprs
    ).selectExpr(
        "srch_id",
        "n_rows",
        "searches_so_far - 1 AS group_index",
        "rows_so_far - n_rows AS first_offset",
    )
