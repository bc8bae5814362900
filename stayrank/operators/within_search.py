"""Features that compare a hotel with the others shown in the same search."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.expressions import (
    with_expressions,
    finite,
    highest_first,
    lowest_first,
)
from stayrank.operators.groups import (
    WHOLE_GROUP_FRAME,
    Groups,
    add_group_aggregates,
    add_row_numbers,
    add_running_totals,
    window_clause,
)
from stayrank.operators.joins import join_lookup
from stayrank.operators.quantiles import unpivot_to_series
from stayrank.sources.storage import checkpoint

# Composite search key for unioned logs. srch_id is first because fast sorts need a high-cardinality leading key.
STACKED_SEARCH_KEYS = ("srch_id", "log_name")

# Columns to rank hotels by, each mapped to the sort order that puts the best value first.
RANKED_MEASURES = {
    "price_usd": lowest_first,
    "prop_starrating": highest_first,
    "prop_review_score": highest_first,
    "prop_location_score1": highest_first,
}

# Columns to compare with their per-search mean.
CENTRED_MEASURES = ("price_usd", "prop_starrating", "prop_review_score")


def _add_ranks_by_window(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add average ranks as the midpoint of ``rank()`` and the running row count including ties."""
    exprs = {}
    for name in measures:
        order = [RANKED_MEASURES[name](name)]
        exprs[f"{name}_rank"] = (
            f"(rank() {window_clause(keys, order)} + count(*) {window_clause(keys, order)}) / 2"
        )
        exprs[f"_n_{name}"] = (
            f"count({name}) {window_clause(keys, order, WHOLE_GROUP_FRAME)}"
        )
    return with_expressions(df, exprs)


def _add_ranks_by_value_counts(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Rank distinct values instead of rows, so that even heavily repeated values are spread across tasks."""
    sort_exprs = [RANKED_MEASURES[name](name) for name in measures]
    value_counts = unpivot_to_series(df, map(finite, sort_exprs), *keys).groupBy(
        *keys, "series", "value"
    )
    value_counts = checkpoint(value_counts.agg(F.expr("count(*) AS tied")))
    series_groups = Groups.of(value_counts, [*keys, "series"])
    cum_counts = add_running_totals(
        value_counts, series_groups, ["value"], {"last_place": "tied"}
    )
    cum_counts = checkpoint(
        add_group_aggregates(
            cum_counts, series_groups, {"n": "sum(tied)"}, source=value_counts
        )
    )
    for i, (name, sort_expr) in enumerate(zip(measures, sort_exprs)):
        ranks = cum_counts.filter(f"series = {i}").selectExpr(
            *keys,
            "value AS _value",
            f"last_place - (tied - 1) / 2 AS {name}_rank",
            f"n AS _n_{name}",
        )
        df = join_lookup(
            with_expressions(df, {"_value": sort_expr}),
            ranks,
            [*keys, "_value"],
            series_groups.n_rows,
        ).drop("_value")
    return df


def add_measure_ranks(
    df: DataFrame,
    search_groups: Groups,
    measures: Sequence[str] = tuple(RANKED_MEASURES),
) -> DataFrame:
    """Add ``<measure>_rank`` for each measure present, and ``price_pct_rank`` if ``price_usd`` is among them.

    Ties get their average rank and null values get a null rank.
    """
    measures = [name for name in measures if name in df.columns]
    if not measures:
        return df

    def add_ranks(subset_df: DataFrame, groups: Groups) -> DataFrame:
        return (
            _add_ranks_by_value_counts
            if groups.oversized_rows
            else _add_ranks_by_window
        )(subset_df, groups.keys, measures)

    rank_exprs = {
        f"{name}_rank": f"if({name} IS NULL, NULL, {name}_rank)" for name in measures
    }
    if "price_usd" in measures:
        rank_exprs["price_pct_rank"] = (
            "if(price_usd IS NULL, NULL, price_usd_rank / _n_price_usd)"
        )
    return with_expressions(search_groups.separately(df, add_ranks), rank_exprs).drop(
        *(f"_n_{name}" for name in measures)
    )


def add_deviations(
    df: DataFrame, search_groups: Groups, measures: Sequence[str] = CENTRED_MEASURES
) -> DataFrame:
    """Add each measure's ``_diff`` from the per-search mean, ``_zscore`` and ``_zscore_guarded``.

    The z-scores differ only when all values in a search are equal: ``_zscore`` is null and
    ``_zscore_guarded`` is 0. That case is detected by comparing min and max, since floating-point
    error can make the mean differ slightly from the constant value.
    """
    aggregates, features = {}, {}
    for name in measures:
        aggregates.update(
            {
                f"_{func}_{name}": f"{func}({name})"
                for func in ("avg", "std", "min", "max")
            }
        )
        is_constant = f"_min_{name} = _max_{name} AND {name} IS NOT NULL"
        diff = f"{name} - _avg_{name}"
        zscore = finite(f"try_divide({diff}, _std_{name})")
        features[f"{name}_diff"] = f"if({is_constant}, 0D, {finite(diff)})"
        features[f"{name}_zscore"] = f"if({is_constant}, NULL, {zscore})"
        features[f"{name}_zscore_guarded"] = (
            f"if({is_constant} AND _std_{name} IS NOT NULL, 0D, {zscore})"
        )
    df = search_groups.separately(
        df, partial(add_group_aggregates, aggregates=aggregates)
    )
    return with_expressions(df, features).drop(*aggregates)


def ranking_sort_keys(score_col: str, tiebreaker: str = "row_id") -> list[str]:
    """Return sort keys for search results: score descending with nulls last, then ``tiebreaker`` ascending."""
    return [highest_first(score_col), tiebreaker]


def add_result_rank(
    df: DataFrame,
    search_groups: Groups,
    score_col: str = "score",
    tiebreaker: str = "row_id",
) -> DataFrame:
    """Add ``rank_in_search``, starting at 1 for the highest-scoring hotel in each search."""
    ranked_df = add_row_numbers(
        df, search_groups, ranking_sort_keys(score_col, tiebreaker), "rank_in_search"
    )
    return with_expressions(ranked_df, {"rank_in_search": "int(rank_in_search)"})
