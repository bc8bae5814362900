"""NDCG@5: the ranking quality of a search's top five results relative to the ideal ranking."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stayrank.functions.expressions import with_expressions, double, to_aliased_columns
from stayrank.functions.outcomes import (
    BOOKED,
    BOOKED_GAIN,
    CLICKED_GAIN,
    GAIN,
    LABELS,
    NDCG_DEPTH,
)
from stayrank.operators.groups import Groups, partition_for_sorting, top_n_per_group
from stayrank.operators.within_search import ranking_sort_keys

# Score expressions for the baseline rankings that a trained ranker should beat.
BASELINES = {
    "position": "-position_value",
    "cheapest_first": "-price_usd",
    "review": "prop_review_score",
    "location": "prop_location_score2",
}


def _sum_top_discounts(count_expr: str) -> str:
    """Return SQL for the sum of the discounts of the first ``count_expr`` ranks, capped at ``NDCG_DEPTH``."""
    discounts = (1 / math.log2(rank + 1) for rank in range(1, NDCG_DEPTH + 1))
    cumulative_sums = ", ".join(map(double, accumulate(discounts, initial=0.0)))
    return f"array({cumulative_sums})[int(least({count_expr}, {NDCG_DEPTH}))]"


# The ideal ranking is bookings, then clicks, so the ideal DCG can be computed from two counts without a sort.
IDEAL_DCG = (
    f"{BOOKED_GAIN - CLICKED_GAIN} * {_sum_top_discounts(f'count_if(relevance = {BOOKED})')}"
    f" + {CLICKED_GAIN} * {_sum_top_discounts('count_if(relevance > 0)')}"
)

# A search with no clicks or bookings scores 1, since every ranking of it is ideal.
NDCG = "if(ideal_dcg = 0, 1D, least(dcg / ideal_dcg, 1D))"


def compute_dcg(top_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute DCG per group from its top-ranked rows, which need ``relevance`` and a 1-based ``place``."""
    return top_df.groupBy(*keys).agg(F.expr(f"sum({GAIN} / log2(place + 1)) AS dcg"))


def ndcg_by_search(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    graded: DataFrame | None = None,
) -> DataFrame:
    """Compute the row count, DCG, ideal DCG and NDCG of each search from ``score`` and ``relevance``.

    ``scored_df`` may contain each search several times, with different values of ``group_cols``.
    In that case ``graded`` must contain each labelled row once; it does not need a score.
    """
    graded = scored_df if graded is None else graded
    keys = [*group_cols, "srch_id"]
    ideal_dcg_df = graded.groupBy("srch_id").agg(
        *to_aliased_columns({"n_rows": "count(*)", "ideal_dcg": IDEAL_DCG})
    )
    dcg_df = compute_dcg(
        top_n_per_group(
            scored_df, keys[::-1], ranking_sort_keys("score"), NDCG_DEPTH, "place"
        ),
        keys,
    )
    return dcg_df.join(ideal_dcg_df, "srch_id").selectExpr(
        *keys, "n_rows", "dcg", "ideal_dcg", f"{NDCG} AS ndcg"
    )


def compare_rankings(
    log_df: DataFrame, scores: Mapping[str, str] = BASELINES
) -> DataFrame:
    """Return the mean NDCG of each named score, over all searches and over those with a click or booking."""
    log_df = with_expressions(log_df, LABELS)
    stack_args = ", ".join(f"'{name}', double({sql})" for name, sql in scores.items())
    stack_expr = f"stack({len(scores)}, {stack_args}) AS (baseline, score)"

    def evaluate(subset_df: DataFrame, groups: Groups) -> DataFrame:
        partitioned_df = partition_for_sorting(
            subset_df,
            ["row_id"] if groups.oversized_rows else groups.keys,
            groups.n_rows,
        )
        return ndcg_by_search(
            partitioned_df.selectExpr("row_id", "srch_id", "relevance", stack_expr),
            ["baseline"],
            graded=subset_df,
        )

    aggregates = {
        "n_searches": "count(ndcg)",
        "mean_ndcg": "avg(ndcg)",
        "n_positive_searches": "count_if(ideal_dcg > 0)",
        "mean_ndcg_positive": "avg(if(ideal_dcg > 0, ndcg, NULL))",
    }
    ndcg_df = Groups.of(log_df, ["srch_id"]).separately(log_df, evaluate)
    return group_by_with_padding(ndcg_df, {"baseline": list(scores)}).agg(
        *to_aliased_columns(aggregates)
    )


def group_by_with_padding(
    df: DataFrame, levels: Mapping[str, Sequence[str]]
) -> GroupedData:
    """Group by the columns in ``levels``, adding one row of nulls per group so that empty groups are retained."""
    padding_df = df.sparkSession.range(1, numPartitions=1)
    for name, values in levels.items():
        padding_df = padding_df.withColumn(name, F.explode(F.lit(list(values))))
    return df.unionByName(padding_df.drop("id"), allowMissingColumns=True).groupBy(
        *levels
    )
