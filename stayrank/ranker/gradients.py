"""Exact LambdaRank gradients for every row of a scored log."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from stayrank.operators.groups import Groups
from stayrank.ranker.lists import MAX_LIST_ROWS, array_of, deal_lists, list_batches
from stayrank.ranker.long_searches import long_search_gradients
from stayrank.ranker.pairs import GRADIENT_SCHEMA, list_gradients


def _compute_batch_gradients(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table, lists in list_batches(batches):
        relevance = array_of(table, "relevance")
        scores = array_of(table, "score")
        gradient, hessian = list_gradients(lists, relevance, scores)
        row_id = array_of(table, "row_id")
        yield pa.record_batch(
            {"row_id": row_id, "gradient": gradient, "hessian": hessian}
        )


def compute_gradients(scored_df: DataFrame) -> DataFrame:
    """Compute the gradient and hessian per ``row_id`` from ``score`` and ``relevance``, using all pairs.

    A large positive gradient indicates a hotel that is ranked far too low.
    """

    def compute_subset_gradients(subset_df: DataFrame, searches: Groups) -> DataFrame:
        if searches.oversized_rows:
            return long_search_gradients(subset_df, searches)
        return deal_lists(subset_df, searches).mapInArrow(
            _compute_batch_gradients, GRADIENT_SCHEMA
        )

    df = scored_df.selectExpr(
        "bigint(srch_id)", "bigint(row_id)", "relevance", "double(score)"
    )
    return Groups.of(df, ["srch_id"], MAX_LIST_ROWS).separately(
        df, compute_subset_gradients
    )
