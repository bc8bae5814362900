"""DuckDB reference SQL for the queries in ``embeddings``."""

from stayrank.queries.tables_sql import TRAIN_WITH_LABELS


def _relevance_matrix_sql(row_key: str, relevance_expr: str) -> str:
    return f"""
    SELECT {row_key}, prop_id, dense_rank() OVER (ORDER BY {row_key}) - 1 AS row_index,
        dense_rank() OVER (ORDER BY prop_id) - 1 AS col_index, {relevance_expr} AS relevance
    FROM {TRAIN_WITH_LABELS} GROUP BY {row_key}, prop_id"""


SEARCH_HOTEL_MATRIX = _relevance_matrix_sql("srch_id", "sum(relevance)::BIGINT")
DESTINATION_HOTEL_MATRIX = _relevance_matrix_sql(
    "srch_destination_id", "max(relevance)"
)
