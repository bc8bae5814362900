"""DuckDB SQL equivalents of the queries in ``preparation``."""

from stayrank.queries.tables_sql import (
    COMBINED_LOGS,
    TRAIN_WITH_LABELS,
    TEST_LOG,
    TRAIN_LOG,
)
from stayrank.schema import LABELLED_LOG_SCHEMA, UNLABELLED_LOG_SCHEMA

_PRICE_CAP_SUBQUERY = f"(SELECT quantile_cont(price_usd, 0.99) FROM {TRAIN_LOG})"


def cap_prices_sql(relation: str) -> str:
    """Build SQL that applies the labelled log's price cap to ``relation``."""
    return f"""(
    SELECT * EXCLUDE (cap) REPLACE (if(price_usd > cap, cap, price_usd) AS price_usd),
        if(uncapped.price_usd > cap, 1, 0) AS price_usd_was_capped
    FROM (SELECT *, {_PRICE_CAP_SUBQUERY} AS cap FROM {relation}) uncapped)"""


def _downcast_report_sql(log_name: str, log: str, name: str, dtype: str) -> str:
    downcast_expr = f"TRY_CAST({name} AS FLOAT)::DOUBLE" if dtype == "double" else name
    integer_type_expr = (
        f"if(count({name}) = count(TRY_CAST({name} AS INTEGER)), 'int', 'bigint')"
    )
    return f"""
    SELECT '{log_name}' AS log_name, '{name}' AS column_name,
        {"'float'" if dtype == "double" else integer_type_expr} AS narrowed_type, count({name}) AS n_values,
        count(*) FILTER ({name} IS DISTINCT FROM {downcast_expr}) AS n_changed,
        min({downcast_expr})::DOUBLE AS min_value, max({downcast_expr})::DOUBLE AS max_value
    FROM {log}"""


LOG_HEAD_SAMPLE = """
(SELECT 'train' AS log_name, row_id, srch_id, prop_id FROM train_impressions
    ORDER BY row_id LIMIT 500000)
UNION ALL
(SELECT 'test', row_id, srch_id, prop_id FROM test_impressions ORDER BY row_id LIMIT 5000)
"""

NARROW_NUMERIC_COLUMNS = " UNION ALL ".join(
    _downcast_report_sql(log_name, log, name, dtype)
    for log_name, log, schema in (
        ("train", TRAIN_LOG, LABELLED_LOG_SCHEMA),
        ("test", TEST_LOG, UNLABELLED_LOG_SCHEMA),
    )
    for name, dtype in schema.items()
    if dtype in ("int", "bigint", "double")
)

OUTCOME_LABELS = f"""
SELECT row_id, relevance, position_value,
    CASE WHEN position_value > -1 THEN ln(1 + position_value) END AS log_position
FROM {TRAIN_WITH_LABELS}
"""

STACKED_LOGS = f"SELECT (log_name = 'train')::INTEGER AS is_train, * EXCLUDE (log_name) FROM {COMBINED_LOGS}"

PRICE_CAP = f"SELECT log_name, row_id, price_usd, price_usd_was_capped FROM {cap_prices_sql(COMBINED_LOGS)}"

PRICE_CAP_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{log_name}' AS log_name, {_PRICE_CAP_SUBQUERY} AS cap_usd, count(*) AS n_rows,
        count(*) FILTER (price_usd_was_capped = 1) AS n_capped
    FROM {cap_prices_sql(log)}"""
    for log_name, log in (("train", TRAIN_LOG), ("test", TEST_LOG))
)

STABLE_SEARCH_SPLIT = (
    f"SELECT srch_id, fold, count(*) AS n_rows FROM {TRAIN_WITH_LABELS} GROUP BY ALL"
)

SEARCH_GROUP_LAYOUT = """
SELECT srch_id, count(*) AS n_rows, row_number() OVER (ORDER BY srch_id) - 1 AS group_index,
    (sum(count(*)) OVER (ORDER BY srch_id) - count(*))::BIGINT AS first_offset
FROM train_impressions GROUP BY srch_id
"""
