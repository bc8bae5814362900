"""DuckDB SQL equivalents of the queries in ``segments``."""

from stayrank.operators.segments import LONG_TAILED, PROFILE
from stayrank.queries.features_sql import SEARCH_CONTEXT_EXPRS, VISITOR_OFFER_EXPRS
from stayrank.queries.tables_sql import COMBINED_LOGS


def _profile_value_sql(name: str) -> str:
    value_expr = (
        f"CASE WHEN {name} > -1 THEN ln(1e0 + {name}) END"
        if name in LONG_TAILED
        else name
    )
    return f"coalesce({value_expr}, -999)::DOUBLE AS {name}"


def _standardize_sql(name: str) -> str:
    stddev_expr = f"if(count(DISTINCT {name}) = 1, 1, stddev_pop({name}))"
    return f"({name} - (SELECT avg({name}) FROM fitted)) / (SELECT {stddev_expr} FROM fitted) AS {name}"


SEARCH_PROFILES = f"""
SELECT log_name, srch_id, {", ".join(map(_profile_value_sql, PROFILE))}
FROM (SELECT *, {SEARCH_CONTEXT_EXPRS}, {VISITOR_OFFER_EXPRS} FROM {COMBINED_LOGS})
QUALIFY row_id = min(row_id) OVER (PARTITION BY log_name, srch_id)
"""

STANDARDIZED_SEARCH_PROFILES = f"""
WITH profiles AS MATERIALIZED ({SEARCH_PROFILES}), fitted AS (FROM profiles WHERE log_name = 'train')
SELECT log_name, srch_id, {", ".join(map(_standardize_sql, PROFILE))} FROM profiles
"""
