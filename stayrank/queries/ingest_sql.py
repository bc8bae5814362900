"""DuckDB SQL equivalents of the queries in ``ingest``."""

from stayrank.queries.tables_sql import NUMBER_PATTERN, parse_finite_number_sql
from stayrank.schema import IMPRESSION_SCHEMA, MANDATORY_COLUMNS, OUTCOME_COLUMNS

_FIELD_PATTERN = '("([^"]|"")*"|[^,"]*)'
_COLUMN_TYPES = {**IMPRESSION_SCHEMA, "position": "double"}

_SPLIT_LINES = f"""
WITH texts AS (
    SELECT *, regexp_replace(line_text, '\\r$', '') AS line FROM log_csv_lines
), split AS (
    SELECT *, regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS well_quoted,
        [trim(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ' ')
            FOR f IN regexp_extract_all(',' || line, ',{_FIELD_PATTERN}', 1)] AS fields
    FROM texts
)
SELECT s.line_id, s.file_name, s.line_no, s.line_text, h.fields AS header,
    [CASE WHEN f NOT IN ('', 'NULL') THEN f END FOR f IN s.fields] AS cells,
    CASE WHEN s.line = '' OR s.line = h.line THEN 'skipped'
        WHEN NOT s.well_quoted OR len(s.fields) <> len(h.fields) THEN 'malformed' END AS fault
FROM split s JOIN split h ON s.file_name = h.file_name AND h.line_no = 1
"""


def _cell_sql(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _parse_value_sql(name: str) -> str:
    cell, dtype = _cell_sql(name), _COLUMN_TYPES[name]
    if dtype == "double":
        return parse_finite_number_sql(cell)
    if dtype == "timestamp_ntz":
        timestamp_expr = f"try_strptime({cell}, '%Y-%m-%d %H:%M:%S')"
        return f"CASE WHEN strftime({timestamp_expr}, '%Y-%m-%d %H:%M:%S') = {cell} THEN {timestamp_expr} END"
    return f"CASE WHEN regexp_full_match({cell}, '[+-]?[0-9]+') THEN TRY_CAST({cell} AS {dtype}) END"


def _is_invalid_sql(name: str) -> str:
    if name in MANDATORY_COLUMNS:
        return f"{name} IS NULL"
    null_tokens = "'nan', 'inf', '-inf'" if _COLUMN_TYPES[name] == "double" else "''"
    return f"{name} IS NULL AND lower({_cell_sql(name)}) NOT IN ({null_tokens})"


PARSED_LINES = f"""
SELECT *,
    CASE WHEN fault IS NOT NULL THEN NULL
        {" ".join(f"WHEN {_is_invalid_sql(name)} THEN '{name}'" for name in _COLUMN_TYPES if name != "position")}
    END AS bad_column,
    coalesce(fault, CASE WHEN bad_column IS NULL THEN 'accepted' ELSE 'bad_value' END) AS outcome
FROM (SELECT *, {", ".join(f"{_parse_value_sql(name)} AS {name}" for name in _COLUMN_TYPES)} FROM ({_SPLIT_LINES}))
"""

CSV_LOG_INGEST = f"""
SELECT line_id, file_name, {", ".join(_COLUMN_TYPES)} FROM ({PARSED_LINES}) WHERE outcome = 'accepted'
"""

CSV_QUARANTINE = f"""
SELECT line_id, file_name, line_no, line_text, outcome AS reason, bad_column
FROM ({PARSED_LINES}) WHERE outcome IN ('malformed', 'bad_value')
"""

CSV_FILE_VALIDATION = f"""
SELECT file_name, list_contains(header, 'booking_bool') AS labelled,
    coalesce(array_to_string(list_sort([name FOR name IN {list(_COLUMN_TYPES)}
        IF name <> 'site_id' AND NOT list_contains(header, name)
            AND (list_contains(header, 'booking_bool') OR name NOT IN {OUTCOME_COLUMNS})]), ','), '')
        AS missing_columns,
    count(*) AS n_lines,
    count(*) FILTER (outcome = 'skipped') AS n_skipped,
    count(*) FILTER (outcome = 'malformed') AS n_malformed,
    count(*) FILTER (outcome = 'bad_value') AS n_bad_value,
    count(*) FILTER (outcome = 'accepted') AS n_accepted,
    missing_columns = '' AND n_malformed + n_bad_value = 0 AS passed
FROM ({PARSED_LINES}) GROUP BY file_name, header
"""

CSV_SCHEMA_INFERENCE = f"""
WITH cells AS (
    SELECT file_name, fault IS NULL AS used, ordinal, header[ordinal] AS column_name,
        CASE WHEN fault IS NULL THEN cells[ordinal] END AS cell
    FROM (SELECT *, unnest(range(1, len(header) + 1))::INTEGER AS ordinal FROM ({_SPLIT_LINES}))
), counts AS (
    SELECT file_name, ordinal, column_name, count(cell) AS n_values,
        count(*) FILTER (used AND cell IS NULL) AS n_null,
        count(TRY_CAST(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) AS n_whole,
        count(*) FILTER (regexp_full_match(lower(cell), '{NUMBER_PATTERN}|nan|-?inf')) AS n_numeric
    FROM cells GROUP BY ALL
)
SELECT file_name, ordinal, column_name,
    CASE WHEN n_values > 0 AND n_null = 0 AND n_whole = n_values THEN 'bigint'
        WHEN n_numeric = n_values THEN 'double' ELSE 'string' END AS inferred_type,
    n_values, n_null
FROM counts
"""
