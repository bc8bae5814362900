"""DuckDB subqueries for the logs, with NaN and infinities replaced by null."""

from stayrank.schema import FEED_SCHEMA, LABELLED_LOG_SCHEMA, UNLABELLED_LOG_SCHEMA

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def parse_finite_number_sql(expr: str) -> str:
    """Return SQL that parses the string ``expr`` as a finite double, or null if it is not one."""
    number = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}') AND isfinite({number}) THEN {number} END"


def _clean_table_sql(table: str, schema: dict[str, str]) -> str:
    double_columns = [name for name, dtype in schema.items() if dtype == "double"]
    replacements = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in double_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def add_labels_sql(log: str) -> str:
    """Return a subquery that adds relevance, gain, numeric position, booking revenue and fold to a labelled log."""
    return f"""(
    SELECT *,
        CASE WHEN booking_bool = 1 THEN 5 WHEN click_bool = 1 THEN 1 ELSE 0 END AS relevance,
        CASE WHEN booking_bool = 1 THEN 31 WHEN click_bool = 1 THEN 1 ELSE 0 END AS gain,
        {parse_finite_number_sql("trim(position, ' ')")} AS position_value,
        CASE WHEN booking_bool = 1 THEN gross_bookings_usd END AS revenue,
        CASE WHEN ('0x' || md5('42:' || srch_id)[:8])::BIGINT < 0.2 * 4294967296
            THEN 'valid' ELSE 'train' END AS fold
    FROM {log})"""


def union_logs_sql(train: str, test: str) -> str:
    """Return a subquery that unions two logs, with ``log_name`` identifying each row's source."""
    return f"""(
    SELECT 'train' AS log_name, * FROM {train}
    UNION ALL BY NAME SELECT 'test' AS log_name, * FROM {test})"""


TRAIN_LOG = _clean_table_sql("train_impressions", LABELLED_LOG_SCHEMA)
TEST_LOG = _clean_table_sql("test_impressions", UNLABELLED_LOG_SCHEMA)
FEED_MESSAGES = _clean_table_sql("impression_feed", FEED_SCHEMA)
TRAIN_WITH_LABELS = add_labels_sql(TRAIN_LOG)
COMBINED_LOGS = union_logs_sql(TRAIN_LOG, TEST_LOG)
TRAIN_FOLD = f"(SELECT * FROM {TRAIN_WITH_LABELS} WHERE fold = 'train')"
VALID_FOLD = f"(SELECT * FROM {TRAIN_WITH_LABELS} WHERE fold = 'valid')"
