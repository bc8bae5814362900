"""Declared schemas of the logs. An impression is one hotel shown in one search."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from stayrank.functions.expressions import quoted

# Per competitor: 1 when the site is cheaper, 0 when equal, -1 when more expensive.
COMPETITOR_RATES = tuple(f"comp{number}_rate" for number in range(1, 9))

# Impression columns, in the order they appear in exports.
IMPRESSION_SCHEMA = {
    "srch_id": "bigint",
    "date_time": "timestamp_ntz",
    "site_id": "bigint",
    "visitor_location_country_id": "bigint",
    "visitor_hist_starrating": "double",
    "visitor_hist_adr_usd": "double",
    "prop_country_id": "bigint",
    "prop_id": "bigint",
    "prop_starrating": "int",
    "prop_review_score": "double",
    "prop_brand_bool": "int",
    "prop_location_score1": "double",
    "prop_location_score2": "double",
    "prop_log_historical_price": "double",
    "position": "string",
    "price_usd": "double",
    "promotion_flag": "int",
    "srch_destination_id": "bigint",
    "srch_length_of_stay": "int",
    "srch_booking_window": "int",
    "srch_adults_count": "int",
    "srch_children_count": "int",
    "srch_room_count": "int",
    "srch_saturday_night_bool": "int",
    "srch_query_affinity_score": "double",
    "orig_destination_distance": "double",
    "random_bool": "int",
    **dict.fromkeys(COMPETITOR_RATES, "int"),
    "click_bool": "int",
    "gross_bookings_usd": "double",
    "booking_bool": "int",
}

# Known only after the results were shown, so absent from unlabelled logs.
OUTCOME_COLUMNS = ("position", "click_bool", "gross_bookings_usd", "booking_bool")

# An impression is unusable without these columns.
MANDATORY_COLUMNS = ("srch_id", "prop_id", "srch_destination_id", "date_time")

# Row identifiers, never used as model features.
ID_COLUMNS = ("row_id", "srch_id", "prop_id")

LABELLED_LOG_SCHEMA = {"row_id": "bigint", **IMPRESSION_SCHEMA}
UNLABELLED_LOG_SCHEMA = {
    name: dtype
    for name, dtype in LABELLED_LOG_SCHEMA.items()
    if name not in OUTCOME_COLUMNS
}
FEED_SCHEMA = {"message_id": "bigint", "sent_at": "timestamp_ntz", **IMPRESSION_SCHEMA}
CSV_LINES_SCHEMA = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def columns_of_type(df: DataFrame, *dtypes: str) -> list[str]:
    """Return the names of the columns with one of the given SQL types, in schema order."""
    return [name for name, dtype in df.dtypes if dtype in dtypes]


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Fail fast with a ``ValueError`` if ``df`` is missing any column in ``names``."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"{description} lacks required columns: {', '.join(missing)}")
