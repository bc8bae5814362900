"""DuckDB SQL for the expected output of the jobs in ``streams`` once all input has been processed."""

from stayrank.queries.history_sql import (
    PERFORMANCE_COLUMNS_SQL,
    destination_profile,
    hotel_profile,
    join_profiles_sql,
)
from stayrank.queries.ingest_sql import PARSED_LINES
from stayrank.queries.preparation_sql import cap_prices_sql
from stayrank.queries.ranking_sql import score_and_rank_sql
from stayrank.queries.tables_sql import (
    TRAIN_WITH_LABELS,
    FEED_MESSAGES,
    TEST_LOG,
    TRAIN_LOG,
    add_labels_sql,
)

_LATEST_MESSAGES = f"""(
SELECT * FROM {FEED_MESSAGES}
QUALIFY row_number() OVER (PARTITION BY srch_id, prop_id ORDER BY sent_at DESC, message_id DESC) = 1)"""

CURRENT_LOG = f"""
SELECT * EXCLUDE (row_id) FROM {TRAIN_LOG} ANTI JOIN impression_feed USING (srch_id, prop_id)
QUALIFY row_id = max(row_id) OVER (PARTITION BY srch_id, prop_id)
UNION ALL BY NAME SELECT * FROM {_LATEST_MESSAGES}
"""

CURRENT_HOTEL_PROFILE = hotel_profile(add_labels_sql(f"({CURRENT_LOG})"))

FEED_DESTINATION_PROFILE = destination_profile(add_labels_sql(_LATEST_MESSAGES))

DAILY_OUTCOMES = f"""
SELECT date_time::DATE AS search_date, count(*) AS n_impressions,
    count(DISTINCT srch_id) AS n_searches, count(*) FILTER (click_bool = 1) AS n_clicks,
    count(*) FILTER (booking_bool = 1) AS n_bookings, coalesce(sum(revenue), 0) AS revenue_usd
FROM {add_labels_sql(_LATEST_MESSAGES)} GROUP BY ALL
"""

ENRICHED_MESSAGES = f"""
SELECT DISTINCT message_id, srch_id, prop_id, {PERFORMANCE_COLUMNS_SQL}, hotel_avg_gross_usd, price_usd,
    price_usd_was_capped
FROM {join_profiles_sql(cap_prices_sql(FEED_MESSAGES), TRAIN_WITH_LABELS)}
"""

BEST_HOTELS = f"""
SELECT srch_id, rank_in_search, row_id, prop_id, score FROM {score_and_rank_sql(TEST_LOG)} WHERE rank_in_search <= 5
"""

EXPORT_LEDGER = f"""
SELECT file_name, count(*) FILTER (loaded) AS n_accepted,
    count(*) FILTER (outcome IN ('malformed', 'bad_value')) AS n_rejected,
    count(DISTINCT srch_id) FILTER (loaded) AS n_searches,
    count(*) FILTER (loaded AND booking_bool = 1) AS n_bookings,
    min(date_time) FILTER (loaded) AS first_search_at, max(date_time) FILTER (loaded) AS last_search_at
FROM (SELECT *, outcome = 'accepted' AS loaded FROM ({PARSED_LINES})) GROUP BY file_name
"""
