"""DuckDB SQL equivalents of the queries in ``history``."""

from stayrank.queries.tables_sql import (
    COMBINED_LOGS,
    TRAIN_WITH_LABELS,
    TEST_LOG,
    TRAIN_LOG,
)

PERFORMANCE_COLUMNS_SQL = (
    "hotel_booking_rate, hotel_click_rate, hotel_avg_position, hotel_n_appearances"
)

_PRIOR_EXPRS = {
    "global_booking_rate": "avg(booking_bool)",
    "global_click_rate": "avg(click_bool)",
    "global_position_avg": "avg(position_value)",
    "global_avg_revenue": "avg(revenue)",
}


def _with_priors_sql(relation: str, log: str) -> str:
    priors = ", ".join(
        f"(SELECT {expr} FROM {log}) AS {name}" for name, expr in _PRIOR_EXPRS.items()
    )
    return f"(SELECT *, {priors} FROM {relation})"


def _smoothed_mean_sql(
    column: str, prior: str, count_column: str = "booking_bool", window: str = ""
) -> str:
    return f"(coalesce(sum({column}) {window}, 0) + 30 * {prior}) / (count({count_column}) {window} + 30)"


def destination_profile(log: str) -> str:
    """Build SQL for the smoothed booking and click rates per destination in a labelled log."""
    return f"""
    SELECT srch_destination_id, count(booking_bool) AS dest_count,
        {_smoothed_mean_sql("booking_bool", "max(global_booking_rate)")} AS dest_booking_rate,
        {_smoothed_mean_sql("click_bool", "max(global_click_rate)")} AS dest_click_rate
    FROM {_with_priors_sql(log, log)} GROUP BY srch_destination_id"""


def hotel_profile(log: str) -> str:
    """Build SQL for the smoothed performance metrics per hotel in a labelled log."""
    return f"""
    SELECT prop_id, modal_destination_id,
        {_smoothed_mean_sql("booking_bool", "max(dest_booking_rate)")} AS hotel_booking_rate,
        {_smoothed_mean_sql("click_bool", "max(dest_click_rate)")} AS hotel_click_rate,
        {_smoothed_mean_sql("position_value", "max(global_position_avg)")} AS hotel_avg_position,
        count(booking_bool) AS hotel_n_appearances
    FROM {_with_priors_sql(log, log)} JOIN {_modal_destinations_sql(log)} USING (prop_id)
        JOIN ({destination_profile(log)}) d ON d.srch_destination_id = modal_destination_id
    GROUP BY prop_id, modal_destination_id"""


def _modal_destinations_sql(log: str) -> str:
    return f"""(
    SELECT prop_id, srch_destination_id AS modal_destination_id FROM {log}
    GROUP BY prop_id, srch_destination_id
    QUALIFY row_number() OVER (PARTITION BY prop_id ORDER BY count(*) DESC, srch_destination_id) = 1)"""


def _destination_revenue_sql(log: str) -> str:
    return f"""
    SELECT srch_destination_id, count(revenue) AS n_revenues, avg(revenue) AS dest_avg_revenue,
        stddev_samp(revenue) AS dest_std_revenue
    FROM {log} WHERE booking_bool = 1 GROUP BY srch_destination_id"""


def _revenue_profile_sql(log: str) -> str:
    bookings = f"(SELECT * FROM {log} WHERE booking_bool = 1)"
    return f"""
    SELECT prop_id,
        {_smoothed_mean_sql("revenue", "max(global_avg_revenue)", "revenue")} AS hotel_avg_gross_usd,
        coalesce(sum(revenue), 0) AS hotel_total_gross_usd, dest_avg_revenue, dest_std_revenue
    FROM {_with_priors_sql(bookings, log)} JOIN {_modal_destinations_sql(bookings)} USING (prop_id)
        JOIN ({_destination_revenue_sql(log)}) d ON d.srch_destination_id = modal_destination_id
    GROUP BY prop_id, dest_avg_revenue, dest_std_revenue"""


def loo_encode_sql(log: str) -> str:
    """Build SQL that adds leave-one-search-out target encodings to a labelled log."""
    loo_frame = "ORDER BY srch_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP"
    return f"""(
    SELECT *,
        {_smoothed_mean_sql("booking_bool", "global_booking_rate", window="OVER d")} AS dest_booking_rate,
        {_smoothed_mean_sql("click_bool", "global_click_rate", window="OVER d")} AS dest_click_rate,
        {_smoothed_mean_sql("booking_bool", "dest_booking_rate", window="OVER h")} AS hotel_booking_rate,
        {_smoothed_mean_sql("click_bool", "dest_click_rate", window="OVER h")} AS hotel_click_rate,
        {_smoothed_mean_sql("position_value", "global_position_avg", window="OVER h")} AS hotel_avg_position,
        count(booking_bool) OVER h AS hotel_n_appearances,
        {_smoothed_mean_sql("revenue", "global_avg_revenue", "revenue", "OVER h")} AS hotel_avg_gross_usd,
        coalesce(sum(revenue) OVER h, 0) AS hotel_total_gross_usd
    FROM {_with_priors_sql(log, log)}
    WINDOW d AS (PARTITION BY srch_destination_id {loo_frame}), h AS (PARTITION BY prop_id {loo_frame}))"""


def join_profiles_sql(relation: str, log: str) -> str:
    """Build SQL that joins a labelled log's hotel and revenue profiles to ``relation``, with cold-start fallbacks."""
    return f"""(
    WITH fitted AS MATERIALIZED (SELECT * FROM {log})
    SELECT i.*,
        coalesce(h.hotel_booking_rate, dest_booking_rate, global_booking_rate) AS hotel_booking_rate,
        coalesce(h.hotel_click_rate, dest_click_rate, global_click_rate) AS hotel_click_rate,
        coalesce(h.hotel_avg_position, global_position_avg) AS hotel_avg_position,
        coalesce(h.hotel_n_appearances, 0) AS hotel_n_appearances,
        coalesce(r.hotel_avg_gross_usd, global_avg_revenue) AS hotel_avg_gross_usd,
        coalesce(r.hotel_total_gross_usd, 0) AS hotel_total_gross_usd,
        dest_avg_revenue, dest_std_revenue
    FROM {_with_priors_sql(relation, "fitted")} i
        LEFT JOIN ({hotel_profile("fitted")}) h USING (prop_id)
        LEFT JOIN ({_revenue_profile_sql("fitted")}) r USING (prop_id)
        LEFT JOIN ({destination_profile("fitted")}) USING (srch_destination_id))"""


def _hotel_stats_sql(log: str) -> str:
    return f"""
    SELECT prop_id, avg(click_bool) AS prop_click_rate, avg(booking_bool) AS prop_book_rate,
        count(DISTINCT srch_id) AS prop_n_queries, avg(price_usd) AS prop_mean_price,
        avg(prop_starrating) AS prop_mean_star, avg(prop_review_score) AS prop_mean_review
    FROM {log} GROUP BY prop_id"""


def _country_rates_sql(log: str) -> str:
    return f"""
    SELECT prop_country_id, count(*) AS n_rows, avg(booking_bool) AS country_book_rate,
        avg(click_bool) AS country_click_rate
    FROM {log} WHERE prop_country_id IS NOT NULL GROUP BY prop_country_id"""


def join_plain_stats_sql(combined_logs: str, train_log: str) -> str:
    """Build SQL that joins unsmoothed statistics from ``train_log`` to each row of ``combined_logs``."""

    def impute_sql(name: str, quantile: float) -> str:
        return f"coalesce({name}, quantile_cont({name}, {quantile}) OVER (PARTITION BY log_name)) AS {name}"

    return f"""
    SELECT log_name, row_id, {impute_sql("prop_click_rate", 0.25)}, {impute_sql("prop_book_rate", 0.25)},
        prop_n_queries, prop_mean_price, prop_mean_star, prop_mean_review,
        {impute_sql("country_book_rate", 0.5)}, {impute_sql("country_click_rate", 0.5)}
    FROM {combined_logs} LEFT JOIN ({_hotel_stats_sql(train_log)}) USING (prop_id)
        LEFT JOIN ({_country_rates_sql(train_log)}) USING (prop_country_id)"""


GLOBAL_PRIORS = f"SELECT * FROM {_with_priors_sql(f'(SELECT count(*) AS n_rows FROM {TRAIN_LOG})', TRAIN_WITH_LABELS)}"
DESTINATION_PROFILE = destination_profile(TRAIN_WITH_LABELS)
HOTEL_PROFILE = hotel_profile(TRAIN_WITH_LABELS)
DESTINATION_REVENUE = _destination_revenue_sql(TRAIN_WITH_LABELS)
HOTEL_REVENUE_PROFILE = _revenue_profile_sql(TRAIN_WITH_LABELS)
HOTEL_PLAIN_STATS = _hotel_stats_sql(TRAIN_LOG)
COUNTRY_RATES = _country_rates_sql(TRAIN_LOG)
APPLY_PLAIN_STATS = join_plain_stats_sql(COMBINED_LOGS, TRAIN_LOG)

POSITION_BIAS_REPORT = f"""
SELECT coalesce(random_bool = 1, false) AS random_order, position_value, count(*) AS n_rows,
    avg(click_bool) AS click_rate, avg(booking_bool) AS booking_rate
FROM {TRAIN_WITH_LABELS} WHERE position_value IS NOT NULL GROUP BY ALL
"""

LOO_DESTINATION_RATES = f"SELECT row_id, dest_booking_rate, dest_click_rate FROM {loo_encode_sql(TRAIN_WITH_LABELS)}"
LOO_HOTEL_PERFORMANCE = (
    f"SELECT row_id, {PERFORMANCE_COLUMNS_SQL} FROM {loo_encode_sql(TRAIN_WITH_LABELS)}"
)
LOO_HOTEL_REVENUE = f"""
SELECT row_id, hotel_avg_gross_usd, hotel_total_gross_usd FROM {loo_encode_sql(TRAIN_WITH_LABELS)}
"""

APPLY_HOTEL_PROFILE = f"SELECT row_id, {PERFORMANCE_COLUMNS_SQL} FROM {join_profiles_sql(TEST_LOG, TRAIN_WITH_LABELS)}"
APPLY_REVENUE_PROFILE = f"""
SELECT row_id, hotel_avg_gross_usd, hotel_total_gross_usd, dest_avg_revenue, dest_std_revenue
FROM {join_profiles_sql(TEST_LOG, TRAIN_WITH_LABELS)}
"""

COLD_START_REPORT = """
WITH known AS (
    SELECT * FROM train_impressions WHERE booking_bool IS NOT NULL
), levelled AS (
    SELECT prop_id, CASE WHEN prop_id IN (SELECT prop_id FROM known) THEN 'hotel'
        WHEN srch_destination_id IN (SELECT srch_destination_id FROM known) THEN 'destination'
        ELSE 'none' END AS history_level
    FROM test_impressions
)
SELECT history_level, count(prop_id) AS n_rows, count(DISTINCT prop_id) AS n_hotels,
    100 * count(prop_id) / (SELECT nullif(count(*), 0) FROM test_impressions) AS percent_of_rows
FROM (VALUES ('hotel'), ('destination'), ('none')) levels (history_level)
    LEFT JOIN levelled USING (history_level)
GROUP BY history_level
"""

_FEATURE_AUDIT_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{log}' AS log_name, '{name}' AS feature, count(*) AS n_rows,
        count(*) - count({name}) AS n_null, count(*) FILTER ({name} {out_of_range_condition}) AS n_out_of_range,
        n_null + n_out_of_range = 0 AS values_ok, avg({name}) AS mean_value,
        abs((SELECT avg({name}) FROM train) - (SELECT avg({name}) FROM test)) AS mean_gap
    FROM {log}"""
    for log in ("train", "test")
    for name, out_of_range_condition in (
        ("hotel_booking_rate", "NOT BETWEEN 0 AND 1"),
        ("hotel_click_rate", "NOT BETWEEN 0 AND 1"),
        ("hotel_avg_position", "<= 0"),
        ("hotel_n_appearances", "< 0"),
    )
)

HOTEL_PERFORMANCE_AUDIT = f"""
WITH train AS MATERIALIZED {loo_encode_sql(TRAIN_WITH_LABELS)}, test AS MATERIALIZED {join_profiles_sql(TEST_LOG, TRAIN_WITH_LABELS)}
SELECT *, coalesce(mean_gap < if(feature = 'hotel_n_appearances', 1, 0.1), false) AS drift_ok
FROM ({_FEATURE_AUDIT_ROWS})
"""
