"""DuckDB reference SQL for the queries in ``features``."""

from stayrank.plans.feature_matrices import VALIDATION_FEATURES
from stayrank.queries.history_sql import (
    loo_encode_sql,
    join_plain_stats_sql,
    join_profiles_sql,
)
from stayrank.queries.preparation_sql import cap_prices_sql
from stayrank.queries.tables_sql import (
    COMBINED_LOGS,
    TRAIN_WITH_LABELS,
    TEST_LOG,
    TRAIN_LOG,
    TRAIN_FOLD,
    VALID_FOLD,
    union_logs_sql,
)
from stayrank.schema import COMPETITOR_RATES, UNLABELLED_LOG_SCHEMA

SEARCH_CONTEXT_EXPRS = """
    month(date_time)::INTEGER AS search_month, (isodow(date_time) - 1)::INTEGER AS search_day,
    hour(date_time)::INTEGER AS search_hour,
    srch_adults_count + srch_children_count AS total_people,
    total_people / if(srch_room_count = 0, 1, srch_room_count) AS people_per_room,
    if(srch_children_count > 0, 1, 0) AS is_family,
    if(srch_adults_count = 1 AND srch_children_count = 0, 1, 0) AS is_solo,
    if(srch_adults_count = 2 AND srch_children_count = 0, 1, 0) AS is_couple,
    if(srch_adults_count > 2, 1, 0) AS is_group,
    if(srch_length_of_stay >= 4, 1, 0) AS is_long_stay,
    if(srch_saturday_night_bool = 1, 1, 0) AS is_weekend_trip,
    if(srch_booking_window <= 3, 1, 0) AS is_last_minute,
    if(srch_booking_window > 14, 1, 0) AS is_planned,
    CASE WHEN srch_booking_window > -1 THEN ln(1e0 + srch_booking_window) END AS log_booking_win,
    CASE WHEN srch_length_of_stay > -1 THEN ln(1e0 + srch_length_of_stay) END AS log_length_stay
"""

VISITOR_OFFER_EXPRS = """
    if(visitor_hist_starrating IS NULL, 0, 1) AS has_hist_star,
    if(visitor_hist_adr_usd IS NULL, 0, 1) AS has_hist_price,
    if(visitor_hist_starrating >= 4, 1, 0) AS is_high_end_user,
    if(visitor_location_country_id = prop_country_id, 1, 0) AS same_country,
    coalesce(promotion_flag, 0) AS has_promotion,
    prop_starrating - visitor_hist_starrating AS star_pref_delta,
    price_usd - visitor_hist_adr_usd AS price_pref_delta,
    0.4e0 * prop_starrating + 0.6e0 * prop_review_score AS quality_score,
    CASE WHEN price_usd > -1 THEN ln(1 + price_usd) END AS log_price
"""

_UNIT_PRICE_EXPRS = """
    price_usd / if(srch_length_of_stay < 1, 1, srch_length_of_stay) AS price_per_night,
    price_usd / if(srch_adults_count < 1, 1, srch_adults_count) AS price_per_person,
    price_usd / if(srch_length_of_stay = 0, 1, srch_length_of_stay) AS party_price_per_night,
    price_usd / if(srch_adults_count + srch_children_count = 0, 1,
        srch_adults_count + srch_children_count) AS party_price_per_person
"""

_COMPETITOR_RATE_LIST = f"[{', '.join(COMPETITOR_RATES)}]"
_COMPETITOR_EXPRS = f"""
    list_count({_COMPETITOR_RATE_LIST})::INTEGER AS comp_n_available,
    len([rate FOR rate IN {_COMPETITOR_RATE_LIST} IF rate = 1])::INTEGER AS comp_n_cheaper,
    len([rate FOR rate IN {_COMPETITOR_RATE_LIST} IF rate = -1])::INTEGER AS comp_n_more_expensive,
    len([rate FOR rate IN {_COMPETITOR_RATE_LIST} IF rate = 0])::INTEGER AS comp_n_same,
    list_avg({_COMPETITOR_RATE_LIST}) AS comp_rate_mean,
    if(comp_n_cheaper > comp_n_more_expensive, 1, 0) AS comp_site_wins,
    if(comp_n_available = 0, 0, comp_n_cheaper / comp_n_available) AS comp_win_rate
"""

_SEARCH_PARTITION = "PARTITION BY log_name, srch_id"


def _average_rank_sql(name: str, direction: str) -> str:
    return f"""CASE WHEN {name} IS NOT NULL THEN
        rank() OVER ({_SEARCH_PARTITION} ORDER BY {name} {direction} NULLS LAST)
        + (count(*) OVER ({_SEARCH_PARTITION}, {name}) - 1) / 2 END AS {name}_rank"""


_RANK_EXPRS = f"""
    {_average_rank_sql("price_usd", "ASC")}, {_average_rank_sql("prop_starrating", "DESC")},
    {_average_rank_sql("prop_review_score", "DESC")}, {_average_rank_sql("prop_location_score1", "DESC")},
    price_usd_rank / count(price_usd) OVER ({_SEARCH_PARTITION}) AS price_pct_rank
"""

_DEVIATION_EXPRS = ",".join(
    f"""
    {name} - if(count(DISTINCT {name}) OVER ({_SEARCH_PARTITION}) = 1, {name}, avg({name}) OVER ({_SEARCH_PARTITION}))
        AS {name}_diff,
    CASE WHEN count(DISTINCT {name}) OVER ({_SEARCH_PARTITION}) > 1
        THEN {name}_diff / stddev_samp({name}) OVER ({_SEARCH_PARTITION}) END AS {name}_zscore,
    CASE WHEN count({name}) OVER ({_SEARCH_PARTITION}) > 1
        THEN coalesce({name}_zscore, {name}_diff) END AS {name}_zscore_guarded"""
    for name in ("price_usd", "prop_starrating", "prop_review_score")
)

_LOG_WITH_PERSONAS = f"""(
SELECT *,
    coalesce(prop_starrating <= 2, false) AS is_budget_hotel,
    coalesce(prop_starrating >= 4 AND prop_review_score >= 4, false) AS is_posh_hotel,
    coalesce(prop_starrating = 3, false) AS is_mid_scale_hotel,
    coalesce(prop_brand_bool = 0 AND prop_review_score >= 4.5, false) AS is_boutique_hotel,
    coalesce(prop_location_score2 > (
        SELECT round(quantile_cont(prop_location_score2, 0.8), 12) FROM {TRAIN_LOG}), false)
        AS is_well_located_hotel,
    coalesce(promotion_flag = 1, false) AS is_discounted_hotel
FROM {TRAIN_LOG})"""

SEARCH_CONTEXT_FEATURES = (
    f"SELECT log_name, row_id, {SEARCH_CONTEXT_EXPRS} FROM {COMBINED_LOGS}"
)
VISITOR_OFFER_FEATURES = (
    f"SELECT log_name, row_id, {VISITOR_OFFER_EXPRS} FROM {COMBINED_LOGS}"
)
UNIT_PRICES = f"SELECT log_name, row_id, {_UNIT_PRICE_EXPRS} FROM {COMBINED_LOGS}"
COMPETITOR_SUMMARY = (
    f"SELECT log_name, row_id, {_COMPETITOR_EXPRS} FROM {COMBINED_LOGS}"
)
WITHIN_SEARCH_RANKS = f"SELECT log_name, row_id, {_RANK_EXPRS} FROM {COMBINED_LOGS}"
WITHIN_SEARCH_ZSCORES = (
    f"SELECT log_name, row_id, {_DEVIATION_EXPRS} FROM {COMBINED_LOGS}"
)
HOTEL_PERSONA_FLAGS = (
    f"SELECT row_id, prop_id, COLUMNS('^is_.*_hotel$') FROM {_LOG_WITH_PERSONAS}"
)

PERSONA_PARTY_PERFORMANCE = f"""
WITH flagged AS (SELECT *, {SEARCH_CONTEXT_EXPRS} FROM {_LOG_WITH_PERSONAS}),
    personas AS (UNPIVOT flagged ON COLUMNS('^is_.*_hotel$') INTO NAME persona VALUE has_persona),
    pairs AS (UNPIVOT personas ON is_family, is_solo, is_couple, is_group INTO NAME party VALUE fits)
SELECT persona, party, count(*) AS n_rows, count(DISTINCT prop_id) AS n_hotels,
    avg(click_bool) AS click_rate, avg(booking_bool) AS booking_rate
FROM pairs WHERE has_persona AND fits = 1 GROUP BY ALL
"""

HOTEL_CATALOG = f"""
SELECT prop_id, prop_country_id, prop_starrating, prop_review_score, prop_brand_bool,
    is_budget_hotel, is_posh_hotel, is_mid_scale_hotel, is_boutique_hotel, is_well_located_hotel,
    price_usd, promotion_flag, orig_destination_distance
FROM {_LOG_WITH_PERSONAS} QUALIFY row_id = min(row_id) OVER (PARTITION BY prop_id)
"""


def _manual_features_sql(logs_sql: str, tag_col: str) -> str:
    return f"""
    SELECT log_name AS {tag_col}, row_id, srch_id, prop_id, relevance, {", ".join(VALIDATION_FEATURES)}
    FROM (
        SELECT *, {SEARCH_CONTEXT_EXPRS}, {VISITOR_OFFER_EXPRS}, {_UNIT_PRICE_EXPRS}, {_COMPETITOR_EXPRS}, {_RANK_EXPRS},
            {_DEVIATION_EXPRS}
        FROM {logs_sql})"""


_ENCODED_FOLDS = f"""(
SELECT 'train' AS log_name, * FROM {loo_encode_sql(TRAIN_FOLD)}
UNION ALL BY NAME SELECT 'valid' AS log_name, * FROM {join_profiles_sql(VALID_FOLD, TRAIN_FOLD)}
UNION ALL BY NAME SELECT 'test' AS log_name, * FROM {join_profiles_sql(TEST_LOG, TRAIN_WITH_LABELS)})"""

VALIDATION_FEATURE_MATRIX = _manual_features_sql(_ENCODED_FOLDS, "fold")

# Submission features, excluding the embeddings, which cannot be expressed in SQL.
CAPPED_FEATURE_MATRIX = _manual_features_sql(
    cap_prices_sql(
        union_logs_sql(
            loo_encode_sql(TRAIN_WITH_LABELS),
            join_profiles_sql(TEST_LOG, TRAIN_WITH_LABELS),
        )
    ),
    "log_name",
)

FEATURE_MATRIX_AUDIT = f"""
WITH cells AS (
    SELECT fold, row_id, unnest({list(VALIDATION_FEATURES)}) AS name,
        unnest([{", ".join(VALIDATION_FEATURES)}]) AS cell
    FROM ({VALIDATION_FEATURE_MATRIX})
)
SELECT fold, coalesce(name, '*') AS feature, count(DISTINCT row_id) AS n_rows, count(*) AS n_cells,
    count(*) - count(cell) AS n_null, bool_and(coalesce(cell = 0, false)) AS all_zero
FROM cells GROUP BY GROUPING SETS ((fold, name), (fold))
"""

_FLOAT_CAST_EXPRS = ", ".join(
    f"TRY_CAST({name} AS FLOAT)::DOUBLE AS {name}"
    for name, dtype in UNLABELLED_LOG_SCHEMA.items()
    if dtype == "double"
)

AUTO_FEATURE_MATRIX = f"""
WITH narrowed AS (
    SELECT * REPLACE ({_FLOAT_CAST_EXPRS}) FROM {union_logs_sql(TRAIN_WITH_LABELS, TEST_LOG)}
), compared AS (
    SELECT *, {_RANK_EXPRS}, {_DEVIATION_EXPRS} FROM narrowed
), derived AS (
    SELECT *, {SEARCH_CONTEXT_EXPRS}, {VISITOR_OFFER_EXPRS}, {_UNIT_PRICE_EXPRS}
    FROM compared JOIN ({join_plain_stats_sql("narrowed", "(FROM narrowed WHERE log_name = 'train')")})
        USING (log_name, row_id)
), chosen AS (
    SELECT * EXCLUDE (
        date_time, position, click_bool, gross_bookings_usd, booking_bool, gain, position_value,
        revenue, fold, party_price_per_night, party_price_per_person, price_usd_zscore_guarded,
        prop_starrating_zscore_guarded, prop_review_score_zscore_guarded
    ) REPLACE (
        party_price_per_night AS price_per_night, party_price_per_person AS price_per_person,
        price_usd_zscore_guarded AS price_usd_zscore,
        prop_starrating_zscore_guarded AS prop_starrating_zscore,
        prop_review_score_zscore_guarded AS prop_review_score_zscore
    )
    FROM derived
)
SELECT log_name, row_id, srch_id, prop_id, relevance,
    coalesce(COLUMNS(* EXCLUDE (log_name, row_id, srch_id, prop_id, relevance))::DOUBLE, -999)
FROM chosen
"""
