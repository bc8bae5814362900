"""Row-level features, defined as name-to-expression mappings for ``with_expressions``.

When an input is missing, flags are 0 and all other features are null.
"""

from stayrank.functions.expressions import (
    clip_min_one,
    indicator,
    replace_zero_with_one,
)
from stayrank.schema import COMPETITOR_RATES

_GUEST_COUNT = "try_add(srch_adults_count, srch_children_count)"

CALENDAR_FEATURES = {
    "search_month": "month(date_time)",
    "search_day": "weekday(date_time)",
    "search_hour": "hour(date_time)",
}

PARTY_TYPE_FLAGS = {
    "is_family": indicator("srch_children_count > 0"),
    "is_solo": indicator("srch_adults_count = 1 AND srch_children_count = 0"),
    "is_couple": indicator("srch_adults_count = 2 AND srch_children_count = 0"),
    "is_group": indicator("srch_adults_count > 2"),
}

PARTY_FEATURES = {
    "total_people": _GUEST_COUNT,
    "people_per_room": f"{_GUEST_COUNT} / {replace_zero_with_one('srch_room_count')}",
    **PARTY_TYPE_FLAGS,
}

TRIP_FEATURES = {
    "is_long_stay": indicator("srch_length_of_stay >= 4"),
    "is_weekend_trip": indicator("srch_saturday_night_bool = 1"),
    "is_last_minute": indicator("srch_booking_window <= 3"),
    "is_planned": indicator("srch_booking_window > 14"),
    "log_booking_win": "log1p(srch_booking_window)",
    "log_length_stay": "log1p(srch_length_of_stay)",
}

SEARCH_CONTEXT_FEATURES = {**CALENDAR_FEATURES, **PARTY_FEATURES, **TRIP_FEATURES}

VISITOR_OFFER_FEATURES = {
    "has_hist_star": indicator("visitor_hist_starrating IS NOT NULL"),
    "has_hist_price": indicator("visitor_hist_adr_usd IS NOT NULL"),
    "is_high_end_user": indicator("visitor_hist_starrating >= 4"),
    "same_country": indicator("visitor_location_country_id = prop_country_id"),
    "has_promotion": "coalesce(promotion_flag, 0)",
    "star_pref_delta": "prop_starrating - double(visitor_hist_starrating)",
    "price_pref_delta": "price_usd - double(visitor_hist_adr_usd)",
    "quality_score": "0.4D * prop_starrating + 0.6D * prop_review_score",
    "log_price": "log1p(price_usd)",
}

# Prices per night and per adult.
UNIT_PRICE_FEATURES = {
    "price_per_night": f"price_usd / {clip_min_one('srch_length_of_stay')}",
    "price_per_person": f"price_usd / {clip_min_one('srch_adults_count')}",
}

# Variant that includes children in the per-person price.
PARTY_UNIT_PRICE_FEATURES = {
    "party_price_per_night": f"price_usd / {replace_zero_with_one('srch_length_of_stay')}",
    "party_price_per_person": f"price_usd / {replace_zero_with_one(_GUEST_COUNT)}",
}


def _count_competitors(predicate: str) -> str:
    return (
        "("
        + " + ".join(indicator(f"{rate} {predicate}") for rate in COMPETITOR_RATES)
        + ")"
    )


_AVAILABLE_COUNT = _count_competitors("IS NOT NULL")
_CHEAPER_COUNT = _count_competitors("= 1")
_MORE_EXPENSIVE_COUNT = _count_competitors("= -1")
_RATE_SUM = " + ".join(f"coalesce({rate}, 0L)" for rate in COMPETITOR_RATES)

COMPETITOR_FEATURES = {
    "comp_n_available": _AVAILABLE_COUNT,
    "comp_n_cheaper": _CHEAPER_COUNT,
    "comp_n_more_expensive": _MORE_EXPENSIVE_COUNT,
    "comp_n_same": _count_competitors("= 0"),
    "comp_rate_mean": f"try_divide({_RATE_SUM}, {_AVAILABLE_COUNT})",
    "comp_site_wins": indicator(f"{_CHEAPER_COUNT} > {_MORE_EXPENSIVE_COUNT}"),
    "comp_win_rate": f"coalesce(try_divide({_CHEAPER_COUNT}, {_AVAILABLE_COUNT}), 0D)",
}
