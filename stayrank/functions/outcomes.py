"""SQL expressions for impression outcomes: relevance label, ranking gain, display position and revenue."""

from stayrank.functions.expressions import parse_decimal

# Relevance grades for bookings and clicks; all other impressions have grade 0.
BOOKED, CLICKED = 5, 1

# Corresponding NDCG gains: 2 ** grade - 1.
BOOKED_GAIN, CLICKED_GAIN = 31, 1

# Rank cutoff k for NDCG@k.
NDCG_DEPTH = 5

RELEVANCE = f"CASE WHEN booking_bool = 1 THEN {BOOKED} WHEN click_bool = 1 THEN {CLICKED} ELSE 0 END"
GAIN = f"CASE relevance WHEN {BOOKED} THEN {BOOKED_GAIN} WHEN {CLICKED} THEN {CLICKED_GAIN} ELSE 0 END"
POSITION_VALUE = parse_decimal("trim(string(position))")
BOOKED_REVENUE = "if(booking_bool = 1, gross_bookings_usd, NULL)"

LABELS = {
    "relevance": RELEVANCE,
    "position_value": POSITION_VALUE,
    "log_position": f"log1p({POSITION_VALUE})",
}
