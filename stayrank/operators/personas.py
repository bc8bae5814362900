"""Hotel personas: overlapping segments such as budget, posh or boutique."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from stayrank.functions.expressions import with_expressions, double, to_aliased_columns
from stayrank.functions.features import PARTY_TYPE_FLAGS
from stayrank.operators.groups import first_row_per_group
from stayrank.operators.plain_stats import OUTCOME_RATES
from stayrank.operators.quantiles import quantile

# A hotel is well located when its second location score exceeds this quantile of all impressions.
WELL_LOCATED_QUANTILE = 0.8

# SQL predicate for each persona; the location threshold is computed from the log.
PERSONAS = {
    "is_budget_hotel": "prop_starrating <= 2",
    "is_posh_hotel": "prop_starrating >= 4 AND prop_review_score >= 4",
    "is_mid_scale_hotel": "prop_starrating = 3",
    "is_boutique_hotel": "prop_brand_bool = 0 AND prop_review_score >= 4.5D",
    "is_well_located_hotel": "prop_location_score2 > {threshold}",
    "is_discounted_hotel": "promotion_flag = 1",
}

# The columns of the hotel catalog.
CATALOG_COLUMNS = (
    "prop_id",
    "prop_country_id",
    "prop_starrating",
    "prop_review_score",
    "prop_brand_bool",
    "is_budget_hotel",
    "is_posh_hotel",
    "is_mid_scale_hotel",
    "is_boutique_hotel",
    "is_well_located_hotel",
    "price_usd",
    "promotion_flag",
    "orig_destination_distance",
)


def add_personas(log_df: DataFrame) -> DataFrame:
    """Add one boolean column per persona, which is false when an input is null."""
    threshold = double(quantile(log_df, "prop_location_score2", WELL_LOCATED_QUANTILE))
    rules = {name: rule.format(threshold=threshold) for name, rule in PERSONAS.items()}
    return with_expressions(
        log_df, {name: f"coalesce({rule}, false)" for name, rule in rules.items()}
    )


def build_hotel_catalog(log_df: DataFrame) -> DataFrame:
    """Return one row per hotel, with the attributes and personas from its first impression."""
    impressions_df = add_personas(log_df).select("row_id", *CATALOG_COLUMNS)
    return first_row_per_group(impressions_df, ["prop_id"], ["row_id"]).drop("row_id")


def _explode_active_flags(flags: Iterable[str]) -> str:
    name_exprs = ", ".join(f"if(boolean({name}), '{name}', NULL)" for name in flags)
    return f"explode(array({name_exprs}))"


def party_performance(log_df: DataFrame) -> DataFrame:
    """Return click and booking rates by persona and travel party type."""
    pairs_df = with_expressions(add_personas(log_df), PARTY_TYPE_FLAGS)
    for name, flags in (("party", PARTY_TYPE_FLAGS), ("persona", PERSONAS)):
        pairs_df = with_expressions(
            pairs_df, {name: _explode_active_flags(flags)}
        ).filter(f"{name} IS NOT NULL")
    counts = {"n_rows": "count(*)", "n_hotels": "count(DISTINCT prop_id)"}
    return pairs_df.groupBy("persona", "party").agg(
        *to_aliased_columns({**counts, **OUTCOME_RATES})
    )
