"""Tables updated incrementally from the feed, where each message is the full new state of an impression.

An impression is keyed by (search, hotel). The message with the latest ``sent_at`` wins, with ties broken
by the highest ``message_id``. Both are null for rows of the labelled log, so any message overrides them.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.expressions import with_expressions, to_aliased_columns
from stayrank.functions.outcomes import BOOKED_REVENUE
from stayrank.operators.history import (
    AMOUNT_EXPRESSIONS,
    COUNT_AGGREGATES,
    DESTINATION,
    HOTEL,
    PARSED_COLUMNS,
    PERFORMANCE_COLUMNS,
    History,
)
from stayrank.operators.joins import join_lookup
from stayrank.schema import FEED_SCHEMA, IMPRESSION_SCHEMA, OUTCOME_COLUMNS
from stayrank.sources.storage import checkpoint
from stayrank.streaming.streams import consume
from stayrank.streaming.summaries import IncrementalSummary, AggregationSpec
from stayrank.streaming.tables import UpsertTable

IMPRESSION_KEY = ("srch_id", HOTEL)

_DAILY_TOTALS = AggregationSpec(
    keys=["search_date"],
    counts={
        "n_rows": "count(*)",
        "n_searches": "count(DISTINCT srch_id)",
        "n_clicks": "count_if(click_bool = 1)",
        "n_bookings": "count_if(booking_bool = 1)",
    },
    sums={"revenue_usd": BOOKED_REVENUE},
    derived={"search_date": "date(date_time)"},
)


def _build_outcome_totals(*keys: str) -> AggregationSpec:
    """Return the aggregation spec for the totals that a ``History`` is built from."""
    return AggregationSpec(
        keys, COUNT_AGGREGATES, AMOUNT_EXPRESSIONS, derived=PARSED_COLUMNS
    )


def open_impression_table(
    spark: SparkSession,
    base_dir: str,
    columns: Sequence[str] = tuple(IMPRESSION_SCHEMA),
) -> UpsertTable:
    """Open the table of current impressions in ``base_dir``, with only the ``columns`` a job needs."""
    schema = {name: FEED_SCHEMA[name] for name in (*columns, "message_id", "sent_at")}
    return UpsertTable(
        spark,
        f"{base_dir}/impressions",
        schema,
        IMPRESSION_KEY,
        ["sent_at", "message_id"],
    )


def initialize_from_log(table: UpsertTable, log_df: DataFrame) -> None:
    """Initialize a new table from a labelled log, keeping the last delivered row per impression key.

    Only ids are shuffled to find duplicates. A table from an earlier run is left unchanged.
    """
    if table.has_snapshot():
        return
    duplicate_keys = (
        log_df.groupBy(*IMPRESSION_KEY)
        .agg(*to_aliased_columns({"_n": "count(*)", "_last": "max(row_id)"}))
        .filter("_n > 1")
    )
    duplicate_keys = checkpoint(duplicate_keys.drop("_n"))
    deduplicated_df = join_lookup(
        log_df, duplicate_keys, IMPRESSION_KEY, duplicate_keys.count()
    ).filter("_last IS NULL OR _last = row_id")
    table.start_from(
        with_expressions(
            deduplicated_df,
            {"message_id": "bigint(NULL)", "sent_at": "CAST(NULL AS timestamp_ntz)"},
        )
    )


def split_by_sent_time(messages_df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a backlog of messages into batches that cover equal ``sent_at`` intervals."""
    sent_seconds = "timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', sent_at)"
    min_sent, max_sent = messages_df.selectExpr(
        f"coalesce(min({sent_seconds}), 0)", f"coalesce(max({sent_seconds}), 0)"
    ).first()
    bounds = (
        min_sent + (max_sent + 1 - min_sent) * i // n_batches
        for i in range(n_batches + 1)
    )
    return [
        messages_df.filter(f"{sent_seconds} >= {start} AND {sent_seconds} < {end}")
        for start, end in pairwise(bounds)
    ]


def upsert_log(
    log_df: DataFrame, feed_df: DataFrame, base_dir: str, every: str | None = None
) -> DataFrame:
    """Initialize a table from the labelled log, upsert the feed into it, and return the current rows."""
    table = open_impression_table(log_df.sparkSession, base_dir)
    initialize_from_log(table, log_df)

    def upsert_batch(batch_df: DataFrame) -> None:
        table.merge(batch_df)
        table.compact_if_due()

    consume(feed_df, upsert_batch, base_dir, every)
    return table.read()


def open_hotel_profiles(spark: SparkSession, base_dir: str) -> IncrementalSummary:
    """Open the summary of hotel performance profiles. Corrections also update priors and modal destinations."""

    def build_profiles(totals_df: DataFrame) -> DataFrame:
        return (
            History.from_totals(totals_df)
            .hotel_profile()
            .select(HOTEL, "modal_destination_id", *PERFORMANCE_COLUMNS)
        )

    table = open_impression_table(
        spark, base_dir, (*IMPRESSION_KEY, DESTINATION, *OUTCOME_COLUMNS)
    )
    return IncrementalSummary(
        table,
        f"{base_dir}/hotel_profile",
        _build_outcome_totals(HOTEL, DESTINATION),
        build_profiles,
    )


def open_destination_profiles(spark: SparkSession, base_dir: str) -> IncrementalSummary:
    """Open the summary of smoothed booking and click rates per destination."""
    return IncrementalSummary(
        open_impression_table(
            spark, base_dir, (*IMPRESSION_KEY, DESTINATION, *OUTCOME_COLUMNS)
        ),
        f"{base_dir}/destination_profile",
        totals=_build_outcome_totals(DESTINATION),
        finish=lambda totals_df: History.from_totals(totals_df).destination_profile(),
    )


def open_daily_outcomes(spark: SparkSession, base_dir: str) -> IncrementalSummary:
    """Open the summary of impressions, searches, clicks, bookings and revenue by search date.

    The distinct search count is additive only across whole searches, so a correction re-aggregates its entire search.
    """

    def rename_row_count(daily_df: DataFrame) -> DataFrame:
        return daily_df.withColumnRenamed("n_rows", "n_impressions")

    table = open_impression_table(
        spark,
        base_dir,
        (
            *IMPRESSION_KEY,
            "date_time",
            "click_bool",
            "booking_bool",
            "gross_bookings_usd",
        ),
    )
    return IncrementalSummary(
        table,
        f"{base_dir}/daily_outcomes",
        _DAILY_TOTALS,
        rename_row_count,
        scope=["srch_id"],
    )


def update_summary_from_feed(
    summary: IncrementalSummary,
    feed_df: DataFrame,
    base_dir: str,
    log_df: DataFrame | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``summary`` from the feed and return its rows, optionally initializing it from a labelled log."""
    if log_df is not None:
        initialize_from_log(summary.rows, log_df)
    consume(feed_df, summary.merge, base_dir, every)
    summary.publish()
    return summary.read()
