"""Exactly-once enrichment of streaming impressions with hotel history and the price cap."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.expressions import with_expressions
from stayrank.operators.cleaning import PriceCap
from stayrank.operators.history import History
from stayrank.schema import FEED_SCHEMA, to_ddl
from stayrank.session import create_small_dataframe
from stayrank.sources.storage import VersionStore, checkpoint, list_names
from stayrank.streaming.streams import consume

_SENT_WEEK_PARTITION = {"sent_week": "trunc(date(sent_at), 'week')"}


class Enricher:
    """Applies history profiles and a price cap, fitted on first use and persisted for reuse across restarts."""

    def __init__(self, log_df: DataFrame, model_dir: str):
        spark = log_df.sparkSession
        model_store = VersionStore(spark, model_dir)
        if not model_store.committed():
            with model_store.writing() as version_dir:
                History.fit(log_df).save(spark, f"{version_dir}/history")
                create_small_dataframe(
                    spark, [asdict(PriceCap.fit(log_df))], "usd double"
                ).write.parquet(f"{version_dir}/cap")
        version_dir = model_store.latest()
        self._history = History.load(spark, f"{version_dir}/history")
        self._cap = PriceCap(spark.read.parquet(f"{version_dir}/cap").first().usd)

    def apply(self, df: DataFrame) -> DataFrame:
        """Enrich ``df`` as unlabelled data, so its own outcomes do not affect the features."""
        return self._cap.apply(self._history.apply(df))


def enrich_feed(
    log_df: DataFrame, feed_df: DataFrame, base_dir: str, every: str | None = None
) -> DataFrame:
    """Deduplicate and enrich the feed's messages, append them to a table, and return that table.

    Messages are deduplicated against the output table itself, so redeliveries are dropped no matter how
    late they arrive and replaying a batch completes a partial append. Duplicates have the same
    ``sent_at``, so the lookup is pruned to the week partitions that a batch covers.
    """
    spark = log_df.sparkSession
    output_path = f"{base_dir}/enriched"
    enricher = Enricher(log_df, f"{base_dir}/fit")
    empty_df = enricher.apply(
        with_expressions(
            create_small_dataframe(spark, [], to_ddl(FEED_SCHEMA)), _SENT_WEEK_PARTITION
        )
    )

    def read_enriched() -> DataFrame:
        return (
            spark.read.schema(empty_df.schema).parquet(output_path)
            if list_names(spark, output_path)
            else empty_df
        )

    def append_new_messages(batch_df: DataFrame) -> None:
        messages_df = with_expressions(
            batch_df.dropDuplicates(["message_id"]), _SENT_WEEK_PARTITION
        )
        if list_names(spark, output_path):
            messages_df = checkpoint(messages_df)
            weeks = messages_df.selectExpr("collect_set(sent_week)").first()[0]
            existing_ids_df = (
                read_enriched()
                .filter(F.col("sent_week").isin(weeks))
                .select("message_id")
            )
            messages_df = messages_df.join(
                existing_ids_df.join(messages_df, "message_id", "left_semi"),
                "message_id",
                "left_anti",
            )
        enriched_df = enricher.apply(messages_df).hint("rebalance", "sent_week")
        enriched_df.write.mode("append").partitionBy("sent_week").parquet(output_path)

    consume(feed_df, append_new_messages, base_dir, every)
    return read_enriched()
