"""Distributed training and document scoring for the maximum-entropy language model.

Word counts are stored in an exact table that grows with the corpus. The weights have a fixed size and
are trained by parameter mixing: in each pass, tasks run gradient updates on their partition of the
texts, and Spark merges the weight deltas block by block. Every training token is used once.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    configure_text_tasks,
    split_batches,
    sanitize_text,
)
from stayrank.llm.maxent import (
    FANOUT,
    MaxEnt,
    MaxEntSettings,
    Weights,
    WordClasses,
    tokenize,
)
from stayrank.sources.storage import stage

# Additive smoothing, applied to every word and to the single out-of-vocabulary (OOV) outcome.
SMOOTHING = 0.5

_MAX_WORDS_IN_MEMORY = 2_000_000
_TABLE_BLOCKS = 64
_DELTAS_PER_MERGE = 256
_DELTA_SCHEMA = "source int, block int, visits binary, change binary"
_HEAD_SCORES_SCHEMA = "doc_id long, n_tokens long, log_counts double, gain double, tail array<struct<word: long, gain: float>>"


def _aggregate_word_counts(
    words: np.ndarray, initials: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    codes, unique_words = pd.factorize(words)
    unique_word_initials = np.empty(len(unique_words), np.int32)
    unique_word_initials[codes] = initials
    return (
        unique_words,
        unique_word_initials,
        np.bincount(codes, counts).astype(np.int64),
    )


def _count_partition_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts):
        return pa.record_batch(
            list(_aggregate_word_counts(*map(np.concatenate, zip(*partial_counts)))),
            ["word", "initials", "n"],
        )

    pending = []
    for batch in split_batches(batches):
        tokens = tokenize(batch["text"])
        pending.append(
            _aggregate_word_counts(tokens.hashes.view(np.int64), tokens.initials)
        )
        if sum(len(words) for words, _, _ in pending) >= _MAX_WORDS_IN_MEMORY:
            yield merge_counts(pending)
            pending = []
    if pending:
        yield merge_counts(pending)


def _train_epoch(texts: DataFrame, model: MaxEnt, n_tasks: int) -> MaxEnt:
    """Train a model copy on each partition, then merge the deltas, weighted by their update counts."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

    def serialize_delta(
        source: int, block: int, visits: np.ndarray, delta: np.ndarray
    ) -> pa.RecordBatch:
        keys = [pa.array([key], pa.int32()) for key in (source, block)]
        payload = [
            [visits.astype(np.float32).tobytes()],
            [delta.astype(np.float16).tobytes()],
        ]
        return pa.record_batch(
            [*keys, *payload], ["source", "block", "visits", "change"]
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_weights = broadcast_model.value.weights
        local_model = replace(broadcast_model.value, weights=initial_weights.copy())
        for batch in split_batches(batches):
            local_model.learn(tokenize(batch["text"]))
        visits = local_model.weights.visits - initial_weights.visits
        delta = local_model.weights.values - initial_weights.values
        for block in range(_TABLE_BLOCKS):
            if visits[block::_TABLE_BLOCKS].any():
                yield serialize_delta(
                    0, block, visits[block::_TABLE_BLOCKS], delta[block::_TABLE_BLOCKS]
                )

    def merge_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(len(batch))
            for row in batch[i : i + 1].to_pylist()
        )
        for (source, block), delta_rows in groupby(
            rows, lambda row: (row["source"], row["block"])
        ):
            prior_visits = (
                broadcast_model.value.settings.patience
                + broadcast_model.value.weights.visits[block::_TABLE_BLOCKS]
            )
            total_visits = np.zeros(len(prior_visits))
            weighted_sum = np.zeros((len(prior_visits), FANOUT))
            for visits, delta in map(_deserialize_delta, delta_rows):
                total_visits += visits
                weighted_sum += (prior_visits + visits)[:, None] * delta
            yield serialize_delta(
                source,
                block,
                total_visits,
                weighted_sum / (prior_visits + total_visits)[:, None],
            )

    deltas = (
        texts.coalesce(n_tasks)
        .mapInArrow(train_partition, _DELTA_SCHEMA)
        .withColumn("source", F.spark_partition_id())
    )
    while n_tasks > 1:
        n_tasks = -(-n_tasks // _DELTAS_PER_MERGE)
        deltas = deltas.withColumn("source", F.col("source") % n_tasks).repartition(
            "source", "block"
        )
        deltas = deltas.sortWithinPartitions("source", "block").mapInArrow(
            merge_deltas, _DELTA_SCHEMA
        )
    weights = model.weights.copy()
    for row in deltas.collect():
        visits, delta = _deserialize_delta(row)
        weights.visits[row["block"] :: _TABLE_BLOCKS] += visits
        weights.values[row["block"] :: _TABLE_BLOCKS] += delta
    broadcast_model.destroy()
    return replace(model, weights=weights)


def _deserialize_delta(row) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["visits"], np.float32), np.frombuffer(
        row["change"], np.float16
    ).reshape(-1, FANOUT)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` (word, n) covers the full vocabulary; ``head`` caches the most frequent words."""

    maxent: MaxEnt
    counts: DataFrame
    head: pd.Series
    n_tokens: int
    n_words: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        settings: MaxEntSettings = MaxEntSettings(),
        passes: int = 3,
        tokens_per_task: int = 3_000_000,
        head_words: int = 500_000,
    ) -> "LanguageModel":
        """Train on the full texts of ``documents`` (doc_id, text), using one shard in each of ``passes``.

        Null text is treated as empty and yields only the end-of-text token. Rows are not deduplicated.
        Word counts are exact; the weights vary slightly with how the texts are partitioned. Up to
        ``head_words`` counts are broadcast when scoring, and the rest are looked up with a join.
        """
        configure_text_tasks(documents.sparkSession)
        texts = documents.select(
            F.pmod(F.xxhash64("doc_id"), F.lit(passes)).alias("turn"),
            sanitize_text("text").alias("text"),
        )
        counts = stage(
            texts.mapInArrow(_count_partition_words, "word long, initials int, n long")
            .groupBy("word")
            .agg(F.min("initials").alias("initials"), F.sum("n").alias("n"))
        )
        counts_by_initials = (
            counts.groupBy("initials")
            .agg(F.sum("n").alias("n"), F.count("*").alias("words"))
            .toArrow()
        )
        initials, n_tokens, n_words = (
            column.to_numpy() for column in counts_by_initials.columns
        )
        # Safe to collect: a corpus of N tokens has fewer than sqrt(2 N) distinct word counts.
        histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        max_tail_count = (
            histogram["n"]
            .to_numpy()[np.cumsum(histogram["count"].to_numpy()) > head_words]
            .max(initial=0)
        )
        head = counts.where(F.col("n") > int(max_tail_count)).toArrow()
        head = head.sort_by([("n", "descending"), ("word", "ascending")]).to_pandas()

        mass_by_initials = np.bincount(
            initials, n_tokens + SMOOTHING * n_words, 1 << 16
        )
        classes = WordClasses.build(
            head.assign(mass=head["n"] + SMOOTHING), mass_by_initials, settings
        )
        model = MaxEnt(settings, classes, Weights.zeros(settings))
        n_tasks = int(n_tokens.sum()) // (passes * tokens_per_task) + 1
        for shard in range(passes):
            model = _train_epoch(texts.where(F.col("turn") == shard), model, n_tasks)
        return cls(
            model,
            counts,
            head.set_index("word")["n"],
            int(n_tokens.sum()),
            int(n_words.sum()),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each input row.

        Both scores are log10 probabilities of the full text, including the end-of-text token:
        ``base_score`` under the smoothed unigram model and ``score`` under the full model. An OOV word
        has the same small probability in both. Null text is treated as empty. Rows are scored
        independently, even if their id is null or duplicated. Other columns are ignored.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.maxent, self.head)
        )

        def score_head_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            maxent, head = broadcast_model.value
            maxent = replace(maxent, weights=maxent.weights.copy())
            log_counts = np.append(np.log10(head.to_numpy() + SMOOTHING), 0)
            for batch in split_batches(batches):
                tokens = tokenize(batch["text"])
                words = tokens.hashes.view(np.int64)
                gains = maxent.gains(tokens)
                starts = tokens.offsets[:-1]
                head_indices = head.index.get_indexer(words)
                is_tail = head_indices < 0
                tail = pa.StructArray.from_arrays(
                    [words[is_tail], gains[is_tail].astype(np.float32)],
                    ["word", "gain"],
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(tokens.offsets),
                        "log_counts": np.add.reduceat(log_counts[head_indices], starts),
                        "gain": np.add.reduceat(np.where(is_tail, 0, gains), starts),
                        "tail": to_list_array(
                            tail, lengths_to_offsets(is_tail)[tokens.offsets]
                        ),
                    }
                )

        texts = documents.select(
            F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        head_scores = stage(
            texts.mapInArrow(score_head_words, _HEAD_SCORES_SCHEMA).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        tail_scores = (
            head_scores.selectExpr("row", "inline(tail)")
            .join(self.counts.select("word", "n"), "word", "left")
            .groupBy("row")
            .agg(
                F.expr("count_if(n IS NULL) AS n_unknown"),
                F.expr(f"sum(log10(coalesce(n, 0) + {SMOOTHING}D)) AS tail_log_counts"),
                F.expr("sum(if(n IS NULL, 0, gain)) AS tail_gain"),
            )
        )
        log_total = float(np.log10(self.n_tokens + SMOOTHING * (self.n_words + 1)))
        base_score_sql = (
            f"log_counts + coalesce(tail_log_counts, 0) - n_tokens * {log_total!r}D"
        )
        return (
            head_scores.join(tail_scores, "row", "left")
            .selectExpr(
                "doc_id",
                "n_tokens",
                "n_tokens - coalesce(n_unknown, 0) AS n_known",
                f"{base_score_sql} AS base_score",
                f"least({base_score_sql} + gain + coalesce(tail_gain, 0), 0D) AS score",
            )
            .withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
        )
