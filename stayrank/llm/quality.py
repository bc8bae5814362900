"""Classify text quality by comparing compressed sizes under two zstandard dictionaries.

One dictionary is trained on text labelled good and the other on text labelled bad. The difference
in compressed size, normalized by text length, is converted by logistic calibration into the
probability that the text is good. Scoring is map-only.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.llm.batches import (
    configure_text_tasks,
    split_batches,
    slice_texts,
    sanitize_text,
)
from stayrank.operators.joins import broadcast_if_small
from stayrank.sources.storage import Workspace

KEEP_THRESHOLD = 0.3

# Compress in blocks; in one long frame, matches within the text itself would soon outweigh the dictionary.
_BLOCK_BYTES = 1024
_FRAME_OVERHEAD_BYTES = 9
_COMPRESSION_LEVEL = 3
_TRAINING_BLOCK_BYTES = 256
_BOILERPLATE_WORDS = 5

# Length smoothing: a text of this size gets half the compression gain of a comparable long text.
_HALF_EVIDENCE_BYTES = 64

# The gain feature saturates once the fraction of bytes saved is well above this value.
_DECISIVE_COMPRESSION_GAIN = 0.07
_NUM_FOLDS = 4

# L2 regularization strength for each calibration feature.
_RIDGE_PENALTIES = np.array([1e-4, 1e-2, 1e-2, 1e-4])


def _split_into_blocks(text: bytes, size: int) -> list[bytes]:
    return [text[start : start + size] for start in range(0, len(text), size)]


def remove_boilerplate(excerpts: Sequence[bytes]) -> list[bytes]:
    """Remove word n-grams shared by distinct excerpts.

    Dictionary training favours repeated content, but boilerplate carries no quality signal.
    """

    def hash_ngrams(excerpt: bytes) -> np.ndarray:
        words = excerpt.split()
        ngrams = zip(*(words[offset:] for offset in range(_BOILERPLATE_WORDS)))
        return np.array(
            [xxhash.xxh3_64_intdigest(b" ".join(ngram)) for ngram in ngrams], np.uint64
        )

    ngram_hashes = {excerpt: hash_ngrams(excerpt) for excerpt in [b"", *excerpts]}
    unique_hashes, doc_freqs = np.unique_counts(
        np.concatenate([np.unique(hashes) for hashes in ngram_hashes.values()])
    )
    cleaned = []
    for excerpt in excerpts:
        shared_starts = np.flatnonzero(
            doc_freqs[np.searchsorted(unique_hashes, ngram_hashes[excerpt])] > 1
        )
        drop_indices = set(
            np.add.outer(shared_starts, range(_BOILERPLATE_WORDS)).ravel().tolist()
        )
        cleaned.append(
            b"".join(
                word
                for i, word in enumerate(re.findall(rb"\S+\s*", excerpt))
                if i not in drop_indices
            )
        )
    return cleaned


def _build_dictionary(excerpts: Sequence[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw text if there is too little training data."""
    blocks = [
        block
        for excerpt in excerpts
        for block in _split_into_blocks(excerpt, _TRAINING_BLOCK_BYTES)
    ]
    try:
        return zstandard.train_dictionary(
            size, blocks, k=200, d=6, split_point=1.0, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(excerpts)[:size]


@dataclass(frozen=True)
class Dictionaries:
    """Equal-sized compression dictionaries for bad and good text."""

    bad: bytes
    good: bytes

    @classmethod
    def build(
        cls, examples: Sequence[tuple[int, bytes]], max_bytes: int
    ) -> "Dictionaries":
        """Build both dictionaries from (label, excerpt) pairs."""
        excerpts_by_class = [
            [excerpt for label, excerpt in examples if label == class_label]
            for class_label in (0, 1)
        ]
        size = min(
            max_bytes, *(sum(map(len, excerpts)) // 2 for excerpts in excerpts_by_class)
        )
        return cls(
            *(_build_dictionary(excerpts, size) for excerpts in excerpts_by_class)
        )

    def evidence(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return one feature row per text: compression gain, shortness, log compression ratio and an intercept.

        The gain reflects the fraction of bytes the good dictionary saves over the bad one. Short or repetitive
        texts leave little for either dictionary to save, so the other features calibrate for that.
        """
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_content_size=False,
                write_dict_id=False,
            ).compress
            for dictionary in (self.bad, self.good)
        )
        rows = []
        for text in texts:
            blocks = _split_into_blocks(text, _BLOCK_BYTES)
            bad_size, good_size = (
                sum(len(compress(block)) - _FRAME_OVERHEAD_BYTES for block in blocks)
                for compress in (compress_bad, compress_good)
            )
            smoothed_length = len(text) + _HALF_EVIDENCE_BYTES
            gain = math.tanh(
                (bad_size - good_size) / smoothed_length / _DECISIVE_COMPRESSION_GAIN
            )
            compression_ratio = (
                min(bad_size, good_size) + _HALF_EVIDENCE_BYTES / 3
            ) / smoothed_length
            rows.append(
                (
                    gain,
                    _HALF_EVIDENCE_BYTES / smoothed_length,
                    math.log(compression_ratio),
                    1.0,
                )
            )
        return np.array(rows).reshape(-1, len(_RIDGE_PENALTIES))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling with damped Newton steps, then correct the intercept from the sample to the true class priors."""
    sample_counts = np.bincount(labels, minlength=2)
    targets = np.where(
        labels == 1,
        (sample_counts[1] + 1) / (sample_counts[1] + 2),
        1 / (sample_counts[0] + 2),
    )

    def loss(weights):
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _RIDGE_PENALTIES @ weights**2 / 2

    weights = np.zeros(len(_RIDGE_PENALTIES))
    for _ in range(40):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + np.diag(
            _RIDGE_PENALTIES
        )
        step = np.linalg.solve(
            hessian, features.T @ (probs - targets) + _RIDGE_PENALTIES * weights
        )
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    prior_correction = np.log((class_counts + 1) / (sample_counts + 1))
    weights[-1] += prior_correction[1] - prior_correction[0]
    return weights


@dataclass(frozen=True)
class QualityClassifier:
    """Two compression dictionaries and the calibration weights that map their features to a probability."""

    dictionaries: Dictionaries
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_per_class: int = 4000,
        excerpt_bytes: int = 1024,
        dictionary_bytes: int = 32_768,
    ) -> "QualityClassifier":
        """Train on ``documents`` (doc_id, text) and ``labels`` (doc_id, and 0 or 1 in the ``label`` column).

        At most ``max_per_class`` documents per class are sampled by a hash of their ids. The dictionaries
        are built from ``excerpt_bytes`` of each document; calibration uses out-of-fold features of the
        full texts. Null labels, null ids and empty texts are ignored. An id with conflicting labels is
        treated as bad, and an id with multiple texts is deduplicated.
        If there is no labelled text, every non-empty text scores 0.5.
        """
        spark = documents.sparkSession
        configure_text_tasks(spark)
        labelled_df = (
            labels.select("doc_id", F.col(label).cast("int").alias("label"))
            .filter("label IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.min("label").alias("label"))
            .join(documents.select("doc_id"), "doc_id", "semi")
        )
        with Workspace(spark) as workspace:
            labelled_df = workspace.stage(labelled_df)
            class_counts = np.array(
                labelled_df.selectExpr(
                    "count_if(label = 0)", "count_if(label = 1)"
                ).first()
            )
            bad_df, good_df = (
                labelled_df.filter(F.col("label") == class_label)
                .orderBy(F.xxhash64("doc_id"), "doc_id")
                .limit(max_per_class)
                for class_label in (0, 1)
            )
            sample_df = workspace.stage(
                documents.select(
                    "doc_id", sanitize_text("text").cast("binary").alias("text")
                )
                .join(
                    broadcast_if_small(bad_df.union(good_df), 4 * max_per_class),
                    "doc_id",
                )
                .groupBy("doc_id", "label")
                .agg(F.max("text").alias("text"))
                .filter("length(text) > 0")
                .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)))
            )
            start_expr = f"int(pmod(xxhash64(doc_id), greatest(length(text) - {excerpt_bytes}, 0) + 1)) + 1"
            excerpts = sample_df.selectExpr(
                "xxhash64(doc_id)",
                "fold",
                "label",
                f"substr(text, {start_expr}, {excerpt_bytes})",
            )
            excerpts = sorted(excerpts.collect())
            texts = remove_boilerplate([bytes(row[-1]) for row in excerpts])
            examples = [
                (row.fold, (row.label, text)) for row, text in zip(excerpts, texts)
            ]
            *fold_dictionaries, final_dictionaries = (
                Dictionaries.build(
                    [example for fold, example in examples if fold != holdout_fold],
                    dictionary_bytes,
                )
                for holdout_fold in range(_NUM_FOLDS + 1)
            )
            features, sample_labels = _out_of_fold_evidence(
                sample_df, fold_dictionaries
            )
        weights = (
            _fit_platt_scaling(features, sample_labels, class_counts)
            if excerpts
            else np.zeros(len(_RIDGE_PENALTIES))
        )
        return cls(final_dictionaries, tuple(weights.tolist()))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is good, or 0 for an empty text."""
        scores = _sigmoid(
            (self.dictionaries.evidence(texts) * self.weights).sum(axis=1)
        )
        return np.where([bool(text) for text in texts], scores, 0.0)

    def _score_column(self, documents: DataFrame, text: str):
        configure_text_tasks(documents.sparkSession)

        @F.arrow_udf("double")
        def quality_score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in arrays:
                for row_slice in slice_texts(texts):
                    yield pa.array(
                        self.probabilities(
                            texts[row_slice].cast(pa.large_binary()).to_pylist()
                        )
                    )

        return quality_score(sanitize_text(text))

    def score(
        self, documents: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add or replace the ``output`` column with the quality score of each full text, from 0 to 1.

        The score depends only on the text, so duplicates score the same. A null or empty text scores 0.
        """
        return documents.withColumn(output, self._score_column(documents, text))

    def keep_good(
        self,
        documents: DataFrame,
        threshold: float = KEEP_THRESHOLD,
        text: str = "text",
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving the columns unchanged."""
        return documents.filter(self._score_column(documents, text) >= threshold)


def _out_of_fold_evidence(
    sample_df: DataFrame, fold_dictionaries: Sequence[Dictionaries]
) -> tuple[np.ndarray, np.ndarray]:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for fold, dictionaries in enumerate(fold_dictionaries):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                features = pa.array(
                    dictionaries.evidence(fold_batch["text"].to_pylist()).tolist(),
                    pa.list_(pa.float64()),
                )
                yield pa.record_batch(
                    [features, fold_batch["label"]], ["evidence", "label"]
                )

    rows = sorted(
        sample_df.mapInArrow(
            extract_features, "evidence array<double>, label int"
        ).collect()
    )
    features = np.array([row.evidence for row in rows]).reshape(
        -1, len(_RIDGE_PENALTIES)
    )
    return features, np.array([row.label for row in rows], np.int64)
