"""NumPy implementation of a hashed maximum-entropy language model over sparse batches.

The model uses a class-based hierarchical softmax (Goodman, 2001): it predicts a class, then a subclass,
then the word within that subclass. N-gram and skip-gram context features are hashed into one weight
table (Mikolov et al., 2011) and adjust the unigram priors at each class level. The word level uses only
the unigram feature, whose optimal weights come directly from the counts. With all weights zero the
model therefore reduces to the unigram model. A token's *gain* is the log probability ratio of the two.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from stayrank.llm.batches import positions_within_runs
from stayrank.llm.words import HashedWords, hash_words, mix64

# Every softmax has 16 outcomes, so the weights of a feature fill one cache line.
FANOUT_BITS = 4
FANOUT = 1 << FANOUT_BITS

END_OF_TEXT = 1
_BATCH_TOKENS = 4096
_MAX_LOGIT = 20


@dataclass(frozen=True)
class MaxEntSettings:
    """Model architecture and learning rate schedule.

    Each entry in ``contexts`` lists the lags of the words in one feature: (1,) is the bigram, (1, 2) the
    trigram, and (2,) a skip-gram. After n updates, a table row's learning rate is ``rate / (patience + n)``.
    """

    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    class_levels: int = 2
    table_bits: int = 18
    rate: float = 8.0
    patience: float = 80.0

    @property
    def n_leaves(self) -> int:
        """The number of leaf classes in the hierarchy."""
        return FANOUT**self.class_levels


def tokenize(texts: pa.Array) -> HashedWords:
    """Split each text into hashed words and append an end-of-text token."""
    words = hash_words(texts)
    ends = words.offsets[1:]
    offsets = words.offsets + np.arange(len(words.offsets))
    return HashedWords(
        np.insert(words.hashes, ends, END_OF_TEXT),
        np.insert(words.initials, ends, 0),
        offsets,
    )


@dataclass(frozen=True)
class WordClasses:
    """Maps words to leaf classes. The most frequent words get a dedicated leaf; the rest are bucketed by prefix.

    ``priors`` has one row per softmax, in level order, holding the unigram probabilities of its outcomes.
    """

    own_words: pd.Index
    own_leaves: np.ndarray
    leaf_by_initials: np.ndarray
    priors: np.ndarray

    @classmethod
    def build(
        cls,
        frequent_words: pd.DataFrame,
        mass_by_initials: np.ndarray,
        settings: MaxEntSettings,
    ) -> "WordClasses":
        """Build the classes from ``word, initials, mass`` rows in descending mass order and the total mass per prefix."""
        top_words = frequent_words.head(settings.n_leaves // 2)
        remaining_mass = mass_by_initials - np.bincount(
            top_words["initials"], top_words["mass"], len(mass_by_initials)
        )
        # Bucket by the square root of the mass so that a few very common prefixes do not exhaust the leaves.
        sqrt_mass = np.sqrt(remaining_mass.clip(0))
        n_shared = settings.n_leaves - len(top_words)
        quantiles = (np.cumsum(sqrt_mass) - sqrt_mass) / max(sqrt_mass.sum(), 1)
        _, bucket_starts, bucket_ids = np.unique(
            np.minimum(quantiles * n_shared, n_shared - 1).astype(int), True, True
        )
        leaves = np.argsort(
            np.argsort(
                np.concatenate([top_words["initials"], bucket_starts]), kind="stable"
            )
        ).astype(np.int32)
        top_word_leaves = leaves[: len(top_words)]
        leaf_by_initials = leaves[len(top_words) :][bucket_ids]

        leaf_mass = (
            np.bincount(leaf_by_initials, remaining_mass, settings.n_leaves) + 1e-9
        )
        leaf_mass[top_word_leaves] += top_words["mass"].to_numpy()
        class_mass = np.vstack(
            [
                leaf_mass.reshape(FANOUT**level, FANOUT, -1).sum(axis=2)
                for level in range(settings.class_levels)
            ]
        )
        priors = (class_mass / class_mass.sum(axis=1, keepdims=True)).astype(np.float32)
        return cls(
            pd.Index(top_words["word"].to_numpy().copy()),
            top_word_leaves,
            leaf_by_initials,
            priors,
        )

    def leaves(self, tokens: HashedWords) -> np.ndarray:
        """Return the leaf class of each token."""
        leaves = self.leaf_by_initials[tokens.initials]
        word_indices = self.own_words.get_indexer(tokens.hashes.view(np.int64))
        leaves[word_indices >= 0] = self.own_leaves[word_indices[word_indices >= 0]]
        return leaves


class Weights(NamedTuple):
    """The hashed weight table (``values``) and the update count of each row (``visits``)."""

    values: np.ndarray
    visits: np.ndarray

    @classmethod
    def zeros(cls, settings: MaxEntSettings) -> "Weights":
        """Return all-zero weights, which are equivalent to the unigram model."""
        n_rows = 1 << settings.table_bits
        return cls(np.zeros((n_rows, FANOUT), np.float32), np.zeros(n_rows))

    def copy(self) -> "Weights":
        """Return a copy whose rows are aligned to cache lines."""
        buffer = np.empty(self.values.size + FANOUT, np.float32)
        values = buffer[-buffer.ctypes.data // buffer.itemsize % FANOUT :][
            : self.values.size
        ].reshape(self.values.shape)
        values[:] = self.values
        return Weights(values, self.visits.copy())


@dataclass(frozen=True)
class MaxEnt:
    """Maximum-entropy model that supports token scoring and incremental training."""

    settings: MaxEntSettings
    classes: WordClasses
    weights: Weights

    def _features(self, tokens: HashedWords) -> np.ndarray:
        """Return base weight table indices, shaped (features, tokens). Contexts never cross text boundaries."""
        positions = positions_within_runs(np.diff(tokens.offsets))
        lags = {lag for context in self.settings.contexts for lag in context}
        lagged_hashes = {
            lag: np.roll(tokens.hashes, lag) * (positions >= lag) for lag in lags
        }
        features = np.empty((len(self.settings.contexts), len(positions)), np.int64)
        for feature_index, context in enumerate(self.settings.contexts):
            feature_hash = np.uint64(feature_index + 1)
            for lag in context:
                feature_hash = mix64(feature_hash + lagged_hashes[lag])
            features[feature_index] = feature_hash >> np.uint64(
                64 - self.settings.table_bits
            )
        return features

    def _softmaxes(self, features: np.ndarray, leaves: np.ndarray):
        """Yield, per level: table rows, flat target indices, logits, unnormalised probabilities and their sums."""
        row_offsets = FANOUT * np.arange(len(leaves))
        ones = np.ones(FANOUT, np.float32)
        for level in range(self.settings.class_levels):
            path = leaves >> FANOUT_BITS * (self.settings.class_levels - 1 - level)
            softmax_ids = (FANOUT**level - 1) // (FANOUT - 1) + (path >> FANOUT_BITS)
            rows = (features + softmax_ids) & (len(self.weights.values) - 1)
            logits = self.weights.values.take(rows[0], axis=0)
            for feature_rows in rows[1:]:
                logits += self.weights.values.take(feature_rows, axis=0)
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
            unnormalised_probs = np.exp(logits)
            unnormalised_probs *= self.classes.priors.take(softmax_ids, axis=0)
            yield rows, row_offsets + (
                path & FANOUT - 1
            ), logits, unnormalised_probs, unnormalised_probs @ ones

    def gains(self, tokens: HashedWords) -> np.ndarray:
        """Return the log10 ratio of each token's conditional probability to its unigram probability."""
        features = self._features(tokens)
        leaves = self.classes.leaves(tokens)
        gains = np.zeros(len(leaves))
        for start in range(0, len(leaves), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            for _, targets, logits, _, normalisers in self._softmaxes(
                features[:, batch], leaves[batch]
            ):
                gains[batch] += logits.take(targets) - np.log(normalisers)
        return gains / np.log(10)

    def learn(self, tokens: HashedWords) -> None:
        """Run one pass of minibatch gradient ascent in place. Minibatches are strided across the texts."""
        features = self._features(tokens)
        leaves = self.classes.leaves(tokens)
        # Adding two floats at a time as one complex number halves the scattered writes.
        weight_pairs = self.weights.values.view(np.complex64).ravel()
        columns = np.arange(FANOUT // 2)
        n_batches = -(-len(leaves) // _BATCH_TOKENS)
        for batch_index in range(n_batches):
            batch = slice(batch_index, None, n_batches)
            column_offsets = np.tile(columns, len(leaves[batch]))
            for rows, targets, _, gradient, normalisers in self._softmaxes(
                features[:, batch].copy(), leaves[batch]
            ):
                gradient /= -normalisers[:, None]
                gradient.ravel()[targets] += 1
                np.add.at(self.weights.visits, rows.ravel(), 1.0)
                step_sizes = (
                    self.settings.rate
                    / (self.settings.patience + self.weights.visits[rows])
                ).astype(np.float32)
                for feature_rows, step_size in zip(rows, step_sizes):
                    flat_indices = np.repeat(feature_rows * len(columns), len(columns))
                    flat_indices += column_offsets
                    np.add.at(
                        weight_pairs,
                        flat_indices,
                        (gradient * step_size[:, None]).view(np.complex64).ravel(),
                    )
