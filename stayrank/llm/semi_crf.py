"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over the segments of a text.

A labelling segments the tokens into entities of bounded length and single outside (non-entity)
tokens. Its score is the sum of the entities' span-level feature weights and the transition weights
between adjacent labels. Training maximises conditional likelihood with forward-backward; decoding
runs Viterbi jointly over boundaries and entity types. Label 0 is the outside label.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from stayrank.llm.pii_patterns import Span
from stayrank.llm.pii_segments import SegmentFeatures, Lattice, build_lattices

_IMPOSSIBLE_SCORE = -1e4
_BATCH_LATTICES = 48
_SEGMENT_CACHE_SIZE = 20_000


class _TrainingExample(NamedTuple):
    """A training lattice with each segment's end, length, feature indices and gold label (0: no entity)."""

    n_tokens: int
    ends: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    true_path: list[int]


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis=axis, keepdims=True)
    return (
        max_value
        + np.log(np.exp((values - max_value).clip(-60)).sum(axis=axis, keepdims=True))
    ).squeeze(axis)


def _log_matmul(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Compute ``log(exp(values) @ factors)`` in a numerically stable way."""
    max_value = values.max(axis=-1, keepdims=True)
    return max_value + np.log(np.exp((values - max_value).clip(-60)) @ factors)


def forward_backward(
    scores: np.ndarray, seq_lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on ``scores[lattice, end, length - 1, label]``, padded with ``_IMPOSSIBLE_SCORE``.

    Returns the marginal probability of each segment and the expected count of each transition.
    """
    n_lattices, n_ends, max_span_len, n_labels = scores.shape
    transitions = transitions.astype(scores.dtype)
    exp_transitions = np.exp(transitions)
    alpha_end, alpha_start, beta_start, beta_end = np.full(
        (4, n_lattices, n_ends, n_labels), _IMPOSSIBLE_SCORE, scores.dtype
    )
    alpha_end[:, 0, 0] = 0
    path_scores = np.full_like(scores, _IMPOSSIBLE_SCORE)
    for end in range(n_ends):
        if lookback := min(end, max_span_len):
            path_scores[:, end, :lookback] = (
                alpha_start[:, end - lookback : end][:, ::-1]
                + scores[:, end, :lookback]
            )
            alpha_end[:, end] = _logsumexp(path_scores[:, end, :lookback], 1)
        alpha_start[:, end] = _log_matmul(alpha_end[:, end], exp_transitions)
    log_z = alpha_start[np.arange(n_lattices), seq_lengths, 0][:, None, None]

    for start in reversed(range(n_ends)):
        if (offsets := np.arange(min(n_ends - 1 - start, max_span_len))).size:
            beta_start[:, start] = _logsumexp(
                scores[:, start + 1 + offsets, offsets]
                + beta_end[:, start + 1 + offsets],
                1,
            )
        beta_start[seq_lengths == start, start, 0] = 0
        beta_end[:, start] = _log_matmul(beta_start[:, start], exp_transitions.T)
    path_scores += (beta_end - log_z)[:, :, None]
    transition_log_probs = (
        alpha_end[..., None] + transitions + (beta_start - log_z)[:, :, None]
    )
    return np.exp(path_scores.clip(-60, out=path_scores), out=path_scores), np.exp(
        transition_log_probs.clip(-60)
    ).sum(axis=(0, 1))


@dataclass(frozen=True)
class SemiCrf:
    """``weights`` has a row per feature and a column per entity type; row 0 is for unseen features and stays zero."""

    kinds: tuple[str, ...]
    feature_rows: dict[tuple, int]
    weights: np.ndarray
    transitions: np.ndarray
    _remembered: dict[SegmentFeatures, np.ndarray] = field(
        default_factory=dict, repr=False
    )

    @classmethod
    def fit(
        cls,
        annotated_texts: Iterable[tuple[str, Sequence[Span]]],
        epochs: int = 6,
        learning_rate: float = 0.5,
        weight_decay: float = 2e-3,
    ) -> "SemiCrf":
        """Train on texts and their gold spans with AdaGrad. Spans that are not candidate segments are ignored."""
        annotated_texts = list(annotated_texts)
        kinds = tuple(
            sorted({span.kind for _, spans in annotated_texts for span in spans})
        )
        feature_rows: dict[tuple, int] = {}
        examples = [
            _build_training_example(
                lattice,
                {(span.start, span.end): kinds.index(span.kind) + 1 for span in spans},
                feature_rows,
            )
            for text, spans in annotated_texts
            for lattice in build_lattices(text)
        ]
        examples.sort(key=lambda example: example.n_tokens // 8)
        batches = [
            examples[start : start + _BATCH_LATTICES]
            for start in range(0, len(examples), _BATCH_LATTICES)
        ]
        model = cls(
            kinds,
            feature_rows,
            np.zeros((len(feature_rows) + 1, len(kinds))),
            np.zeros([len(kinds) + 1] * 2),
        )
        grad_sq_sum = np.ones_like(model.weights)
        transition_grad_sq_sum = np.ones_like(model.transitions)
        for batch_idx in np.random.default_rng(0).permutation(
            np.tile(np.arange(len(batches)), epochs)
        ):
            rows, gradient, transition_gradient = model._gradient(batches[batch_idx])
            gradient += weight_decay * model.weights[rows]
            grad_sq_sum[rows] += gradient**2
            model.weights[rows] -= learning_rate * gradient / np.sqrt(grad_sq_sum[rows])
            transition_grad_sq_sum += transition_gradient**2
            model.transitions[:] -= (
                learning_rate * transition_gradient / np.sqrt(transition_grad_sq_sum)
            )
        return model

    def _gradient(
        self, batch: Sequence[_TrainingExample]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active weight rows, their gradient and the transition gradient (expected minus gold counts)."""
        seq_lengths, *columns, gold_paths = zip(*batch)
        ends, lengths, features, labels = map(np.concatenate, columns)
        example_idx = np.repeat(
            np.arange(len(batch)), [len(example.ends) for example in batch]
        )
        seq_lengths = np.array(seq_lengths)
        scores = np.full(
            (len(batch), seq_lengths.max() + 1, lengths.max(), len(self.transitions)),
            _IMPOSSIBLE_SCORE,
            np.float32,
        )
        scores[:, 1:, 0, 0] = np.where(
            np.arange(seq_lengths.max()) < seq_lengths[:, None], 0, _IMPOSSIBLE_SCORE
        )
        scores[example_idx, ends, lengths - 1, 1:] = sum(
            self.weights.take(rows, axis=0) for rows in features.T
        )

        marginals, transition_gradient = forward_backward(
            scores, seq_lengths, self.transitions
        )
        residuals = marginals[example_idx, ends, lengths - 1, 1:] - (
            labels[:, None] == np.arange(1, len(self.transitions))
        )
        is_active = np.bincount(features.ravel()) > 0
        rows = np.flatnonzero(is_active)
        active_idx = (np.cumsum(is_active) - 1)[features]
        gradient = np.zeros((len(rows), len(self.kinds)))
        for kind, column in enumerate(residuals.T):
            gradient[:, kind] = np.bincount(
                active_idx.ravel(), np.repeat(column, features.shape[1])
            )
        for path in gold_paths:
            np.subtract.at(transition_gradient, (path[:-1], path[1:]), 1)
        return rows, gradient, transition_gradient

    def _scores(self, segment: SegmentFeatures) -> np.ndarray:
        if (scores := self._remembered.get(segment)) is None:
            if len(self._remembered) >= _SEGMENT_CACHE_SIZE:
                self._remembered.clear()
            rows = [self.feature_rows.get(name, 0) for name in segment.features()]
            scores = self._remembered[segment] = np.add.reduce(
                self.weights.take(rows, axis=0)
            )
        return scores

    def segment_scores(self, lattice: Lattice, last_idx: int) -> np.ndarray:
        """Return the score per entity type of each segment that ends at lattice token ``last_idx``."""
        return np.array(
            list(
                map(
                    self._scores,
                    lattice.tokens.describe(
                        lattice.openings[last_idx], lattice.first + last_idx
                    ),
                )
            )
        )

    def decode(self, lattice: Lattice) -> Iterator[Span]:
        """Yield the Viterbi path's entities in reverse order. Ties prefer the outside label, then shorter segments."""
        shape = (len(lattice.openings) + 1, len(self.transitions))
        viterbi = np.empty(shape)
        prev_labels = np.zeros(shape, np.int16)
        segment_starts = np.zeros(shape, np.int32)
        viterbi[0] = self.transitions[0]
        for end, candidate_starts in enumerate(lattice.openings, 1):
            best_scores = np.full(shape[1], -np.inf)
            best_scores[0], segment_starts[end, 0] = viterbi[end - 1, 0], end - 1
            if candidate_starts:
                starts = np.array(candidate_starts) - lattice.first
                path_scores = viterbi[starts, 1:] + self.segment_scores(
                    lattice, end - 1
                )
                best_scores[1:], segment_starts[end, 1:] = (
                    path_scores.max(axis=0),
                    starts[path_scores.argmax(axis=0)],
                )
            transition_scores = best_scores[:, None] + self.transitions
            viterbi[end], prev_labels[end] = transition_scores.max(
                axis=0
            ), transition_scores.argmax(axis=0)

        end = len(lattice.openings)
        label = 0
        tokens = lattice.tokens
        while end:
            label = prev_labels[end, label]
            start = segment_starts[end, label]
            if label:
                yield Span(
                    self.kinds[label - 1],
                    tokens.starts[lattice.first + start],
                    tokens.ends[lattice.first + end - 1],
                )
            end = start

    def spans(self, text: str) -> list[Span]:
        """Return all entities in ``text``, sorted by start offset."""
        return sorted(
            (span for lattice in build_lattices(text) for span in self.decode(lattice)),
            key=lambda span: span.start,
        )


def _build_training_example(
    lattice: Lattice,
    gold_labels: dict[tuple[int, int], int],
    feature_rows: dict[tuple, int],
) -> _TrainingExample:
    tokens = lattice.tokens
    segments = []
    gold_path = [0]
    prev_entity_end = 0
    for end, candidate_starts in enumerate(lattice.openings, 1):
        last_idx = lattice.first + end - 1
        for first_idx, segment in zip(
            candidate_starts, tokens.describe(candidate_starts, last_idx)
        ):
            start = first_idx - lattice.first
            label = (
                gold_labels.get((tokens.starts[first_idx], tokens.ends[last_idx]), 0)
                if start >= prev_entity_end
                else 0
            )
            if label:
                gold_path = [*gold_path, *[0] * (start - prev_entity_end), label]
                prev_entity_end = end
            rows = [
                feature_rows.setdefault(name, len(feature_rows) + 1)
                for name in segment.features()
            ]
            segments.append((end, end - start, rows, label))
    gold_path += [0] * (len(lattice.openings) - prev_entity_end + 1)
    return _TrainingExample(
        len(lattice.openings), *map(np.array, zip(*segments)), gold_path
    )
