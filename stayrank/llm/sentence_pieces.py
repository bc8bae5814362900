"""SentencePiece BPE encoding (using a prefix table) and decoding.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's concatenated strings gives the same two tokens. Each prefix of a text therefore
has exactly one possible last token. An Aho-Corasick automaton finds the pieces ending at each
position, the one compatible with the preceding prefix's last token is stored, and the ids are
recovered by backtracking. This takes linear time and never applies merges to the text.

The sentencepiece library is only used to load the model file. Encoding and decoding are map-only steps.
"""

import math
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.llm.batches import (
    flatten_lists,
    configure_text_tasks,
    slice_by_size,
    flatten_text_bytes,
    slice_texts,
    sanitize_text,
)
from stayrank.llm.word_cache import ENCODING_SLICE_BYTES, WordCache

_SPACE_MARK = "▁"
_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 1_000_000

# Decoding replaces each invalid UTF-8 byte with U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")

# One step in a piece's merge history: (first symbol, last symbol, score of the next merge).
_MergeStep = tuple[str, str, float]


def _merge_history(piece: str, scores: dict[str, float]) -> list[_MergeStep] | None:
    """Return the BPE merge steps (best pair first, leftmost on ties) that build ``piece``, or None if unreachable."""
    symbols, history = list(piece), []
    while len(symbols) > 1:
        merge_scores = [
            scores.get(left + right, -math.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        best_score = max(merge_scores)
        if best_score == -math.inf:
            return None
        history.append((symbols[0], symbols[-1], best_score))
        idx = merge_scores.index(best_score)
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
    return [*history, (piece, piece, -math.inf)]


@dataclass(frozen=True)
class PieceModel:
    """Model data needed for encoding and decoding. Pieces use plain spaces instead of the whitespace marker."""

    scores: dict[str, float]
    histories: dict[int, list[_MergeStep]]
    surfaces: list[bytes]
    byte_ids: list[int]
    opens_word: np.ndarray
    adds_space: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE model with byte fallback and identity normalisation; raise ValueError for any other model."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        vocab = [processor.id_to_piece(token_id) for token_id in range(len(processor))]
        pieces, surfaces, byte_ids = {}, [], {}
        for token_id, raw_piece in enumerate(vocab):
            if processor.is_byte(token_id):
                surfaces.append(bytes([int(raw_piece[1:-1], 16)]))
                byte_ids[surfaces[-1]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                pieces[token_id] = raw_piece.replace(_SPACE_MARK, " ")
                surfaces.append(pieces[token_id].encode())
        scores = {
            piece: processor.get_score(token_id) for token_id, piece in pieces.items()
        }

        probe = "A  ﬁ\tＡé "
        normalized = processor.normalize(probe).replace(_SPACE_MARK, " ")
        if (
            len(byte_ids) != 256
            or normalized.removeprefix(" ") != probe
            or not all(score.is_integer() for score in scores.values())
            or any(
                " " in piece.lstrip(" ") or not scores.keys() >= set(piece)
                for piece in scores
            )
        ):
            raise ValueError(
                f"{path} is not a word-wise BPE model with byte fallback and identity normalisation"
            )
        return cls(
            scores,
            {
                token_id: history
                for token_id, piece in pieces.items()
                if (history := _merge_history(piece, scores))
            },
            surfaces,
            [byte_ids[byte] for byte in sorted(byte_ids)],
            np.array([raw_piece.startswith(_SPACE_MARK) for raw_piece in vocab]),
            adds_space=normalized != probe,
        )


class PieceCodec:
    """Per-task encoder and decoder, holding the automaton and bounded caches of words and token pairs."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._lengths = {
            token_id: len(history[-1][0])
            for token_id, history in model.histories.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token_id, history in model.histories.items():
            self._automaton.add_word(
                history[-1][0], (token_id, self._lengths[token_id] - 1, {})
            )
        self._automaton.make_automaton()
        self._pairs_remembered = 0
        self._cache = WordCache(self._encode_words)

    def compatible(self, left: int, right: int) -> bool:
        """Replay both tokens' merges in score order and check that no merge across their boundary takes priority."""
        left_history = self._model.histories[left]
        right_history = self._model.histories[right]
        i = j = 0
        while True:
            (_, left_symbol, left_score), (right_symbol, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._model.scores.get(
                left_symbol + right_symbol, -math.inf
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def prefix_table(self, word: str) -> list[int]:
        """Return each prefix's last token, indexed by length; -1 if it is empty or ends in an unknown character."""
        last_tokens = [_NO_TOKEN] * (len(word) + 1)
        resolved_end = -1
        for end, (token_id, start_offset, pair_cache) in self._automaton.iter(word):
            if end == resolved_end:
                continue
            prev_id = last_tokens[end - start_offset]
            is_compatible = pair_cache.get(prev_id)
            if is_compatible is None:
                is_compatible = prev_id == _NO_TOKEN or self.compatible(
                    prev_id, token_id
                )
                if self._pairs_remembered < _PAIR_CACHE_SIZE:
                    self._pairs_remembered += 1
                    pair_cache[prev_id] = is_compatible
            if is_compatible:
                last_tokens[end + 1] = token_id
                resolved_end = end
        return last_tokens

    def _encode_word(self, word: str) -> list[int]:
        last_tokens = self.prefix_table(word)
        lengths = self._lengths
        ids, end = [], len(word)
        while end:
            token_id = last_tokens[end]
            if token_id == _NO_TOKEN:
                end -= 1
                ids.extend(
                    self._model.byte_ids[byte] for byte in reversed(word[end].encode())
                )
            else:
                end -= lengths[token_id]
                ids.append(token_id)
        ids.reverse()
        return ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._encode_word(word) for word in words.to_pylist()],
            pa.list_(pa.int32()),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        if self._model.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        data, offsets = flatten_text_bytes(texts)
        is_space = data == ord(" ")
        return self._cache.encode(
            data, offsets, np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = flatten_lists(id_lists)
        data, token_starts = flatten_text_bytes(self._surfaces.take(ids))
        starts = token_starts[offsets[:-1]]
        ends = token_starts[offsets[1:]]
        if self._model.adds_space:
            non_empty = starts < ends
            first_visible_ids = ids[
                np.searchsorted(token_starts, starts[non_empty], side="right") - 1
            ]
            starts[non_empty] += self._model.opens_word[first_visible_ids]
        # Control tokens have no text, but the bytes on either side must not combine into one character.
        control_offsets = token_starts[:-1][np.diff(token_starts) == 0].tolist()
        texts = []
        for start, end in zip(starts.tolist(), ends.tolist()):
            boundaries = [
                start,
                *control_offsets[
                    bisect(control_offsets, start) : bisect(control_offsets, end)
                ],
                end,
            ]
            texts.append(
                "".join(
                    _decode_utf8(data[lo:hi].tobytes())
                    for lo, hi in pairwise(boundaries)
                )
            )
        return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _broadcast_model(df: DataFrame, model: PieceModel):
    configure_text_tasks(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(model)


def encode(
    df: DataFrame, model: PieceModel, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Add the token ids of each full text as ``output_col``, without BOS or EOS ids.

    Null or empty text produces no ids. Rows are encoded independently, including duplicates. All other
    columns pass through; an existing column named ``output_col`` is replaced.
    """
    model_broadcast = _broadcast_model(df, model)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model_broadcast.value)
        for texts in batches:
            for rows in slice_texts(texts, ENCODING_SLICE_BYTES):
                yield codec.encode(texts[rows])

    return df.withColumn(output_col, encode_udf(sanitize_text(text_col)))


def decode(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Add the decoded text of each list of token ids as ``output_col``, replacing any column of that name.

    A null or empty list decodes to an empty string. Null ids and control ids are skipped, and an
    out-of-vocabulary id fails the job.
    """
    model_broadcast = _broadcast_model(df, model)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model_broadcast.value)
        for id_lists in batches:
            for rows in slice_by_size(
                4 * pc.list_value_length(id_lists).fill_null(0).to_numpy(),
                ENCODING_SLICE_BYTES,
            ):
                yield codec.decode(id_lists[rows])

    return df.withColumn(
        output_col, decode_udf(F.array_compact(F.col(ids_col).cast("array<int>")))
    )


def round_trip(
    df: DataFrame, model: PieceModel, text_col: str = "text", output_col: str = "pieces"
) -> DataFrame:
    """Encode and then decode in one pass, adding ``output_col`` as a struct of ``ids`` and ``decoded``."""
    model_broadcast = _broadcast_model(df, model)

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model_broadcast.value)
        for texts in batches:
            for rows in slice_texts(texts, ENCODING_SLICE_BYTES):
                ids = codec.encode(texts[rows])
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["ids", "decoded"]
                )

    return df.withColumn(output_col, round_trip_udf(sanitize_text(text_col)))
