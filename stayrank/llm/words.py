"""Vectorized word splitting, word hashing and shingling on Arrow arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stayrank.llm.batches import (
    lengths_to_offsets,
    positions_within_runs,
    flatten_text_bytes,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class HashedWords(NamedTuple):
    """The flattened words of a batch of texts: word hashes, two-byte word prefixes and per-text offsets."""

    hashes: np.ndarray
    initials: np.ndarray
    offsets: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Lowercase ASCII letters, split on ASCII whitespace, and compute a 64-bit hash of each full word."""
    data, offsets = flatten_text_bytes(pc.ascii_lower(texts))
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    lengths = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1 - starts

    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + lengths.view(np.uint64) * _HASH_MULTIPLIER)
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - byte_offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return HashedWords(
        hashes, prefixes.astype(np.uint16).byteswap(), np.searchsorted(starts, offsets)
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, plus per-text offsets.

    A text shorter than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words = hash_words(texts)
    n_words = np.diff(words.offsets)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width - 1), 0)
    rolling_hashes = padded[: len(padded) - width + 1].copy()
    for step in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    text_starts = words.offsets[:-1] + np.arange(len(counts)) * (width - 1)
    shingles = mix64(
        rolling_hashes[np.repeat(text_starts, counts) + positions_within_runs(counts)]
    ).view(np.int64)

    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )
