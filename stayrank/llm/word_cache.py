"""Word-level tokenization cache, so that each task tokenizes a distinct word only once."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayrank.llm.batches import to_list_array

# Larger slices contain more duplicate words and amortize the cache lookup, which runs once per slice.
ENCODING_SLICE_BYTES = 3 << 20


def resolve_tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


class WordCache:
    """Caches token ids per word up to ``max_bytes``, without eviction. Words that do not fit are re-encoded."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = 48 << 20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text in ``data``. ``split_points`` are byte offsets no token can span."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(
            token_ids.values,
            token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        query_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        token_ids = self._ids
        if len(misses):
            cache_indices[misses] = len(token_ids) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            token_ids = pa.concat_arrays([token_ids, self._encode_words(new_words)])
            if (
                token_ids.nbytes + self._words.nbytes + new_words.nbytes
                <= self._max_bytes
            ):
                self._words, self._ids = (
                    pa.concat_arrays([self._words, new_words]),
                    token_ids,
                )
        return token_ids.take(cache_indices)
