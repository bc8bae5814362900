"""Byte-level BPE tokenization and chunking of documents to a maximum context length."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayrank.llm.batches import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    positions_within_runs,
    configure_text_tasks,
    split_batches,
    flatten_text_bytes,
    sanitize_text,
)
from stayrank.llm.word_cache import ENCODING_SLICE_BYTES, WordCache

# UTF-8 lead bytes that never start a whitespace character.
_NON_WHITESPACE_LEAD_BYTES = [
    *range(0x21, 0x7F),
    *range(0xC3, 0xE1),
    *range(0xE4, 0xF5),
]

_WORDS_PER_CALL = 64


class ByteTokenizer:
    """Caching tokenizer that produces the same ids as ``tokenizers`` but encodes each distinct word only once.

    The byte-level pre-tokenizer always starts a new token at a space followed by a non-whitespace
    character, so texts can be split there and the resulting words concatenated in any order.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                " " in token["content"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                "the tokenizer must be byte-level BPE that neither normalises nor pads its input"
            )
        # Each Spark task has one core, so tokenizer threads would only increase memory usage.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        byte_lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self._widths = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )
        self._opens_word = np.isin(np.arange(256), _NON_WHITESPACE_LEAD_BYTES)
        self._opens_word[[token["content"].encode()[0] for token in added_tokens]] = (
            False
        )
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        data, offsets = flatten_text_bytes(texts)
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        return self._cache.encode(
            data, offsets, space_indices[self._opens_word[data[space_indices + 1]]]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_text_bytes(words)
        starts = offsets[:-1]
        can_concat = (data[starts] == ord(" ")) & self._opens_word[
            data.take(starts + 1, mode="clip")
        ]
        can_concat &= np.diff(offsets) > 1
        can_concat[::_WORDS_PER_CALL] = False
        bounds = [*starts[~can_concat].tolist(), len(data)]
        raw_bytes = data.tobytes()
        encodings = (
            self._tokenizer.encode_batch_fast(
                [raw_bytes[start:end].decode()], add_special_tokens=False
            )[0].ids
            for start, end in zip(bounds, bounds[1:])
        )
        token_ids = np.fromiter(chain.from_iterable(encodings), np.int32)
        return to_list_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._widths[token_ids]), offsets),
        )


def _chunk_token_ids(
    doc_ids: pa.Array, id_lists: pa.ListArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    ids, offsets = flatten_lists(id_lists)
    ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    n_chunks = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_idx = positions_within_runs(n_chunks)
    end = doc_lengths[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * max_length
    start = np.maximum(end - max_length, 0)
    byte_offsets = pa.array(4 * lengths_to_offsets(end - start), pa.int32())
    tokens = pa.Array.from_buffers(
        pa.binary(), len(doc_idx), [None, byte_offsets.buffers()[1], pa.py_buffer(ids)]
    )
    return pa.record_batch(
        [doc_ids.take(doc_idx), chunk_idx.astype(np.int32), start, end - start, tokens],
        ["doc_id", "piece", "start", "length", "tokens"],
    )


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    eos_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result into chunks of at most ``max_length`` tokens.

    Returns ``doc_id, piece, start, length, tokens``, where ``tokens`` holds little-endian uint32 ids.
    Only a document's first chunk can be shorter than ``max_length``. A null or empty text yields one chunk
    containing ``eos_id``. Each row is a document, even if its id is null or duplicated; other columns are ignored.
    """
    spark = documents.sparkSession
    configure_text_tasks(spark)
    tokenizer_json_bc = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_json_bc.value)
        for batch in split_batches(batches, ENCODING_SLICE_BYTES):
            yield _chunk_token_ids(
                batch["doc_id"], tokenizer.encode(batch["text"]), max_length, eos_id
            )

    texts_df = documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, tokens binary",
    )
