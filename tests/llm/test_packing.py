import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayrank.llm.byte_tokens import ByteTokenizer, tokenize_and_chunk
from stayrank.llm.packing import (
    assemble_sequences,
    pack_chunks,
    place_by_sum_of_squares,
)
from stayrank.llm.queries import BYTE_VOCABULARY
from stayrank.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    to_sorted_tuples,
    prose,
    table,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "a",
    "The",
    "'s",
    "'",
    "12",
    "é",
    "Ж",
    "漢",
    "😀",
    ".",
    "<",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def cached(library):
    return ByteTokenizer(library.to_str())


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_cached_encoding_matches_reference_tokenizer(library, cached, texts):
    assert cached.encode(pa.array(texts)).to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 12), max_size=60))
@settings(deadline=None)
def test_every_placement_minimises_the_sum_of_squares(lengths):
    def sum_of_squares(loads):
        return sum(count**2 for load, count in Counter(loads).items() if 0 < load < 12)

    bins, offsets = place_by_sum_of_squares(
        np.array(lengths, int), 12, free_bins=len(lengths)
    )
    loads = [0] * len(lengths)
    for length, bin_index, offset in zip(lengths, bins, offsets):
        candidate_costs = [
            sum_of_squares([*loads[:n], load + length, *loads[n + 1 :]])
            for n, load in enumerate(loads)
            if load + length <= 12
        ]
        assert offset == loads[bin_index] <= 12 - length
        loads[bin_index] += length
        assert sum_of_squares(loads) == min(candidate_costs)


def test_chunking_and_packing_preserve_all_tokens(spark, library):
    boundary_texts = ["a" + " a" * (n_tokens - 2) for n_tokens in (64, 65, 128)]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *boundary_texts, prose(random.Random(0), 20_000)]
        ),
        (None, "no id"),
        (77, "twice"),
        (77, "twice"),
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    documents_df = table(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "0 AS length", "0 AS tokens"
    )
    chunks_df = tokenize_and_chunk(
        documents_df, resolve_tokenizer_path(BYTE_VOCABULARY), max_length=64
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'x' AS shard", "'x' AS offset"),
        capacity=64,
        shard_pieces=300,
    )
    packed_rows = packed_df.collect()
    assert to_sorted_tuples(row[:5] for row in packed_rows) == to_sorted_tuples(
        expected
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "tokens").collect()
    )
    assert max(map(len, sequences.values())) == 4 * 64
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.tokens)
        for row in packed_rows
    )


def test_packing_is_efficient_with_skewed_lengths(spark):
    lengths = np.random.default_rng(0).lognormal(6.3, 0.9, 9000).astype(int) % 2048 + 1
    lengths[::3] = 300
    packed_df = pack_chunks(
        table(spark, zip(lengths.tolist()), "length long"), shard_pieces=3000
    )
    loads = [row[1] for row in packed_df.groupBy("sequence_id").sum("length").collect()]
    assert (
        max(loads) <= 2048
        and sum(loads) == lengths.sum()
        and len(loads) < 1.01 * lengths.sum() / 2048
    )


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                make_documents_df(spark, []), resolve_tokenizer_path(BYTE_VOCABULARY)
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(table(spark, [(None,), (2049,), (1,)], "length long"))
