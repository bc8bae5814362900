import hashlib
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from stayrank.llm.queries import PIECE_VOCABULARY, piece_digests
from stayrank.llm.sentence_pieces import PieceCodec, PieceModel, decode, encode
from stayrank.llm.word_cache import resolve_tokenizer_path
from stayrank.queries.tables import read_table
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
    " " * 7,
    "▁",
    "\n",
    "\x00",
    "a",
    "aa",
    "the",
    "ing",
    "=",
    "--",
    "..",
    "12",
    "é",
    "Ж",
    "漢",
    "😀",
    "𝔘",
    "<s>",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_VOCABULARY)
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_tokenizer_path(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_encoding_matches_sentencepiece(library, codec, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_encoding_matches_sentencepiece_on_repeated_chars_and_concatenated_pieces(
    library, model, codec
):
    rng, pieces = random.Random(0), list(model.scores)
    texts = [
        char * length + suffix
        for char in " -=a.*"
        for length in range(100)
        for suffix in ("", "x")
    ]
    texts += [*pieces, *("".join(rng.choices(pieces, k=6)) for _ in range(20_000))]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_prefix_table_contains_last_token_of_each_prefix(library, codec):
    word = "internationalization"
    assert codec.prefix_table(" " + word)[2:] == [
        library.encode(word[:end])[-1] for end in range(1, len(word) + 1)
    ]


@given(
    st.lists(
        st.lists(
            st.integers(0, 270)
            | st.integers(0, 31_999)
            | st.sampled_from([1, 35, 28_705])
        ),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=500)
def test_decoding_arbitrary_ids_matches_sentencepiece(library, codec, id_lists):
    assert codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


def test_encode_and_decode_handle_edge_case_rows(spark, library, model):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, prose(random.Random(1), 100_000), "漢字" * 50_000]
        ),
        (None, "x"),
        (50, "y"),
        (50, "y"),
    ]
    documents_df = table(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "'old' AS ids", "0 AS decoded"
    )
    expected = [
        (doc_id, text, ids := library.encode(text or ""), library.decode(ids))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        decode(encode(documents_df, model), model).collect()
    ) == to_sorted_tuples(expected)
    assert encode(make_documents_df(spark, []), model).collect() == []
    decoded_nulls_df = decode(
        table(spark, [(None,), ([None, 1, 264],)], "ids array<int>"), model
    )
    assert sorted(row.decoded for row in decoded_nulls_df.collect()) == ["", "a"]


def test_piece_digests_match_sentencepiece(spark, library, sample_dir):
    for row in (
        piece_digests(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    ):
        ids = library.encode(row.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        ]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(ids),
            *digests,
        ]
