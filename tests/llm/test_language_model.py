import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stayrank.llm.language_model import LanguageModel
from stayrank.llm.maxent import MaxEntSettings, tokenize
from stayrank.llm.queries import language_model_scores
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    table,
    tokenize_words,
)

SMALL_MODEL_SETTINGS = MaxEntSettings(table_bits=14)
VOCABULARY = [f"{letter}{number}" for letter in "abcde" for number in range(8)]


def make_skip_gram_text(rng, distance):
    """Generate text in which each word is usually determined by the word ``distance`` positions earlier."""
    word_ids = rng.choices(range(40), k=distance)
    while len(word_ids) < 60:
        word_ids.append(
            (word_ids[-distance] * 7 + 3) % 40
            if rng.random() < 0.8
            else rng.randrange(40)
        )
    return " ".join(VOCABULARY[word_id] for word_id in word_ids)


@pytest.fixture(scope="module", params=[1, 3], ids=["bigram", "skip"])
def trained(spark, request):
    rng = random.Random(0)
    train_df = make_documents_df(
        spark, [make_skip_gram_text(rng, request.param) for _ in range(2500)]
    )
    return (
        LanguageModel.fit(train_df, SMALL_MODEL_SETTINGS, tokens_per_task=20_000),
        request.param,
    )


def test_model_learns_context(spark, trained):
    model, distance = trained
    rng = random.Random(1)
    original_text = make_skip_gram_text(rng, distance)
    shuffled_text = " ".join(rng.sample(original_text.split(), 60))
    original_row, shuffled_row = sorted(
        model.score(make_documents_df(spark, [original_text, shuffled_text])).collect()
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert (
        original_row.score > 0.6 * original_row.base_score
        and shuffled_row.score < shuffled_row.base_score
    )
    assert (
        model.maxent.weights.visits.sum()
        == model.n_tokens
        * len(SMALL_MODEL_SETTINGS.contexts)
        * SMALL_MODEL_SETTINGS.class_levels
    )


def test_next_token_probabilities_sum_to_one(trained):
    model, _ = trained
    tokens = tokenize(pa.array([f"a1 c3 e0 {word}" for word in [*VOCABULARY, ""]]))
    next_token_indices = tokens.offsets[:-1] + 3
    counts = model.head[tokens.hashes[next_token_indices].view(np.int64)].to_numpy()
    total_mass = (
        (counts + 0.5) * 10 ** model.maxent.gains(tokens)[next_token_indices]
    ).sum() + 0.5
    assert total_mass / (model.n_tokens + 0.5 * (model.n_words + 1)) == pytest.approx(
        1, abs=1e-5
    )


def test_counts_are_exact_whether_broadcast_or_joined(spark):
    rng = random.Random(2)
    train_texts = [*EDGE_CASE_TEXTS, *(prose(rng, 200) for _ in range(30))]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "never seen", prose(rng, 100_000)]),
        (None, "ka lo"),
        (99, "ka"),
        (99, "ka"),
    ]
    documents_df = table(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "0 AS score", "0 AS row", "0 AS tail"
    )
    counts = Counter(
        token for text in train_texts for token in [*tokenize_words(text), " "]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scores = []
    for head_words in (200, 10_000):
        model = LanguageModel.fit(
            make_documents_df(spark, train_texts),
            SMALL_MODEL_SETTINGS,
            passes=1,
            head_words=head_words,
        )
        assert (model.n_tokens, model.n_words) == (counts.total(), len(counts)) and len(
            model.head
        ) <= head_words
        scored_rows = model.score(documents_df).orderBy("doc_id").collect()
        assert len(scored_rows) == len(rows)
        for row in scored_rows:
            tokens = [*tokenize_words(dict(rows)[row.doc_id]), " "]
            assert (row.n_tokens, row.n_known) == (
                len(tokens),
                sum(token in counts for token in tokens),
            )
            assert row.base_score == pytest.approx(
                sum(math.log10((counts[t] + 0.5) / smoothed_total) for t in tokens),
                rel=1e-10,
            )
        scores.append([row.score for row in scored_rows])
    assert scores[0] == pytest.approx(scores[1], rel=1e-6) and max(scores[0]) < 0


def test_handles_empty_training_set(spark):
    empty_df = make_documents_df(spark, [])
    model = LanguageModel.fit(empty_df, SMALL_MODEL_SETTINGS, passes=1)
    assert model.score(empty_df).collect() == []
    assert tuple(
        model.score(make_documents_df(spark, ["two words"])).first()
    ) == pytest.approx((0, 3, 0, 0, 0, 1))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    scores_df = language_model_scores(spark, str(data_root / "sf0.01")).filter(
        "held_out"
    )
    gain_per_token, improved_fraction = scores_df.selectExpr(
        "sum(score - base_score) / sum(n_tokens)", "avg(int(score > base_score))"
    ).first()
    assert gain_per_token > 0.1 and improved_fraction > 0.85
