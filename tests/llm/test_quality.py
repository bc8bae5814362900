import random

import pytest

from stayrank.llm.quality import QualityClassifier, remove_boilerplate
from stayrank.llm.queries import in_fold, quality_scores
from stayrank.queries.tables import read_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    prose,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"


def labelled_corpus(spark):
    rng = random.Random(0)
    texts = [
        (junk if doc_id % 4 == 0 else prose)(rng, rng.randint(20, 300))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 != 0)) for doc_id in range(200)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 7),
        (999, 0),
    ]
    return make_documents_df(spark, texts), table(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def classifier(spark):
    return QualityClassifier.fit(*labelled_corpus(spark), max_per_class=60)


def test_held_out_accuracy_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    metric_exprs = (
        "avg(int(predicted = quality))",
        "avg(score - quality)",
        "avg(pow(score - quality, 2))",
    )
    accuracy, bias, brier = scored_df.selectExpr(*metric_exprs).first()
    assert accuracy > 0.98 and abs(bias) < 0.02 and brier < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    flipped_df = (
        labels_df.filter(in_fold(0))
        .withColumn("quality", 1 - labels_df.quality)
        .union(labels_df.filter(~in_fold(0)))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, sample_dir, "documents").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(
        quality_scores(spark, sample_dir).collect()
    )


def test_score_reflects_full_text_not_just_prefix(classifier):
    rng = random.Random(5)
    mostly_junk = prose(rng, 500) + junk(rng, 50_000)
    mostly_prose = junk(rng, 500) + prose(rng, 50_000)
    junk_score, prose_score = classifier.probabilities(
        [mostly_junk.encode(), mostly_prose.encode()]
    )
    assert junk_score < 0.1 and prose_score > 0.9


def test_remove_boilerplate_strips_shared_passages():
    footer = b"subscribe to our weekly newsletter today"
    excerpts = [
        b"first " + footer,
        b"second " + footer + b" and\nmore",
        b"a b c d e f",
        b"a b c d e f",
        b"",
    ]
    assert remove_boilerplate(excerpts) == [
        b"first ",
        b"second and\nmore",
        *excerpts[2:],
    ]


def test_scoring_and_filtering_handle_edge_case_rows(spark, classifier):
    text = prose(random.Random(6), 100)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, text), (50, text), (50, text)]
    documents_df = table(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "'old' AS score"
    )
    scored_rows = classifier.score(documents_df).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.score for row in scored_rows if not row.text} == {0.0}
    assert len({row.score for row in scored_rows if row.text == text}) == 1
    filtered_rows = classifier.keep_good(documents_df).collect()
    assert len(filtered_rows) == sum(row.score >= 0.3 for row in scored_rows) and {
        row.score for row in filtered_rows
    } == {"old"}


@pytest.mark.parametrize(
    "labels, lowest, highest", [([], 0.5, 0.5), ([(0, 1), (1, 1), (2, 0)], 0.5, 1)]
)
def test_fit_handles_too_few_labels(spark, labels, lowest, highest):
    documents_df = make_documents_df(spark, ["some words", "x", None])
    model = QualityClassifier.fit(documents_df, table(spark, labels, LABELS_SCHEMA))
    assert lowest <= model.probabilities([b"other words"])[0] <= highest
    assert model.score(documents_df.limit(0)).collect() == []
