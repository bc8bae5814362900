import random

import corpus_pipeline
from stayrank.sources.storage import stage
from tests.llm.corpus import apply_random_edits, junk, prose, table

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, "hot", text and len(text) or None)
        for doc_id, text in texts
    ]
    documents_df = table(spark, rows, CORPUS_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS original", "3 AS row", "4 AS length"
    )
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_pipeline_filters_deduplicates_redacts_and_packs(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {doc_id: prose(rng, 300) for doc_id in range(60)} | {
        60: prose(rng, 30_000)
    }
    # The email address is fictitious.
    pii_text = f"{prose(rng, 100)} jo@example.org {prose(rng, 100)}"
    texts = [
        *clean_texts.items(),
        *((doc_id, junk(rng, 200)) for doc_id in range(100, 130)),
        (5, clean_texts[5]),
        (None, clean_texts[6]),
    ]
    texts += [
        (200, None),
        (201, ""),
        (202, clean_texts[0]),
        (203, apply_random_edits(rng, clean_texts[1], 3)),
        (204, pii_text),
    ]
    documents_df = write_corpus(
        spark,
        tmp_path,
        texts,
        [(doc_id, int(doc_id < 100)) for doc_id in range(10, 125)],
    )
    schema, stage_outputs = documents_df.dtypes, []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        documents_df = stage(apply_stage(spark, documents_df, str(tmp_path)))
        assert documents_df.dtypes == schema
        stage_outputs.append(documents_df.orderBy("doc_id").collect())

    assert [row.doc_id for row in stage_outputs[0]] == [
        None,
        *sorted([*clean_texts, 5]),
        202,
        203,
        204,
    ]
    assert [row.doc_id for row in stage_outputs[1]] == [*clean_texts, 204]
    assert stage_outputs[2][:-1] == stage_outputs[1][:-1]
    assert (
        stage_outputs[2][-1].text == pii_text.replace("jo@example.org", "<EMAIL>")
        and stage_outputs[2][-1].n_chars == len(pii_text) - 7
    )
    packed_df = corpus_pipeline.pack_sequences(spark, documents_df, str(tmp_path))
    assert sorted(row.doc_id for row in packed_df.filter("piece = 0").collect()) == [
        *clean_texts,
        204,
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
