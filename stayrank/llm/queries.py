"""Predefined corpus queries over a directory of tables: ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.llm import packing, sentence_pieces, warc
from stayrank.llm.byte_tokens import tokenize_and_chunk
from stayrank.llm.jaccard import jaccard_join
from stayrank.llm.language_model import LanguageModel
from stayrank.llm.near_vectors import find_near_duplicate_vectors
from stayrank.llm.neighbourhoods import SimilaritySettings
from stayrank.llm.neighbours import nearest_neighbours
from stayrank.llm.pii import detect_pii
from stayrank.llm.pii_patterns import PATTERN_KINDS
from stayrank.llm.quality import KEEP_THRESHOLD, QualityClassifier
from stayrank.llm.word_cache import resolve_tokenizer_path
from stayrank.queries.tables import read_table
from stayrank.sources.storage import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def in_fold(fold: int) -> Column:
    """Return a predicate for membership in the given fold, one of five assigned by hashing ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == fold, F.lit(False))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"),
        SimilaritySettings(width=3, threshold=0.9),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out one of five folds from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    classifier = QualityClassifier.fit(
        documents, read_table(spark, data_dir, "labels").filter(~in_fold(0))
    )
    predicted = (F.col("score") >= KEEP_THRESHOLD).cast("int").alias("predicted")
    return classifier.score(documents).select(
        "doc_id", in_fold(0).alias("held_out"), "score", predicted
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to the new directory ``output`` and return the records read back."""
    output = output or new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), output)
    records = warc.read_archive(spark, output)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on four of five folds."""
    documents = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(documents.filter(~in_fold(1)))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    chunks = tokenize_and_chunk(
        documents, resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing layout for all documents."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of regex-matched PII spans, plus all spans serialized as a string."""

    def serialize_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    spans_df = detect_pii(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return spans_df.withColumn(
        "base", F.expr("filter(spans, s -> s.by_pattern)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({serialize_spans_sql('base')}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model = sentence_pieces.PieceModel.load(
        resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return sentence_pieces.round_trip(
        read_table(spark, data_dir, "documents"), model
    ).selectExpr(
        "doc_id",
        "bigint(size(pieces.ids)) AS n_tokens",
        "sha2(array_join(CAST(pieces.ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(pieces.decoded, 256) AS decoded_sha256",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours, among all vectors, of each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)
