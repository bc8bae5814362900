"""Corpus preprocessing pipeline: quality filtering, deduplication, PII masking and sequence packing.

Each stage reads the previous stage's output and is materialized as Parquet, so losing an executor
recomputes at most part of one stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.llm.jaccard import drop_near_duplicates
from stayrank.llm.neighbourhoods import SimilaritySettings
from stayrank.llm.pii import mask_pii
from stayrank.llm.quality import QualityClassifier
from stayrank.llm.queries import packing_layout
from stayrank.queries.tables import read_table
from stayrank.sources.storage import RollingStagingTable


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a compression-based classifier fitted on ``labels``. Null and empty texts are dropped."""
    return QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels")).keep_good(
        docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity >= 0.8 on five-word shingles, keeping one row per group with the smallest id.

    Exact duplicate rows also form a group. Texts without words never match and are always kept.
    """
    return drop_near_duplicates(docs, SimilaritySettings(width=5, threshold=0.8))


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and update ``n_chars`` for modified texts. All rows are kept, and null texts remain null."""
    masked_df = mask_pii(docs.select(F.struct("*").alias("original"), "text"))
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.expr("if(text <=> original.text, original.n_chars, length(text))"),
        )
    return masked_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 2,048-token sequences. A null text becomes a single EOS token."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("personal_data", mask_private_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    staging_table = RollingStagingTable()
    for _, apply_stage in STAGES:
        docs = staging_table.replace(apply_stage(spark, docs, sf_dir))
    return docs
