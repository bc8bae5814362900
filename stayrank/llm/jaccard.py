"""Near-duplicate detection and removal using an exact n-gram Jaccard similarity join.

Identical shingle sets are deduplicated first. ``assign_regions`` then partitions the candidates to avoid
comparing unrelated texts, ``regions`` finds all matches using pivots and triangle-inequality pruning, and
``components`` groups the matches into connected components. Shingles are compared by their 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.llm.batches import configure_text_tasks, sanitize_text
from stayrank.llm.components import connected_components
from stayrank.llm.neighbourhoods import (
    SimilaritySettings,
    filter_candidate_sketches,
    assign_regions,
    compute_sketches,
    compute_full_shingle_sets,
)
from stayrank.llm.regions import RegionLimits, join_regions
from stayrank.operators.joins import broadcast_if_small
from stayrank.sources.storage import Workspace, stage


def _row_key(documents: DataFrame) -> Column:
    """Hash the id and text into a key that distinguishes rows with null or duplicate ids."""
    return F.xxhash64(
        documents["doc_id"].cast("long"), sanitize_text(documents["text"])
    )


def _assign_duplicate_groups(
    documents: DataFrame,
    similarity: SimilaritySettings,
    limits: RegionLimits,
    count_links: bool,
) -> DataFrame:
    """Return ``doc_id, row_key, n_shingles, n_links`` per row, plus its group's ``first`` row (null if unique)."""
    spark = documents.sparkSession
    configure_text_tasks(spark)
    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        _row_key(documents).alias("row_key"),
        sanitize_text("text").alias("text"),
    )
    with Workspace(spark) as workspace:
        with Workspace(spark) as sketch_workspace:
            sketches_df = sketch_workspace.stage(compute_sketches(texts_df, similarity))
            metadata_df = workspace.stage(sketches_df.drop("shown"))
            distinct_df = workspace.stage(
                metadata_df.filter("n_shingles > 0")
                .groupBy("fingerprint")
                .agg(
                    F.expr("min(node) AS node"),
                    F.expr("count(*) AS copies"),
                    F.expr(
                        "min(struct(doc_id IS NULL AS unnamed, doc_id, row_key)) AS first"
                    ),
                )
            )
            candidates_df = workspace.stage(
                filter_candidate_sketches(sketches_df, similarity).join(
                    distinct_df, "node", "semi"
                )
            )
        shingles_df = workspace.stage(
            compute_full_shingle_sets(texts_df, candidates_df, similarity)
        )
        regions_df = assign_regions(shingles_df, similarity, workspace).join(
            distinct_df.select("node", "copies"), "node"
        )
        edges_df = workspace.stage(
            join_regions(regions_df, similarity, limits, count_links, workspace)
        )

        endpoints_df = edges_df.selectExpr(
            "stack(2, node, partners, root, 0L) AS (node, partners)"
        )
        members_df = workspace.stage(
            distinct_df.join(
                endpoints_df.groupBy("node").agg(F.sum("partners").alias("partners")),
                "node",
                "left",
            )
            .filter("copies > 1 OR partners IS NOT NULL")
            .join(connected_components(edges_df.select("node", "root")), "node", "left")
            .withColumn("n_links", F.expr("copies - 1 + coalesce(partners, 0)"))
            .selectExpr(
                "fingerprint", "first", "coalesce(root, node) AS root", "n_links"
            )
        )
        canonical_df = broadcast_if_small(
            members_df.groupBy("root").agg(F.min("first").alias("first"))
        )
        return stage(
            metadata_df.join(
                members_df.drop("first").join(canonical_df, "root"),
                "fingerprint",
                "left",
            ).selectExpr(
                "doc_id",
                "row_key",
                "n_shingles",
                "coalesce(n_links, 0) AS n_links",
                "first",
            )
        )


def jaccard_join(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    count_links: bool = False,
    limits: RegionLimits = RegionLimits(),
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest id in the row's connected component, including its own. The threshold
    is inclusive. ``count_links`` adds ``n_links``, the number of other rows that match directly. This requires
    an all-pairs comparison within each group of distinct near-duplicates, which components alone do not need.

    Null texts and texts without words have no shingles and never match. Each row is a separate document, so
    duplicate rows match each other. Rows with a null id match as usual but never supply the component id.
    Empty input produces an empty result, and other columns are ignored.
    """
    grouped_df = _assign_duplicate_groups(documents, similarity, limits, count_links)
    columns = ["doc_id", "n_shingles", "coalesce(first.doc_id, doc_id) AS component_id"]
    return grouped_df.selectExpr(*columns, *["n_links"] * count_links)


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    limits: RegionLimits = RegionLimits(),
) -> DataFrame:
    """Keep exactly one row per ``jaccard_join`` component, choosing a row with the smallest id.

    Texts without words are never treated as duplicates, so they are all kept. All columns are preserved.
    """
    canonical_counts_df = stage(
        _assign_duplicate_groups(documents, similarity, limits, count_links=False)
        .filter("first IS NOT NULL")
        .groupBy("doc_id", "row_key")
        .agg(
            F.expr(
                "count_if(row_key = first.row_key AND doc_id <=> first.doc_id) AS winners"
            )
        )
    )
    n_keys, n_duplicate_keys = canonical_counts_df.selectExpr(
        "count(*)", "count_if(winners > 1)"
    ).first()
    canonical_counts_df = broadcast_if_small(
        canonical_counts_df.toDF("judged_id", "judged_key", "winners"), 3 * n_keys
    )
    keyed_df = documents.select(
        F.struct("*").alias("row"), "doc_id", _row_key(documents).alias("row_key")
    )
    joined_df = keyed_df.join(
        canonical_counts_df,
        F.expr("row_key = judged_key AND doc_id <=> judged_id"),
        "left",
    )
    deduped_df = joined_df.filter("coalesce(winners, 1) = 1")
    if n_duplicate_keys:
        deduped_df = deduped_df.union(
            joined_df.filter("winners > 1").dropDuplicates(["doc_id", "row_key"])
        )
    return deduped_df.select("row.*")
