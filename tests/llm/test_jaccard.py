import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from stayrank.llm import regions
from stayrank.llm.components import connected_components
from stayrank.llm.jaccard import drop_near_duplicates, jaccard_join
from stayrank.llm.neighbourhoods import SimilaritySettings
from stayrank.llm.regions import RegionLimits, join_region, voronoi_split
from stayrank.llm.tiles import replicate_into_tiles
from stayrank.llm.words import shingle_sets
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    component_labels,
    make_documents_df,
    apply_random_edits,
    to_sorted_tuples,
    prose,
    table,
    tokenize_words,
)


def make_shingles(text, width):
    words = tokenize_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def jaccard_adjacency_matrix(sets, threshold):
    exact_threshold = Fraction(str(threshold))
    return np.array(
        [
            [
                a is not b and bool(a) and len(a & b) >= exact_threshold * len(a | b)
                for b in sets
            ]
            for a in sets
        ]
    )


def make_near_duplicate_texts():
    """Generate exact duplicates, a dense cluster, a chain of successive edits, and texts dominated by shared boilerplate."""
    rng = random.Random(1)
    base_text = prose(rng, 150)
    boilerplate = prose(rng, 120)
    edit_chain = [prose(rng, 100)]
    for _ in range(70):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    unrelated_texts = [prose(rng, rng.randint(1, 80)) for _ in range(40)]
    return [
        *EDGE_CASE_TEXTS * 2,
        *[base_text] * 20,
        *(apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(80)),
        *rng.sample(edit_chain, len(edit_chain)),
        *(f"{prose(rng, rng.randint(1, 30))} {boilerplate}" for _ in range(60)),
        *unrelated_texts,
        *(text.upper() + " end" for text in unrelated_texts),
    ]


@given(
    st.lists(
        st.text("aAbé \t\n\x00 ", max_size=90) | st.sampled_from(EDGE_CASE_TEXTS[1:])
    ),
    st.integers(1, 5),
)
@hypothesis_settings(deadline=None)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    values, offsets = shingle_sets(pa.array(["skipped", *texts])[1:], width)
    hashed_sets = [set(values[start:end]) for start, end in zip(offsets, offsets[1:])]
    reference_sets = [make_shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in reference_sets]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_only_boundary_sets_are_replicated():
    pivots = pa.array([list(range(100)), list(range(40, 140))])
    sets = pa.array(
        [list(range(start, start + 100)) for start in (0, 19, 21, 40, 1000)]
    )
    split = voronoi_split(sets, pivots, SimilaritySettings(3, 0.9))
    assignments = list(
        zip(split.member.tolist(), split.pivot.tolist(), split.visits.tolist())
    )
    assert assignments == [
        (0, 0, False),
        (1, 0, False),
        (2, 0, True),
        (2, 1, False),
        (3, 1, False),
        (4, 2, False),
    ]


def test_in_memory_recursive_join_finds_each_pair_once():
    sets = [
        set(range(start, start + 60))
        for start in random.Random(0).choices(range(400), k=400)
    ]
    pairs = join_region(
        pa.array(map(sorted, sets)),
        np.zeros(len(sets), np.int64),
        SimilaritySettings(3, 0.9),
    )
    assert (
        sorted(np.sort(pairs, axis=0).T.tolist())
        == np.argwhere(np.triu(jaccard_adjacency_matrix(sets, 0.9))).tolist()
    )


@pytest.mark.parametrize(
    "similarity, limits, count_links",
    [
        (SimilaritySettings(3, 0.9), RegionLimits(), True),
        (SimilaritySettings(3, 0.9), RegionLimits(sets=25, pivots=6), False),
        (SimilaritySettings(5, 0.8), RegionLimits(sets=25, pivots=6), True),
    ],
)
def test_join_matches_brute_force(spark, similarity, limits, count_links):
    texts = make_near_duplicate_texts()
    sets = [make_shingles(text, similarity.width) for text in texts]
    adjacency = jaccard_adjacency_matrix(sets, similarity.threshold)
    rows = sorted(
        jaccard_join(
            make_documents_df(spark, texts), similarity, count_links, limits
        ).collect()
    )
    assert [row.n_shingles for row in rows] == [len(shingles) for shingles in sets]
    assert [row.component_id for row in rows] == component_labels(adjacency)
    if count_links:
        assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()


def test_replication_is_linear_for_large_neighbourhood_of_dissimilar_texts(
    spark, monkeypatch
):
    """Each text shares words with two others, so all are join candidates, but most are far from every pivot."""
    texts = [f"w{n} w{n + 1}" for n in range(400)] + [
        f"w{n} w{n + 1} w{n + 2}" for n in range(0, 400, 7)
    ]
    tile_row_counts = []
    original_join_tiles = regions._join_tiles
    monkeypatch.setattr(
        regions,
        "_join_tiles",
        lambda *args: tile_row_counts.append(args[0].count())
        or original_join_tiles(*args),
    )
    result_df = jaccard_join(
        make_documents_df(spark, texts),
        SimilaritySettings(1, 0.5),
        limits=RegionLimits(sets=10, pivots=2),
    )
    adjacency = jaccard_adjacency_matrix(
        [make_shingles(text, 1) for text in texts], 0.5
    )
    assert [
        row.component_id for row in sorted(result_df.collect())
    ] == component_labels(adjacency)
    assert tile_row_counts[0] < 10 * len(texts)


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    long_text = prose(random.Random(2), 60_000)
    twelve_words = "a b c d e f g h i j k l"
    rows = [
        (1, twelve_words),
        (2, twelve_words[:-2]),
        (3, "x" + twelve_words[1:]),
        (4, "same"),
        (4, "same"),
        (None, "SAME"),
        (None, "alone"),
    ]
    rows += [
        (5, None),
        (6, ""),
        (8, long_text),
        (7, long_text + " more"),
        (8, "another text of that id"),
    ]
    documents_df = table(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS row", "3 AS row_key", "4 AS winners"
    )
    actual = (
        jaccard_join(documents_df, SimilaritySettings(3, 0.9))
        .select("doc_id", "component_id")
        .collect()
    )
    expected = [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (4, 4),
        (None, 4),
        (None, None),
        (5, 5),
        (6, 6),
        (8, 7),
        (7, 7),
        (8, 8),
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)

    deduplicated_df = drop_near_duplicates(documents_df, SimilaritySettings(3, 0.9))
    assert deduplicated_df.columns == documents_df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "winners").collect()
    ) == to_sorted_tuples((n, 4) for n in (1, 3, 4, None, 5, 6, 7, 8))


def test_join_handles_texts_exceeding_per_task_shingle_limit(spark):
    rng = random.Random(4)
    texts = [
        f"{base_text} {suffix}"
        for base_text in (prose(rng, 200) for _ in range(6))
        for suffix in "abcde"
    ]
    result_df = jaccard_join(
        make_documents_df(spark, texts),
        count_links=True,
        limits=RegionLimits(shingles=10),
    )
    assert [row[2:] for row in sorted(result_df.collect())] == [
        (n // 5 * 5, 4) for n in range(30)
    ]


def test_join_handles_empty_input(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark, settings):
    path = random.Random(3).sample(range(-50, 250), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
        (None, 1),
        (2000, 1000),
    ]
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = dict(
            connected_components(table(spark, edges, "a long, b long")).collect()
        )
    assert actual == dict.fromkeys(range(-49, 250), -50) | dict.fromkeys(
        [*range(1001, 1500), 2000], 1000
    )


def test_settled_rows_are_not_replicated_when_few_rows_are_unsettled(spark):
    nodes_df = spark.range(3000).selectExpr(
        "id AS node",
        "0 AS kind",
        "0 AS flags",
        "1 AS open_blocks",
        "30 AS settled_blocks",
    )
    tiles_df = replicate_into_tiles(nodes_df, "kind", settled="node >= 2")
    assert tiles_df.count() == 2998 + 2 * 31
    assert tiles_df.groupBy("tile").count().selectExpr("max(count)").first()[0] < 150
