"""Tests for PII detection and masking. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayrank.llm.pii import (
    detect_spans,
    default_model,
    detect_pii,
    fit_model,
    mask_pii,
)
from stayrank.llm.pii_examples import generate_synthetic_sentences
from stayrank.llm.pii_patterns import find_pattern_spans
from stayrank.llm.pii_segments import build_lattices
from stayrank.llm.queries import personal_data_spans
from stayrank.llm.semi_crf import forward_backward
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
    *"a@._+- ()0é",
    "1.",
    "255",
    "256",
    "00000",
    "x@y.z",
    "4111",
    "1111",
    "+1 ",
]


def find_reference_spans(text):
    def extract_digits(candidate):
        return [int(character) for character in candidate if character.isdigit()]

    def passes_luhn(candidate):
        return (
            sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(extract_digits(candidate)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 12 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(candidate),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def enumerate_labellings(segments, start, n_tokens):
    """Return all segmentations of the tokens from ``start`` on, as lists of (start, end, label, score)."""
    if start == n_tokens:
        return [[]]
    return [
        [first, *rest]
        for first in segments
        if first[0] == start
        for rest in enumerate_labellings(segments, first[1], n_tokens)
    ]


def path_score(path, transitions):
    labels = [0, *(segment[2] for segment in path), 0]
    return (
        sum(segment[3] for segment in path) + transitions[labels[:-1], labels[1:]].sum()
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
@settings(deadline=None, max_examples=1500)
def test_linear_scans_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_reference_spans(
        "".join(fragments)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    transitions = rng.normal(size=(3, 3))
    scores = np.full((1, 7, 3, 3), -1e4)
    spans = [
        (start, end, label)
        for start in range(4)
        for end in range(start + 1, 5)
        for label in range(3)
    ]
    segments = [
        (*span, rng.normal())
        for span in spans
        if span[1] - span[0] <= (3 if span[2] else 1)
    ]
    for start, end, label, score in segments:
        scores[0, end, end - start - 1, label] = score
    paths = enumerate_labellings(segments, 0, 4)
    weights = np.exp([path_score(path, transitions) for path in paths])
    expected_marginals = np.zeros(scores.shape)
    expected_transition_counts = np.zeros((3, 3))
    for path, weight in zip(paths, weights / weights.sum()):
        labels = [0, *(segment[2] for segment in path), 0]
        np.add.at(expected_transition_counts, (labels[:-1], labels[1:]), weight)
        for start, end, label, _ in path:
            expected_marginals[0, end, end - start - 1, label] += weight
    marginals, transition_counts = forward_backward(scores, np.array([4]), transitions)
    assert marginals == pytest.approx(
        expected_marginals
    ) and transition_counts == pytest.approx(expected_transition_counts)


@pytest.mark.parametrize(
    "text", ["call 212-555-0147 now", "a@b.org", "12 34 5", "ssn 219-09-9999"]
)
def test_decoding_finds_the_best_labelling(text):
    model, (lattice,) = default_model(), build_lattices(text)
    segments = [(start, start + 1, 0, 0.0) for start in range(len(lattice.openings))]
    for last, candidate_starts in enumerate(lattice.openings):
        for first, scores in zip(
            candidate_starts,
            model.segment_scores(lattice, last) if candidate_starts else (),
        ):
            segments += [
                (first - lattice.first, last + 1, label, score)
                for label, score in enumerate(scores, 1)
            ]
    best_path = max(
        enumerate_labellings(segments, 0, len(lattice.openings)),
        key=lambda path: path_score(path, model.transitions),
    )
    starts = lattice.tokens.starts[lattice.first :]
    ends = lattice.tokens.ends[lattice.first :]
    assert model.spans(text) == [
        (model.kinds[label - 1], starts[a], ends[b - 1])
        for a, b, label, _ in best_path
        if label
    ]


def test_precision_and_recall_on_unseen_sentences():
    pairs = [
        (set(spans), set(default_model().spans(text)))
        for text, spans in generate_synthetic_sentences(600, seed=1)
    ]
    true_positives = sum(len(expected & predicted) for expected, predicted in pairs)
    assert true_positives / sum(len(expected) for expected, _ in pairs) > 0.95
    assert true_positives / sum(len(predicted) for _, predicted in pairs) > 0.95


@pytest.mark.parametrize(
    "before, kind, value, after",
    [
        ("Ring us on ", "phone", "(212) 555-0147", " after six."),
        ("Mail ", "email", "jane [at] example [dot] org", " for more."),
        ("Écrire à ", "email", "rené@example.fr", ", merci."),
        ("The peer ", "ip", "2001:db8::8a2e:7334", " hung up."),
        ("Their SSN is ", "ssn", "219-09-9999", "."),
        ("Pay into ", "iban", "DE89 3704 0044 0532 0130 00", " by May."),
        (
            'Set token = "',
            "secret",
            "0123456789abcdef0123456789abcdef01234567",
            '" first.',
        ),
        ("Dial ", "phone", "+1 (212) 555-0147", " 2024-01-15 was the day."),
        ("Please ask ", "name", "Dr. Maria Keller", " about it."),
        ("Gestern kam ", "name", "Frau Özdemir", ", wie immer."),
        ("They live at ", "address", "221 Maple Street", ", near the park."),
        ("Wir wohnen in der ", "address", "Lindenstraße 12", " am Fluss."),
        ("Alex was born on ", "birth_date", "1984-03-12", " in a small town."),
        ("The adapter ", "device", "00:1A:2B:3C:4D:5E", " went silent."),
        ("Log in with password: ", "password", "Tulip42", " today."),
    ],
)
def test_model_detects_pii_missed_by_patterns(before, kind, value, after):
    assert (kind, len(before), len(before + value), False) in detect_spans(
        before + value + after, default_model()
    )


def test_non_pii_numbers_are_not_flagged():
    text = "On 2021-03-14 at 15:09, version 3.12.1 cost $1,299.00 (see pages 112-118, section 4.2.)."
    text += " In 1999, 45 of 300 left. Chapter 12 of the 2020 Annual Report came out on 1984-03-12."
    assert detect_spans(text, default_model()) == []


def test_numeric_table_is_not_flagged_despite_luhn_matches():
    rng = random.Random(0)
    assert (
        detect_spans(
            " ".join(str(rng.randrange(1000)) for _ in range(3000)), default_model()
        )
        == []
    )


def test_detection_and_masking_handle_edge_case_rows(spark):
    filler = prose(random.Random(0), 50_000) + " " + "x" * 200_000 + " " + "7" * 200_000
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (50, filler)]
    pii_rows = [
        (None, "😀 a@b.org"),
        (60, filler + " at 10.0.0.1"),
        (61, "a@b.org"),
        (61, "a@b.org"),
    ]
    documents_df = table(spark, clean_rows + pii_rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "0 AS spans"
    )
    spans = (
        detect_pii(documents_df)
        .selectExpr("doc_id", "inline(spans)")
        .drop("by_pattern")
        .collect()
    )
    expected = [
        (None, "email", 2, 9),
        (60, "ip", len(filler) + 4, len(filler) + 12),
        *[(61, "email", 0, 7)] * 2,
    ]
    assert to_sorted_tuples(spans) == to_sorted_tuples(expected)
    masked_rows = [
        (None, "😀 <EMAIL>"),
        (60, filler + " at <IP>"),
        (61, "<EMAIL>"),
        (61, "<EMAIL>"),
    ]
    assert to_sorted_tuples(
        mask_pii(documents_df).drop("spans").collect()
    ) == to_sorted_tuples(clean_rows + masked_rows)
    assert detect_pii(make_documents_df(spark, [])).collect() == []


def test_model_learns_new_entity_type_from_custom_annotations(spark):
    rows = [
        (f"badge Q-{n} on floor {n}", [{"kind": "badge", "start": 6, "end": 12}])
        for n in range(1000, 1300)
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    model = fit_model(table(spark, [*rows, (None, None)], schema))
    assert model.spans("room 12, badge Q-7777 lost") == [("badge", 15, 21)]


def test_query_pattern_spans_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    for row in (
        personal_data_spans(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    ):
        expected = [
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(
                find_reference_spans(row.text), key=lambda s: s[1]
            )
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(
            expected
        ) and set(expected) <= set(row.spans.split(","))
