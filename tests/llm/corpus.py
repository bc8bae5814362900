"""Synthetic texts and vectors, and plain-Python helpers shared across tests."""

import random
import re
import string

import numpy as np

from stayrank.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  words",
    "  leading and trailing  ",
    "line\n\nbreaks\r\n and\ttabs \n x",
    "Ünïcödé Жук жук 漢字かな 😀👍🏽 é  nbsp  em 　wide \u0085next",
    "nul\x00byte and ▁mark▁ <s> </s> <unk> <0x41> �",
    "it's they'll 12345 3.14 ...!!! a  <|endoftext|> b<|endoftext|>",
    " " * 70 + "x" + " " * 31,
    "a" * 3000,
    "ab" * 40 + " " + "ab" * 39 + "ba",
]

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [1.0] * 7 + [None],
    [1.0] * 7 + [float("nan")],
    [1.0] * 7 + [float("-inf")],
    [1.0],
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ren tu sha bel dor win ex".split()


def table(spark, rows, schema):
    """Create a DataFrame with three partitions from tuples."""
    column_names = [
        field.split()[0] for field in re.sub(r"<.*?>+", "", schema).split(",")
    ]
    return create_small_dataframe(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    ).repartition(3)


def make_documents_df(spark, texts):
    return table(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def tokenize_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def random_words(draw: random.Random, count: int):
    return [
        "".join(draw.choices(_SYLLABLES, k=draw.randint(1, 4))) for _ in range(count)
    ]


def prose(draw: random.Random, count: int):
    return " ".join(random_words(draw, count))


def junk(draw: random.Random, count: int):
    return " ".join(
        word.upper() + draw.choice(["!!", "$$$", "###"])
        for word in random_words(draw, count)
    )


def apply_random_edits(draw: random.Random, text: str, n_edits: int):
    words = text.split()
    for _ in range(n_edits):
        position = draw.randrange(len(words))
        words[position : position + draw.randint(0, 1)] = [
            f"edit{draw.randrange(10**6)}"
        ]
    return " ".join(words)


def component_labels(adjacency: np.ndarray):
    """Label each node of a symmetric boolean adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=len(adjacency)
        ),
        labels,
    ):
        labels = np.minimum(new_labels, labels)
    return labels.tolist()


def cosine_matrix(vectors: np.ndarray):
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


def to_sorted_tuples(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
