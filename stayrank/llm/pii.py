"""Detect and mask personally identifiable information (PII) with a semi-Markov conditional random field.

Validated regex matches for email addresses, IP addresses, card and phone numbers are always reported.
The model adds what the regexes miss: national phone formats, obfuscated or accented email addresses,
IPv6, numbers that run into adjacent ones, social security, bank account and device numbers, secrets,
passwords, dates of birth, street addresses, and names after an honorific. Detection and masking are map-only.
"""

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stayrank.llm.batches import configure_text_tasks, slice_texts, sanitize_text
from stayrank.llm.pii_examples import generate_synthetic_sentences
from stayrank.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from stayrank.llm.pii_segments import ANCHOR_PATTERN
from stayrank.llm.semi_crf import SemiCrf

SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)


@cache
def default_model(n_sentences: int = 2500) -> SemiCrf:
    """Return a cached model trained on ``n_sentences`` synthetic sentences."""
    return SemiCrf.fit(generate_synthetic_sentences(n_sentences))


def fit_model(annotated_df: DataFrame, max_rows: int = 5000) -> SemiCrf:
    """Train on a hash-based sample of up to ``max_rows`` rows with ``text`` and ``spans`` (kind, start, end)."""
    passages = annotated_df.select(
        sanitize_text("text").alias("text"), F.array_compact("spans").alias("spans")
    )
    rows = passages.orderBy(F.xxhash64("text"), "spans").limit(max_rows).collect()
    return SemiCrf.fit(
        (text, [Span(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in rows
    )


def detect_spans(text: str, model: SemiCrf) -> list[tuple[str, int, int, bool]]:
    """Return all regex spans plus the model spans they do not cover, sorted by start and then kind."""
    kind_order = {
        kind: rank
        for rank, kind in enumerate(dict.fromkeys([*PATTERN_KINDS, *model.kinds]))
    }
    candidates = [(*span, True) for span in find_pattern_spans(text)] + [
        (*span, False) for span in model.spans(text)
    ]
    spans, max_end = [], 0
    for kind, start, end, by_pattern in sorted(candidates, key=lambda span: span[1]):
        if by_pattern or end > max_end:
            spans.append((kind, start, end, by_pattern))
            max_end = max(max_end, end)
    return sorted(spans, key=lambda span: (span[1], kind_order[span[0]], span[2]))


def mask_text(text: str, model: SemiCrf) -> str:
    """Replace each PII span with a placeholder such as ``<EMAIL>``. Overlapping spans share one placeholder."""
    parts, position = [], 0
    for kind, start, end, _ in detect_spans(text, model):
        if start >= position:
            parts += [text[position:start], f"<{kind.upper()}>"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def _iter_anchored_texts(
    arrays: Iterator[pa.Array],
) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Yield each slice of texts with its Python strings, using None for texts with no anchor and thus no PII span."""
    for array in arrays:
        for row_slice in slice_texts(array):
            texts = array[row_slice]
            anchor_mask = pc.match_substring_regex(texts, ANCHOR_PATTERN).to_pylist()
            yield texts, [
                texts[i].as_py() if has_anchor else None
                for i, has_anchor in enumerate(anchor_mask)
            ]


def _broadcast_model(documents: DataFrame, model: SemiCrf | None):
    configure_text_tasks(documents.sparkSession)
    return documents.sparkSession.sparkContext.broadcast(model or default_model())


def detect_pii(
    documents: DataFrame,
    model: SemiCrf | None = None,
    text: str = "text",
    output: str = "spans",
) -> DataFrame:
    """Add or replace the ``output`` column with the PII spans (kind, start, end, by_pattern) of each full text.

    Offsets are in code points. A null or empty text has no spans. Rows are processed independently,
    including duplicates, and all other columns pass through.
    """
    model_bc = _broadcast_model(documents, model)
    arrow_type = to_arrow_type(DataType.fromDDL(SPANS_SCHEMA))

    @F.arrow_udf(SPANS_SCHEMA)
    def detect_spans_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, candidates in _iter_anchored_texts(arrays):
            yield pa.array(
                [
                    detect_spans(content, model_bc.value) if content else []
                    for content in candidates
                ],
                arrow_type,
            )

    return documents.withColumn(output, detect_spans_udf(sanitize_text(text)))


def mask_pii(
    documents: DataFrame, model: SemiCrf | None = None, text: str = "text"
) -> DataFrame:
    """Mask the spans found by ``detect_pii``, overwriting the text column. Nulls stay null and no rows are dropped."""
    model_bc = _broadcast_model(documents, model)

    @F.arrow_udf("string")
    def mask_text_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts, candidates in _iter_anchored_texts(arrays):
            yield pa.array(
                [
                    content and mask_text(content, model_bc.value)
                    for content in candidates
                ],
                texts.type,
            )

    return documents.withColumn(
        text, F.coalesce(mask_text_udf(sanitize_text(text)), F.col(text))
    )
