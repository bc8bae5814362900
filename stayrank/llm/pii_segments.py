"""Generate candidate PII segments and extract their span-level features.

A segment has bounded length, stays on one line, and contains an *anchor*: a digit, an at sign, a
spelled-out "[at]" or "[dot]", or an honorific such as "Dr.". Text without anchors cannot contain
an entity, so it is scanned but never tokenized.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

from stayrank.llm.pii_patterns import extract_digits, is_card_number, is_ip_address

MAX_TOKENS = 24
MAX_CHARACTERS = 160
_MAX_GAPS = 8
_CONTEXT_CHARACTERS = 40

# Honorifics in English, German, French and Spanish.
TITLES = (
    "Mr.",
    "Mrs.",
    "Ms.",
    "Mx.",
    "Dr.",
    "Prof.",
    "Herr",
    "Frau",
    "Madame",
    "Monsieur",
    "Sr.",
    "Sra.",
)

_TITLED_NAME_PATTERN = rf"(?:{'|'.join(map(re.escape, TITLES))}) [A-ZÀ-Þ]"
ANCHOR_PATTERN = rf"[0-9@]|[\[(](?:at|AT|dot|DOT)[\])]|{_TITLED_NAME_PATTERN}"
_ANCHOR = re.compile(ANCHOR_PATTERN)
_TOKEN = re.compile(r"[A-Za-z0-9À-ÖØ-öø-ɏ]+|\S")
_HEX = re.compile(r"[0-9a-fA-F]+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
_STRIP_DIGITS_TABLE = str.maketrans("", "", "0123456789")

# Formats matched against a whole segment. A match is only a model feature and never decides the label by itself.
_FORMAT_PATTERNS = {
    "mailbox": r"(?i:[\w.%+-]++(?:@|\s?[\[(]at[\])]\s?)[\w-]+(?:(?:\.|\s?[\[(]dot[\])]\s?)[\w-]+)+)",
    "network": r"(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|(?:[0-9a-fA-F]{1,4}:)+(?::[0-9a-fA-F]{1,4})+",
    "device": r"(?:[0-9a-fA-F]{2}:){5}[0-9a-fA-F]{2}",
    "titled": _TITLED_NAME_PATTERN + r"[^\W\d]+(?:[ -][A-ZÀ-Þ][^\W\d]+){0,2}",
    "street": (
        r"[0-9]{1,5}[A-Za-z]? (?:[^\W\d]+ ){1,3}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Court)"
        r"|[0-9]{1,4},? (?:rue|avenue|boulevard) (?:de |du |de la )?[A-ZÀ-Þ]\w+(?: [A-ZÀ-Þ]\w+)?"
        r"|(?:[A-ZÀ-Þ]\w+(?:straße|strasse|gasse|allee)|(?:Calle|Avenida)(?: [A-ZÀ-Þ]\w+){1,2},?) [0-9]{1,4}[a-z]?"
    ),
}
_FORMAT_REGEX = re.compile(
    "|".join(f"(?P<{name}>{pattern})" for name, pattern in _FORMAT_PATTERNS.items())
)


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


@lru_cache(1 << 16)
def _token_shape(token: str) -> str:
    """Return the token's shape code.

    Words map to ``a``, or ``c`` if capitalised. Digits (``d``), hexadecimal (``h``) and mixed alphanumerics
    (``m``) also get a length suffix. Punctuation and symbols map to themselves.
    """
    if token.isdigit():
        return f"d{min(len(token), 20)}"
    if token.isalpha():
        return "c" if token.istitle() else "a"
    if token.isalnum():
        return f"{'h' if _HEX.fullmatch(token) else 'm'}{len(token).bit_length()}"
    return token


def _match_validator(span: str, digits: str) -> str:
    if match := _FORMAT_REGEX.fullmatch(span):
        return match.lastgroup
    if span.count(".") == 3 and is_ip_address(span):
        return "network"
    normalized = span.replace(" ", "").replace("-", "")
    if normalized == digits and is_card_number(digits):
        return "luhn"
    return (
        "mod97"
        if _IBAN.fullmatch(normalized) and iban_remainder(normalized) == 1
        else ""
    )


class SegmentFeatures(NamedTuple):
    """The complete model input for one segment. Numeric tables produce the same few values repeatedly."""

    shape: str
    first: str
    last: str
    n_digits: int
    length: int
    check: str
    opening: str
    right: str
    left: str
    cue: str
    earlier_cue: str

    def features(self) -> list[tuple]:
        """Return the segment's features as a fixed-length list."""
        coarse_shape = self.shape.translate(_STRIP_DIGITS_TABLE)
        left = self.left
        right = self.right
        char_classes = "".join(sorted(set(coarse_shape)))
        has_letters = not {"a", "c", "h", "m"}.isdisjoint(char_classes)
        return [
            ("bias",),
            ("outline", coarse_shape),
            ("shape", self.shape),
            ("classes", char_classes),
            ("digits", self.n_digits, has_letters),
            ("length", self.length, " " in char_classes, has_letters),
            ("check", self.check),
            ("check and digits", self.check, self.n_digits // 4, has_letters),
            ("first", self.first, coarse_shape[1:2]),
            ("last", self.last, coarse_shape[-2:-1]),
            ("opening", self.opening),
            ("left", left),
            ("right", right),
            (
                "cut out",
                left[0] != " " and left[-1].isalnum(),
                right[0] != " " and right[-1].isalnum(),
            ),
            ("cue", self.cue),
            ("cue and length", self.cue, self.length > 3, has_letters),
            ("earlier cue", self.earlier_cue),
        ]


@dataclass(frozen=True)
class Tokens:
    """The tokens of a text range, padded with an empty sentinel token at each end."""

    text: str
    starts: list[int]
    ends: list[int]
    shapes: list[str]
    gaps: list[str]
    spaced_shapes: list[str]
    _before: dict[int, tuple[str, str, str]] = field(default_factory=dict)

    @classmethod
    def between(cls, text: str, start: int, end: int) -> "Tokens":
        """Tokenize ``text[start:end]``. ``gaps`` holds the separator before each token: empty, space or newline."""
        offsets = [
            (start, start),
            *(match.span() for match in _TOKEN.finditer(text, start, end)),
            (end, end),
        ]
        starts, ends = map(list, zip(*offsets))
        separators = (
            text[prev_end:next_start]
            for prev_end, next_start in zip(ends[1:], starts[2:-1])
        )
        gaps = [
            "\n",
            "\n",
            *(sep and ("\n" if "\n" in sep else " ") for sep in separators),
            "\n",
        ]
        shapes = [
            _token_shape(text[token_start:token_end])
            for token_start, token_end in offsets
        ]
        return cls(
            text, starts, ends, shapes, gaps, list(map(str.__add__, gaps, shapes))
        )

    def word(self, index: int) -> str:
        """Return the lowercased token at ``index``."""
        return self.text[self.starts[index] : self.ends[index]].lower()

    def _side(self, boundary: int, step: int) -> str:
        """Return the shape context on one side of a segment, looking past directly attached punctuation."""
        near = boundary + step
        far = min(max(boundary + 2 * step, 0), len(self.shapes) - 1)
        if self.gaps[max(boundary, near)]:
            return " " + self.shapes[near][:1]
        return self.shapes[near][:1] + (
            " " if self.gaps[max(near, far)] else self.shapes[far][:1]
        )

    def _context_before(self, first: int) -> tuple[str, str, str]:
        """Return the left context and the two nearest preceding words for a segment starting at token ``first``."""
        if first not in self._before:
            window = range(first - 1, max(first - 5, 0), -1)
            words = (
                self.word(index) for index in window if self.shapes[index] in ("a", "c")
            )
            self._before[first] = (self._side(first, -1), *islice(words, 2), "", "")[:3]
        return self._before[first]

    def describe(
        self, start_indices: list[int], last: int
    ) -> Iterator[SegmentFeatures]:
        """Yield features for the segment from each token in ``start_indices`` through token ``last``."""
        right_context = self._side(last, 1)
        for first in start_indices:
            span = self.text[self.starts[first] : self.ends[last]]
            digits = extract_digits(span)
            yield SegmentFeatures(
                self.shapes[first] + "".join(self.spaced_shapes[first + 1 : last + 1]),
                self.shapes[first],
                self.shapes[last],
                min(len(digits), 24),
                len(span).bit_length(),
                _match_validator(span, digits),
                span[:3].lower() if span[0].isalpha() else span[0],
                right_context,
                *self._context_before(first),
            )


@dataclass(frozen=True)
class Lattice:
    """A token run starting at ``first``; ``openings[i]`` lists the start indices of segments ending at its i-th token.

    The tokens on either side belong to no segment, so each lattice can be labelled independently.
    """

    tokens: Tokens
    first: int
    openings: list[list[int]]


def _find_segment_starts(tokens: Tokens, last: int, anchor_index: int) -> list[int]:
    if not (tokens.shapes[last][0].isalpha() or tokens.shapes[last] == "="):
        return []
    start_indices, n_gaps = [], 0
    for first in range(last, max(last - MAX_TOKENS, 0), -1):
        if tokens.ends[last] - tokens.starts[first] > MAX_CHARACTERS:
            break
        if first <= anchor_index and (
            tokens.shapes[first][0].isalpha() or tokens.shapes[first] in "+("
        ):
            start_indices.append(first)
        if gap := tokens.gaps[first]:
            n_gaps += 1
            in_prose = (
                tokens.shapes[first] == "a" and tokens.shapes[first - 1] in "a,.;!?"
            )
            if gap == "\n" or n_gaps > _MAX_GAPS or in_prose:
                break
    return start_indices


def _find_anchored_ranges(text: str) -> Iterator[tuple[int, int]]:
    margin = MAX_CHARACTERS + _CONTEXT_CHARACTERS
    start = end = 0
    for anchor in _ANCHOR.finditer(text):
        if anchor.start() - margin > end:
            if end:
                yield start, end
            start = anchor.start() - margin
        end = min(anchor.end() + margin, len(text))
    if end:
        yield start, end


def build_lattices(text: str) -> Iterator[Lattice]:
    """Yield lattices covering all candidate segments in the text."""
    for start, end in _find_anchored_ranges(text):
        tokens = Tokens.between(text, start, end)
        anchor_index = -MAX_TOKENS
        runs = []
        segment_starts = [[]]
        for last in range(1, len(tokens.shapes) - 1):
            if tokens.shapes[last][0] in "dhm" or _ANCHOR.match(
                text, tokens.starts[last]
            ):
                anchor_index = last
            segment_starts.append(
                _find_segment_starts(tokens, last, anchor_index)
                if last - anchor_index < MAX_TOKENS
                else []
            )
            if segment_starts[-1]:
                first = segment_starts[-1][-1]
                while runs and runs[-1][1] >= first - 1:
                    first = min(first, runs.pop()[0])
                runs.append((first, last))
        for first, last in runs:
            yield Lattice(tokens, first, segment_starts[first : last + 1])
