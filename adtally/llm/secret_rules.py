"""Regex rules for detecting definite secrets and for extracting candidates for the model to classify."""

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.ragged import lengths_to_offsets, run_ids
from adtally.llm.words import split_lines

# Each base rule is (kind, pattern, minimum secret length). The pattern's capture group is the secret.
BASE_RULES = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
# Candidates that follow a keyword or appear as the password in a URL.
CUED_PATTERNS = (
    r"""(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credentials?)["']?[ \t]*(?::=|=>|[:=])[ \t]*["']?"""
    r"""([A-Za-z0-9+/_.=~!@#$%^&*-]{6,})""",
    r"(?:Bearer|Basic) ([A-Za-z0-9+/_.=-]{8,})",
    r"://[^\s:/@]+:([^\s:/@]{4,})@",
)
# Standalone candidates: long base64-like strings that are not plain words.
OPAQUE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
NON_WORD_PATTERN = r"[0-9+/_]|[a-z][A-Z]"
CANDIDATE_KINDS = ("cued", "opaque")
CONTEXT_CHARS = 24

_COMPILED_BASE_RULES = [
    (kind, re.compile(pattern, re.ASCII), min_length)
    for kind, pattern, min_length in BASE_RULES
]
_COMPILED_CUED_PATTERNS = [re.compile(pattern, re.ASCII) for pattern in CUED_PATTERNS]
_OPAQUE = re.compile(OPAQUE_PATTERN)
_NOT_A_WORD = re.compile(NON_WORD_PATTERN)
# Every secret or candidate contains a match for this pattern, or follows one on the same line.
_PREFILTER_PATTERN = f"{NON_WORD_PATTERN}|[:=]|AKIA|[a-f]{{24}}|Bearer |Basic "


class Span(NamedTuple):
    """A range of code points, with ``end`` exclusive. A base rule's full match begins at ``start - lead``."""

    kind: str
    start: int
    end: int
    lead: int = 0


class Finding(NamedTuple):
    """A candidate secret and its surrounding context, used as model input."""

    kind: str
    before: str
    value: str
    after: str


def iter_candidate_lines(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Yield (text index, line offset, line) for lines that pass the prefilter. No pattern matches across lines."""
    lines, line_counts = split_lines(texts)
    starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    text_idx = run_ids(line_counts)
    starts = starts[:-1] - starts[lengths_to_offsets(line_counts)[text_idx]]
    matched = np.flatnonzero(
        pc.match_substring_regex(lines, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    return zip(
        text_idx[matched].tolist(),
        starts[matched].tolist(),
        lines.take(matched).to_pylist(),
        strict=True,
    )


def find_base_spans(line: str) -> list[Span]:
    """Return the secret spans from each base rule's leftmost non-overlapping matches."""
    return [
        Span(kind, *match.span(1), match.start(1) - match.start())
        for kind, pattern, min_length in _COMPILED_BASE_RULES
        for match in pattern.finditer(line)
        if len(match[1]) >= min_length
    ]


def find_candidate_spans(line: str) -> list[Span]:
    cued_bounds = {
        match.span(1)
        for pattern in _COMPILED_CUED_PATTERNS
        for match in pattern.finditer(line)
    }
    cued = [Span("cued", *bounds) for bounds in sorted(cued_bounds)]
    opaque = [
        Span("opaque", *match.span())
        for match in _OPAQUE.finditer(line)
        if _NOT_A_WORD.search(match[0])
    ]
    return cued + [
        span
        for span, in_cued in zip(opaque, spans_contained_in(opaque, cued), strict=True)
        if not in_cued
    ]


def spans_contained_in(spans: list[Span], others: list[Span]) -> list[bool]:
    """Return whether each span is fully contained in a span from ``others``."""
    others = sorted(others, key=lambda span: span.start)
    starts = [span.start for span in others]
    max_ends = [0, *accumulate((span.end for span in others), max)]
    return [max_ends[bisect_right(starts, span.start)] >= span.end for span in spans]


def build_finding(line: str, span: Span) -> Finding:
    before = line[max(span.start - CONTEXT_CHARS, 0) : span.start]
    return Finding(
        span.kind,
        before,
        line[span.start : span.end],
        line[span.end : span.end + CONTEXT_CHARS],
    )
