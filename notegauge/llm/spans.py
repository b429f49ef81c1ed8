"""Labeled text spans and span-based text replacement."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

SPANS_DDL = "array<struct<kind: string, start: long, end: long>>"


class Span(NamedTuple):
    """The kind of a match and its offsets in code points (end-exclusive)."""

    kind: str
    start: int
    end: int


def apply_edits(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply (start, end, replacement) edits. Overlapping edits merge and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: (edit[0], -edit[1])):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
