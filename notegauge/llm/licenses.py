"""Licence detection using prioritised signature rules.

A keyword prefilter first selects the few rules that can apply to a text. Their matches are then
processed by priority and length, and a match contained in an already accepted one is suppressed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from notegauge.llm.license_rules import RULES, Rule
from notegauge.llm.tasks import map_rows, select_texts

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_DETECTION_SCHEMA = (
    "struct<label: string, start: long, end: long, priority: int, base: boolean>"
)


class Detection(NamedTuple):
    """A rule match spanning word offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    label: str
    start: int
    end: int
    priority: int
    base: bool


class LicenseScanner:
    """Match text against a set of compiled rules indexed by keyword."""

    def __init__(self, rules: Sequence[Rule] = RULES) -> None:
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gated: dict[bytes, list[int]] = {}
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated.setdefault(keyword.encode(), []).append(rule_index)

    def scan(self, words: Sequence[bytes]) -> list[Detection]:
        """Return the unsuppressed detections in text order."""
        candidates = {
            rule_index
            for word in self._gated.keys() & words
            for rule_index in self._gated[word]
        }
        return self.apply(sorted(candidates), words) if candidates else []

    def apply(
        self, rule_indices: Sequence[int], words: Sequence[bytes]
    ) -> list[Detection]:
        """Return the unsuppressed matches of the given rules, bypassing the keyword prefilter."""
        line = b" %b " % b" ".join(words)
        matches = [
            match
            for rule_index in rule_indices
            for match in self._matches(rule_index, line)
        ]
        matches.sort(key=lambda match: (-match.priority, match.start - match.end))
        accepted = []
        # For each word, the largest end offset of any accepted match that covers it.
        max_end = [0] * len(words)
        for match in matches:
            if match.base or max_end[match.start] < match.end:
                accepted.append(match)
                for word_index in range(match.start, match.end):
                    max_end[word_index] = max(max_end[word_index], match.end)
        return sorted(accepted, key=lambda match: (match.start, match.end))

    def _matches(self, rule_index: int, line: bytes) -> Iterator[Detection]:
        rule = self._rules[rule_index]
        start = 0
        byte_offset = 0
        for match in self._patterns[rule_index].finditer(line):
            start = start + line.count(b" ", byte_offset, match.start())
            byte_offset = match.start()
            end = start + match[0].count(b" ")
            yield Detection(rule.label, start, end, rule.priority, rule.base)


def tokenize_license_text(text: bytes) -> list[bytes]:
    """Split text into runs of letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect licence statements in the full text of each document, without a shuffle.

    Returns ``doc_id``, ``n_words``, ``detections`` and ``score``. The score is the probability that
    at least one label is correct, treating each label's highest priority as a percentage. For
    matches with the same span and priority, the earlier rule takes precedence. Null or empty text
    yields no words, no detections and a score of 0. Every input row produces one output row,
    including duplicates and rows with a null id.
    """
    scanner = LicenseScanner(rules)

    def scan_document(doc_id: int, text: bytes) -> Iterator[tuple]:
        words = tokenize_license_text(text)
        detections = scanner.scan(words)
        max_priorities = dict(
            sorted((detection.label, detection.priority) for detection in detections)
        )
        prob_all_wrong = math.prod(
            1 - priority / 100 for priority in max_priorities.values()
        )
        yield doc_id, len(words), detections, 1.0 - prob_all_wrong

    schema = f"doc_id long, n_words long, detections array<{_DETECTION_SCHEMA}>, score double"
    return map_rows(select_texts(docs, id_col, text_col), scan_document, schema)
