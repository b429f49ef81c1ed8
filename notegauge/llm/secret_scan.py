"""Secret detection using regex patterns, plus a conditional random field for what they miss."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.llm import crf
from notegauge.llm.secret_examples import inject_secrets
from notegauge.llm.secret_features import FEATURE_COUNT, tokenize
from notegauge.llm.spans import SPANS_DDL, Span, apply_edits
from notegauge.llm.tasks import map_rows, select_texts, deterministic_uniform

PATTERN_KINDS = ("assign", "access", "hex")
TAGGED_KIND = "tagged"

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_KEY_PATTERN = re.compile(r"[0-9a-f]{32,}")
_MIN_VALUE_LENGTH = 8
_EXCERPT_WORDS = 16
_EXCERPT_BYTES = 400


def fit_secret_tagger(
    docs: DataFrame,
    *,
    max_documents: int = 2000,
    examples: int = 5000,
    epochs: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> crf.LinearChainCRF:
    """Fit the tagger on ``examples`` short texts with synthetic secrets and hard negatives.

    The context comes from one short excerpt per document, sampled from at most ``max_documents``
    documents, so the tagger learns what normal text looks like in this corpus. Falls back to a
    default sentence if the corpus has no text.
    """
    texts = select_texts(docs, id_col, text_col)
    sampled = texts.select(
        deterministic_uniform(F.col("doc_id"), seed, "secrets").alias("ticket"), "text"
    )
    sampled = sampled.where(F.col("ticket") * texts.count() < max_documents)
    excerpts = map_rows(sampled, _sample_excerpt, "ticket double, words array<string>")
    contexts = [
        row.words for row in excerpts.orderBy("ticket").take(max_documents)
    ] or [[]]

    rng = random.Random(seed)
    sequences = [
        _build_training_example(*inject_secrets(words, rng))
        for words in islice(cycle(contexts), examples)
    ]
    return crf.fit(sequences, FEATURE_COUNT, epochs, np.random.default_rng(seed))


def scan_secrets(
    docs: DataFrame,
    tagger: crf.LinearChainCRF,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect and mask secrets in full texts, returning ``doc_id``, ``spans`` and masked ``text``.

    Spans are sorted by start, then by kind: assign (a credential-like name and its value), access,
    hex, and tagged (additional detections from the tagger). Null text is treated as empty and has
    no spans. Every input row produces one output row, including duplicates and rows with a null
    id. No shuffle is required.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tuple(tagger))
    kind_order = {
        kind: index for index, kind in enumerate([*PATTERN_KINDS, TAGGED_KIND])
    }

    def scan_document(doc_id: int, data: bytes) -> Iterator[tuple]:
        text = data.decode(errors="replace")
        spans = find_pattern_spans(text)
        spans += _filter_uncovered_spans(
            find_tagged_spans(text, crf.LinearChainCRF(*broadcast_tagger.value)),
            spans,
            len(text),
        )
        spans.sort(key=lambda span: (span.start, kind_order[span.kind]))
        edits = [(_value_start(text, span), span.end, "[SECRET]") for span in spans]
        yield doc_id, spans, apply_edits(text, edits)

    texts = select_texts(docs, id_col, text_col)
    return map_rows(
        texts, scan_document, f"doc_id long, spans {SPANS_DDL}, text string"
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches, excluding any that are too short."""
    assignments = (
        _ASSIGNMENT_PATTERN.finditer(text) if "=" in text or ":" in text else ()
    )
    return [
        *(
            Span("assign", *m.span())
            for m in assignments
            if len(m[1]) >= _MIN_VALUE_LENGTH
        ),
        *(Span("access", *m.span()) for m in _ACCESS_KEY_PATTERN.finditer(text)),
        *(Span("hex", *m.span()) for m in _HEX_KEY_PATTERN.finditer(text)),
    ]


def find_tagged_spans(text: str, tagger: crf.LinearChainCRF) -> list[Span]:
    """Decode BIO tags into spans, each covering a BEGIN token and the INSIDE tokens after it."""
    data = text.encode()
    starts, ends, features = tokenize(data)
    tags = tagger.decode(features)
    is_secret = tags != crf.OUTSIDE
    if not is_secret.any():
        return []
    is_continuation = (tags == crf.INSIDE) & np.append(False, is_secret[:-1])
    is_span_start = is_secret & ~is_continuation
    is_span_end = is_secret & ~np.append(is_continuation[1:], False)
    bounds = _byte_to_char_offsets(data, starts[is_span_start]), _byte_to_char_offsets(
        data, ends[is_span_end]
    )
    return [Span(TAGGED_KIND, int(start), int(end)) for start, end in zip(*bounds)]


def _byte_to_char_offsets(data: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to character offsets."""
    continuation_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
    return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)


def _filter_uncovered_spans(
    tagged_spans: list[Span], pattern_spans: list[Span], text_length: int
) -> list[Span]:
    """Return the tagged spans that are not fully covered by pattern spans."""
    is_covered = np.zeros(text_length, bool)
    for _, start, end in pattern_spans:
        is_covered[start:end] = True
    return [
        span for span in tagged_spans if not is_covered[span.start : span.end].all()
    ]


def _value_start(text: str, span: Span) -> int:
    return (
        _ASSIGNMENT_PATTERN.match(text, span.start).start(1)
        if span.kind == "assign"
        else span.start
    )


def _sample_excerpt(draw: float, data: bytes) -> Iterator[tuple]:
    """Yield a few words from a random offset, unless the excerpt matches a secret pattern."""
    start = random.Random(draw).randrange(len(data) + 1)
    text = data[start : start + _EXCERPT_BYTES].decode(errors="ignore")
    if not find_pattern_spans(text):
        yield draw, text.split()[1 : _EXCERPT_WORDS + 1]


def _build_training_example(
    text: str, secret_spans: Sequence[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    data = text.encode()
    tokens = tokenize(data)
    starts = _byte_to_char_offsets(data, tokens.starts)
    tags = np.full(len(starts), crf.OUTSIDE)
    for start, end in secret_spans:
        tags[(starts > start) & (starts < end)] = crf.INSIDE
        tags[starts == start] = crf.BEGIN
    return tokens.features, tags
