"""Redact personal data (PII) and the quasi-identifiers that could reveal it.

Protected entities are detected with regular expressions. Masking them is not enough if their
documents contain a term that rarely occurs elsewhere. Document frequencies over the whole corpus
are therefore used to estimate how much of entity e's information content a term t discloses:

    disclosure = PMI(e, t) / IC(e) = log(P(e | t) / P(e)) / -log P(e)

This is 1 if the term uniquely identifies the entity, and 0 or less if it reveals nothing. Based on
Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(JASIST 2016).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.llm.spans import SPANS_DDL, Span, apply_edits
from notegauge.llm.tasks import (
    map_batches,
    map_rows,
    materialize_and_free_shuffle,
    select_texts,
)
from notegauge.operators.joins import lookup

PATTERN_KINDS = ("email", "ip", "card", "phone")

# A local part without a domain also matches and is discarded later, keeping the search linear.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9]){12,}")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")
_TERM_PATTERN = re.compile(r"\w+")

_STEM_LENGTH = 3
_MAX_BUFFERED_TERMS = 300_000
_RESULT_SCHEMA = f"doc_id long, spans {SPANS_DDL}, text string"


def sanitise(
    docs: DataFrame,
    protected_terms: Sequence[str] = (),
    *,
    max_disclosure: float = 0.9,
    min_support: int = 2,
    everywhere: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Mask emails, IP addresses, card and phone numbers, ``protected_terms`` and quasi-identifiers.

    A term is a quasi-identifier for an entity if they co-occur, at any distance, in at least
    ``min_support`` documents and its disclosure is at least ``max_disclosure``. In every document
    containing that entity, the term is *generalised* to its first three characters, or *removed* if
    that prefix also reaches the threshold. Documents without a protected entity are neither changed
    nor shuffled, unless ``everywhere`` is set, which masks quasi-identifiers even where their
    entity is absent.

    Returns ``doc_id``, ``spans`` and the sanitised ``text`` for each row. Spans are ordered by kind
    (email, ip, card, phone, protected, generalised, removed) and then by start. Null text is
    treated as empty, and texts are never truncated. Duplicate rows are counted and returned once
    per occurrence. Rows with a null id are sanitised normally. Empty input gives empty output.
    """
    texts = select_texts(docs, id_col, text_col)
    sorted_terms = sorted(filter(None, protected_terms), key=len, reverse=True)
    protected_pattern = re.compile(
        rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted_terms))})(?!\w)", re.IGNORECASE
    )

    def find_all_entities(text: str) -> list[Span]:
        protected_spans = (
            [Span("protected", *m.span()) for m in protected_pattern.finditer(text)]
            if sorted_terms
            else []
        )
        return find_entities(text) + protected_spans

    def emit_if_pii(doc_id: int, data: bytes) -> Iterator[tuple]:
        text = data.decode(errors="replace")
        if entities := find_all_entities(text):
            yield doc_id, data, _normalize_entities(text, entities), list(
                _extract_terms(data)
            )

    def emit_if_clean(doc_id: int, data: bytes) -> Iterator[tuple]:
        text = data.decode(errors="replace")
        if not find_all_entities(text):
            yield doc_id, [], text

    def mask_document(
        doc_id: int, data: bytes, quasi_identifiers: list[str] | None
    ) -> Iterator[tuple]:
        text = data.decode(errors="replace")
        yield doc_id, *_mask(
            text, find_all_entities(text), set(quasi_identifiers or ())
        )

    extracted_schema = "entities array<string>, terms array<string>"
    pii_docs = map_rows(
        texts, emit_if_pii, f"doc_id long, text binary, {extracted_schema}"
    )
    pii_docs = materialize_and_free_shuffle(pii_docs.select("*", _row_key()))
    num_docs = texts.count()

    def is_quasi_identifier(pair_count: Column) -> Column:
        return (pair_count >= min_support) & (
            _disclosure_risk(pair_count, num_docs) >= max_disclosure
        )

    # Prefilter on an upper bound: disclosure increases with the co-occurrence count, which cannot
    # exceed the lower of the two document frequencies.
    pairs = _build_entity_term_pairs(texts, pii_docs, min_support)
    pairs = materialize_and_free_shuffle(
        pairs.where(is_quasi_identifier(F.least("with_entity", "with_term")))
    )
    pair_counts = pairs.groupBy("entity", "term", "with_entity", "with_term").count()
    risky_pairs = materialize_and_free_shuffle(
        pair_counts.where(is_quasi_identifier(F.col("count"))).select("entity", "term")
    )
    if everywhere:
        keyed_df = texts.select("doc_id", "text", _row_key())
        terms = map_rows(
            keyed_df.select("row", "text"),
            _extract_row_terms,
            "row long, terms array<string>",
        )
        terms = terms.select("row", F.explode("terms").alias("term"))
        matched_terms = lookup(
            terms,
            materialize_and_free_shuffle(risky_pairs.select("term").distinct()),
            "term",
            "inner",
        )
        return map_rows(
            _with_quasi_identifiers(keyed_df, matched_terms),
            mask_document,
            _RESULT_SCHEMA,
        )
    docs_to_mask = _with_quasi_identifiers(
        pii_docs, lookup(pairs, risky_pairs, ["entity", "term"], "inner")
    )
    return map_rows(docs_to_mask, mask_document, _RESULT_SCHEMA).union(
        map_rows(texts, emit_if_clean, _RESULT_SCHEMA)
    )


def _row_key() -> Column:
    """Return a hash key that distinguishes rows even when ``doc_id`` is null."""
    return F.xxhash64("doc_id", "text").alias("row")


def _with_quasi_identifiers(docs: DataFrame, matched_terms: DataFrame) -> DataFrame:
    terms_by_row = matched_terms.groupBy("row").agg(
        F.collect_set("term").alias("giveaways")
    )
    return docs.join(terms_by_row, "row", "left").select("doc_id", "text", "giveaways")


def find_entities(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping any that are invalid."""
    spans = []
    if "@" in text:
        spans += [
            Span("email", *m.span()) for m in _EMAIL_PATTERN.finditer(text) if m[1]
        ]
    if any(digit in text for digit in "0123456789"):
        detectors = (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            spans += [
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return spans


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_DIGIT_PATTERN.findall(match)) <= 15


def _with_stems(words: Sequence[str]) -> set[str]:
    """Return the distinct lowercased terms and their stems, which are suffixed with ``*``."""
    terms = set(map(str.lower, set(words)))
    terms.update([stem + "*" for stem in {term[:_STEM_LENGTH] for term in terms}])
    return terms


def _extract_terms(data: bytes) -> set[str]:
    return _with_stems(_TERM_PATTERN.findall(data.decode(errors="replace")))


def _extract_row_terms(row: int, data: bytes) -> Iterator[tuple]:
    yield row, list(_extract_terms(data))


def _normalize_entities(text: str, entities: list[Span]) -> list[str]:
    """Return the distinct entities, ignoring case and digit grouping."""
    normalized = set()
    for kind, start, end in entities:
        value = text[start:end].lower()
        value = (
            "".join(_DIGIT_PATTERN.findall(value))
            if kind in ("card", "phone")
            else value
        )
        normalized.add(f"{kind}:{value}")
    return sorted(normalized)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Count each term's document frequency, pre-aggregating within the task before the shuffle."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"].to_pylist():
            counts.update(_extract_terms(text))
        if len(counts) >= _MAX_BUFFERED_TERMS:
            yield [list(counts), list(counts.values())]
            counts.clear()
    yield [list(counts), list(counts.values())]


def _find_frequent_entities(pii_docs: DataFrame, min_support: int) -> DataFrame:
    """Return the ``entities`` meeting ``min_support`` per distinct ``row``, with document counts.

    Entities that occur in exactly the same rows have the same quasi-identifiers, so only one
    representative is kept. Otherwise a repeated address list would have quadratic cost.
    """
    mentions = pii_docs.select("row", F.explode("entities").alias("entity"))
    mentions = mentions.withColumn("entity", F.xxhash64("entity"))
    digest = F.sum(F.col("row").cast("decimal(38, 0)")).alias("digest")
    entity_counts = mentions.groupBy("entity").agg(
        F.count("*").alias("with_entity"), digest
    )
    equivalent_groups = entity_counts.where(
        F.col("with_entity") >= min_support
    ).groupBy("with_entity", "digest")
    entity_counts = materialize_and_free_shuffle(
        equivalent_groups.agg(F.min("entity").alias("entity")).drop("digest")
    )
    entities = F.collect_set(F.struct("entity", "with_entity")).alias("entities")
    return materialize_and_free_shuffle(
        lookup(mentions, entity_counts, "entity", "inner").groupBy("row").agg(entities)
    )


def _build_entity_term_pairs(
    texts: DataFrame, pii_docs: DataFrame, min_support: int
) -> DataFrame:
    """Return the ``entity`` and ``term`` pairs in each ``row``, with both document frequencies."""
    term_counts = map_batches(
        texts.select("text"), _count_terms, "term string, documents long"
    )
    term_counts = term_counts.groupBy("term").agg(F.sum("documents").alias("with_term"))
    term_counts = materialize_and_free_shuffle(
        term_counts.where(F.col("with_term") >= min_support)
    )
    frequent_entities = _find_frequent_entities(pii_docs, min_support)

    terms = lookup(
        pii_docs.select("row", "terms"), frequent_entities.select("row"), "row", "inner"
    )
    terms = terms.select("row", F.explode("terms").alias("term"))
    frequent_terms = lookup(terms, term_counts, "term", "inner")
    pairs = lookup(frequent_terms, frequent_entities, "row", "inner", skewed_like=terms)
    return pairs.select("row", "term", "with_term", F.inline("entities"))


def _disclosure_risk(pair_count: Column, num_docs: int) -> Column:
    information_content = F.log(F.lit(num_docs) / F.col("with_entity"))
    return F.try_divide(
        information_content + F.log(pair_count / F.col("with_term")),
        information_content,
    )


def _mask(
    text: str, entities: list[Span], quasi_identifiers: set[str]
) -> tuple[list[Span], str]:
    edits = [(start, end, f"[{kind.upper()}]") for kind, start, end in entities]
    is_masked = bytearray(len(text))
    for _, start, end in entities:
        is_masked[start:end] = b"\1" * (end - start)
    term_spans = []
    for match in _TERM_PATTERN.finditer(text) if quasi_identifiers else ():
        term = match[0].lower()
        if term in quasi_identifiers and not any(
            is_masked[match.start() : match.end()]
        ):
            stem = term[:_STEM_LENGTH] + "*"
            stem_is_safe = len(term) > _STEM_LENGTH and stem not in quasi_identifiers
            term_spans.append(
                Span("generalised" if stem_is_safe else "removed", *match.span())
            )
            edits.append((*match.span(), stem if stem_is_safe else "[REMOVED]"))
    return entities + sorted(term_spans), apply_edits(text, edits)
