"""Tests for PII detection and masking. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from notegauge.llm.personal_data import find_entities, sanitise
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, make_documents


def find_matches_with_plain_regex(text: str) -> list[tuple]:
    def extract_digits(match):
        return [int(c) for c in match if c.isdigit()]

    def is_valid_card(match):
        weighted = [
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(match)))
        ]
        return (
            13 <= len(weighted) <= 19
            and sum(d - 9 * (d > 9) for d in weighted) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_entities_match_reference_regexes():
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        *"a@@..+- (é😀",
        "1.",
        "25.",
        "0007",
        "256",
        "4111",
        "4111 1111 1111 1111",
        "b.c",
        "+1",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        assert find_entities(text) == find_matches_with_plain_regex(text), text
        seen_kinds.update(span.kind for span in find_entities(text))
    assert len(seen_kinds) == 4


def test_long_runs_take_linear_time():
    text = "a" * 500_000 + "@ " + "7" * 500_000 + ".1.1.1 " + "0" * 5000 + "1.2.3.4"
    assert [span.kind for span in find_entities(text)] == ["ip"]


@pytest.fixture(scope="module")
def letters() -> list[str | None]:
    texts = [
        "Write to the cardiologist Zyxler at zx@example.org today",
        "Today Zyxler, the cardiologist, is at ZX@example.org. "
        + "and so on " * 9
        + "Bye, zyxler",
        "The lonely Quibb is at 10.0.0.1 today",
    ]
    return [
        *texts,
        *["Write to the carpenter who is at home today and so on"] * 20,
        *EDGE_CASE_TEXTS,
    ]


def test_quasi_identifiers_are_generalised_or_removed(spark, letters):
    rows = sanitise(make_documents(spark, letters)).orderBy("doc_id").collect()
    assert rows[0].text == "Write to the car* [REMOVED] at [EMAIL] today"
    assert rows[0].spans == [
        ("email", 36, 50),
        ("generalised", 13, 25),
        ("removed", 26, 32),
    ]
    assert rows[1].text.endswith("Bye, [REMOVED]")
    assert rows[2].text == "The lonely Quibb is at [IP] today"
    assert [(row.spans, row.text) for row in rows[3:]] == [
        ([], t or "") for t in letters[3:]
    ]


@pytest.mark.parametrize(
    ("limit", "expected"), [(0.49, "[REMOVED] [IP]"), (0.51, "Kim [IP]")]
)
def test_disclosure_is_pmi_divided_by_self_information(
    shuffling_spark, limit, expected
):
    # The IP address appears in 2 of 8 documents, and in 2 of the 4 containing the name,
    # so the disclosure score is log 2 / log 4.
    texts = ["Kim 10.0.0.1"] * 2 + ["Kim"] * 2 + ["other"] * 4
    sanitised_df = sanitise(
        make_documents(shuffling_spark, texts), max_disclosure=limit
    )
    assert collect_sorted_rows(sanitised_df, "doc_id", "text") == list(
        enumerate([expected] * 2 + texts[2:])
    )


def test_quasi_identifiers_can_be_masked_in_documents_without_the_entity(spark):
    texts = (
        ["takes Zo for marsh fever"] * 5
        + ["takes Zo daily"]
        + ["takes tea for comfort"] * 30
    )
    sanitised_df = sanitise(
        make_documents(spark, texts), ["marsh fever"], everywhere=True
    )
    expected = {"takes [REMOVED] for [PROTECTED]", "takes [REMOVED] daily", texts[-1]}
    assert {row.text for row in sanitised_df.collect()} == expected


def test_masks_protected_terms_and_entities_at_end_of_long_texts(spark):
    texts = ["Has Rare Fever, not rare fevers", f"{LONG_TEXT} é😀 +1 (555) 010-0199"]
    rows = (
        sanitise(make_documents(spark, texts), ["rare fever"])
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].text == "Has [PROTECTED], not rare fevers"
    assert rows[1].text == f"{LONG_TEXT} é😀 [PHONE]"


@pytest.mark.parametrize("near", [0, 3, 9])
def test_quasi_identifier_is_masked_at_any_distance_from_entity(spark, near):
    filler = "and so on " * 20
    texts = [f"{filler}Zyxler zx@example.org"] * near
    texts += [f"Zyxler {filler}zx@example.org"] * (10 - near) + [filler] * 90
    expected = [
        t.replace("Zyxler", "[REMOVED]").replace("zx@example.org", "[EMAIL]")
        for t in texts
    ]
    rows = sanitise(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == expected


def test_quasi_identifiers_match_brute_force_cooccurrence_counts(shuffling_spark):
    rng, rows = random.Random(2), []
    for doc_id in range(150):
        hosts = rng.sample(range(30), rng.choice((0, 1, 1, 2)))
        words = [f"w{rng.randrange(60)}" for _ in range(rng.randint(0, 25))]
        names = [
            f"n{host}" for host in [*hosts, rng.randrange(90)] if rng.random() < 0.8
        ]
        addresses = [
            f"10.0.{net}.{host}" for host in hosts for net in range(1 + host % 2)
        ]
        rows.append(
            (doc_id if doc_id % 9 else None, " ".join(names + words + addresses))
        )
    rows += rows[:10]
    inverted_index = defaultdict(set)
    for row_index, (_, text) in enumerate(rows):
        for word in text.split():
            inverted_index[word].add(row_index)

    def discloses(term, entity):
        joint_count = len(inverted_index[term] & inverted_index[entity])
        self_information = math.log(len(rows) / len(inverted_index[entity]))
        return (
            joint_count >= 2
            and 1 + math.log(joint_count / len(inverted_index[term])) / self_information
            >= 0.9
        )

    def mask_word(word, words):
        if "." in word:
            return "[IP]"
        return (
            "[REMOVED]" if any(discloses(word, e) for e in words if "." in e) else word
        )

    expected = [
        (n, " ".join(mask_word(w, text.split()) for w in text.split()))
        for n, text in rows
    ]
    sanitised_df = sanitise(
        make_df(shuffling_spark, "doc_id bigint, text string", rows)
    )
    assert Counter((row.doc_id, row.text) for row in sanitised_df.collect()) == Counter(
        expected
    )
    assert sum("[REMOVED]" in text for _, text in expected) > 20
