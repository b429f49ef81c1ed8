"""Tests for substring deduplication, checked against a brute-force index of all word windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from notegauge.llm import repeated_passages
from notegauge.llm.repeated_passages import remove_repeated_passages
from notegauge.llm.suffix_automaton import SuffixAutomaton
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_words,
)


def trim_passages_brute_force(texts, window_size: int) -> list[tuple]:
    first_seen, results = {}, []
    for doc_id, text in enumerate(texts):
        words, removed_positions = (text or "").encode().split(), set()
        for pos in range(len(words) - window_size + 1):
            if (
                first_seen.setdefault(tuple(words[pos : pos + window_size]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(pos, pos + window_size))
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return results


def collect_trim_results(trimmed_df) -> list[tuple]:
    rows = trimmed_df.orderBy("doc_id").collect()
    return [(r.doc_id, r.n_words, r.n_removed, r.text.encode().split()) for r in rows]


def test_matching_statistics_match_naive_substring_search():
    rng = random.Random(1)
    for _ in range(300):
        *passages, query = (
            bytes(rng.choices(b"aabc", k=rng.randint(0, 14))) for _ in range(4)
        )
        expected = [
            max(
                n
                for n in range(end + 1)
                if any(query[end - n : end] in p for p in passages)
            )
            for end in range(1, len(query) + 1)
        ]
        assert SuffixAutomaton.of(passages).matching_statistics(query) == expected


@pytest.mark.parametrize(
    ("session", "sizes"),
    [
        pytest.param("spark", {}, id="all broadcast"),
        pytest.param(
            "spark", {"shard_words": 100, "broadcast_words": 0}, id="none broadcast"
        ),
        pytest.param(
            "shuffling_spark",
            {"shard_words": 8000, "broadcast_words": 47000},
            id="both",
        ),
    ],
)
def test_removal_matches_brute_force(request, session, sizes):
    rng = random.Random(2)
    shared_words = random_words(rng, 130)
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT[-3000:], " ".join(shared_words[40:80])]
    texts += ["la " * 49, "la " * 50, "la " * 80]
    for _ in range(60):
        passage = replace_random_words(rng, shared_words, rng.choice((0, 0, 1)))[
            rng.randint(0, 85) :
        ]
        texts.append(
            "\n".join([*random_words(rng, 30, 3), *passage, *random_words(rng, 30, 3)])
        )
    trimmed_df = remove_repeated_passages(
        make_documents(request.getfixturevalue(session), texts), **sizes
    )
    assert collect_trim_results(trimmed_df) == trim_passages_brute_force(texts, 50)


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    # Equal multipliers make all permutations of the same words hash to the same value.
    monkeypatch.setattr(
        repeated_passages, "odd_numbers", lambda count: np.ones(count, np.uint64)
    )
    texts = ["a b c", "c b a", "b a c", "c b a x", "y b a c"]
    assert collect_trim_results(
        remove_repeated_passages(make_documents(spark, texts), 3)
    ) == trim_passages_brute_force(texts, 3)


def test_removed_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    texts = ["a b c . d e f . a b c", "Title\n\na b c d e f\tthe  end", "c d e"]
    trimmed_df = remove_repeated_passages(make_documents(spark, texts), 3)
    assert collect_sorted_rows(trimmed_df, "doc_id", "removed", "text") == [
        (0, [], texts[0]),
        (1, [(1, 7)], "Title\n\nthe  end"),
        (2, [(0, 3)], ""),
    ]
