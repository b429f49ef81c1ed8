"""Tests for secret scanning. All credentials are random, synthetic test values."""

from __future__ import annotations

import random
import re
import string
from itertools import pairwise, product

import numpy as np
import pytest

from notegauge.llm import crf
from notegauge.llm.secret_examples import inject_secrets
from notegauge.llm.secret_scan import (
    fit_secret_tagger,
    find_pattern_spans,
    scan_secrets,
    find_tagged_spans,
)
from notegauge.sources.tables import TableFolder
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, make_documents


def path_score(model: crf.LinearChainCRF, features: np.ndarray, tags) -> float:
    transition_score = sum(
        model.transitions[pair] for pair in pairwise([crf.OUTSIDE, *tags, crf.OUTSIDE])
    )
    return (
        transition_score + model.emissions(features)[np.arange(len(tags)), tags].sum()
    )


def random_chain(seed: int, length: int) -> tuple[crf.LinearChainCRF, np.ndarray]:
    rng = np.random.default_rng(seed)
    weights = rng.normal(size=(9, 3)) + [seed % 3, 0, 0]
    model = crf.LinearChainCRF(weights, rng.normal(size=(3, 3)))
    return model, rng.integers(9, size=(length, 2))


def test_pruned_decoding_finds_optimal_path():
    for seed in range(120):
        model, features = random_chain(seed, 1 + seed % 5)
        paths = product(crf.TAGS, repeat=len(features))
        best_score = max(path_score(model, features, list(tags)) for tags in paths)
        assert path_score(model, features, model.decode(features)) == pytest.approx(
            best_score
        )


def test_likelihood_gradient_matches_finite_differences():
    model, features = random_chain(0, 4)
    batch = [(features, np.array([0, 1, 2, 0])), (features[:2], np.array([1, 1]))]

    def log_likelihood() -> float:
        total = 0.0
        for sequence, tags in batch:
            scores = [
                path_score(model, sequence, list(t))
                for t in product(crf.TAGS, repeat=len(sequence))
            ]
            total += path_score(model, sequence, tags) - np.logaddexp.reduce(scores)
        return total

    baseline = log_likelihood()
    for params, gradient in zip(model, crf.compute_likelihood_gradient(model, batch)):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_pattern_spans_match_reference_regexes():
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    detectors = [
        ("assign", key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        *"==: \"'é",
        "AKIA",
        "AB12CD",
        "0123456789abcdef",
        "abc",
    ]
    rng, seen_kinds = random.Random(1), set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        expected = [
            (kind, *match.span())
            for kind, pattern, group, min_length in detectors
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        assert find_pattern_spans(text) == expected, text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert len(seen_kinds) == 3


@pytest.fixture(scope="module")
def tagger(spark, sample_dir) -> crf.LinearChainCRF:
    return fit_secret_tagger(
        TableFolder(spark, sample_dir)["documents"].where("doc_id % 2 = 0")
    )


def test_tagger_is_accurate_on_held_out_texts(spark, sample_dir, tagger):
    held_out_rows = (
        TableFolder(spark, sample_dir)["documents"].where("doc_id % 2 = 1").collect()
    )
    clean_texts = [
        row.text for row in held_out_rows if not find_pattern_spans(row.text)
    ]
    rng = random.Random(99)
    injected = set()
    detected = set()
    for text_index, words in enumerate(text.split()[:30] for text in clean_texts):
        text, secrets = inject_secrets(words, rng)
        injected.update((text_index, *secret) for secret in secrets)
        detected.update(
            (text_index, start, end)
            for _, start, end in find_tagged_spans(text, tagger)
        )
    assert len(detected & injected) >= 0.95 * max(len(detected), len(injected))
    assert sum(
        bool(find_tagged_spans(text, tagger)) for text in clean_texts
    ) <= 0.005 * len(clean_texts)


def test_scan_combines_tagger_and_patterns_and_masks_values(spark, tagger):
    key = "ghp_" + "".join(
        random.Random(2).choices(string.ascii_letters + string.digits, k=36)
    )
    texts = [
        f"é😀 push with {key} now",
        'token = "' + "0f" * 20 + '"',
        f"{LONG_TEXT} pwd={key}",
    ]
    scanned_df = scan_secrets(
        make_documents(spark, [*texts, *EDGE_CASE_TEXTS[:8]]), tagger
    )
    rows = scanned_df.orderBy("doc_id").select("spans", "text").collect()
    assert rows[0] == ([("tagged", 13, 53)], "é😀 push with [SECRET] now")
    assert rows[1] == ([("assign", 0, 49), ("hex", 9, 49)], 'token = "[SECRET]"')
    assert rows[2].text == f"{LONG_TEXT} pwd=[SECRET]"
    assert rows[3:] == [([], text or "") for text in EDGE_CASE_TEXTS[:8]]
