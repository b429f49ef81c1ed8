"""Tests for exact and near-duplicate detection against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from notegauge.llm import chosen_paths, near_duplicates
from notegauge.llm.components import find_connected_components
from notegauge.llm.exact_duplicates import (
    split_content_defined_chunks,
    find_exact_duplicate_groups,
)
from notegauge.llm.near_duplicates import find_near_duplicate_groups
from notegauge.llm.tasks import filter_kept_docs
from notegauge.llm.words import odd_numbers
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_words,
    sha256,
)


def min_id_per_component(num_nodes: int, edges) -> list[int]:
    component_ids = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids


def brute_force_near_duplicate_groups(texts, threshold: str) -> list[tuple]:
    words = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[start : start + 5]) for start in range(max(len(w) - 4, bool(w)))}
        for w in words
    ]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(threshold)
    ]
    component_ids = min_id_per_component(len(texts), edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def random_sentences(rng: random.Random, count: int) -> list[str]:
    return [" ".join(random_words(rng, rng.randint(1, 9))) + "." for _ in range(count)]


@pytest.mark.parametrize(
    ("session", "hash_bits"), [("spark", 64), ("shuffling_spark", 2)]
)
def test_exact_duplicate_groups_handle_hash_collisions(request, session, hash_bits):
    rng = random.Random(1)
    sentences = random_sentences(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LONG_TEXT + ".",
        " one",
        "one ",
        "\none",
        "One two three",
    ]
    texts += [
        " ".join(sentences),
        "\n\n".join(sentences),
        " ".join(reversed(sentences)),
        *["crowd."] * 40,
    ]
    normalized = [re.sub("[ \t-\r]+", " ", text or "") for text in texts]
    expected = [
        (
            n,
            normalized.index(text),
            normalized.count(text),
            normalized.index(text) == n,
            sha256(text),
        )
        for n, text in enumerate(normalized)
    ]
    docs = make_documents(request.getfixturevalue(session), texts)
    assert_same_rows(
        find_exact_duplicate_groups(docs, hash_bits=hash_bits).collect(), expected
    )


def test_chunks_reconstruct_text_and_are_stable_under_insertion(spark):
    sentences = random_sentences(random.Random(2), 200)
    texts = [
        " ".join(sentences),
        " ".join([*sentences[:3], "Inserted.", *sentences[3:]]),
    ]
    rows = (
        split_content_defined_chunks(make_documents(spark, texts), 8)
        .orderBy("place")
        .collect()
    )
    before, after = ([row.chunk for row in rows if row.doc_id == n] for n in (0, 1))
    assert ["".join(before), "".join(after)] == texts
    assert len(before) > 10 and len(set(before) - set(after)) <= 1


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LONG_TEXT + " more",
        "ONE two THREE",
        "é a",
        "É a",
    ]
    for _ in range(25):
        words = random_words(rng, rng.randint(30, 300))
        texts += [
            " ".join(replace_random_words(rng, words, num_edits))
            for num_edits in (0, 1, 2, 4)
        ]
    sliding_window_words = random_words(rng, 400)
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 300, 7)
    ]
    rng.shuffle(texts)
    groups = find_near_duplicate_groups(make_documents(spark, texts))
    assert_same_rows(groups.collect(), brute_force_near_duplicate_groups(texts, "0.8"))


def test_similarity_threshold_is_inclusive(spark):
    words_a, words_b = (random_words(random.Random(seed), 104) for seed in (4, 5))
    texts = [
        " ".join(words) for words in (words_a, words_a[:89], words_b, words_b[:88])
    ]
    groups = find_near_duplicate_groups(make_documents(spark, texts), 0.85)
    assert collect_sorted_rows(groups, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


@pytest.fixture
def leaf_sizes(monkeypatch) -> list[list[int]]:
    """Record the number of documents per leaf on each call to ``_confirmed_links``."""
    sizes = []
    original_confirmed_links = near_duplicates._confirmed_links

    def record_leaf_sizes(leaves, *args):
        sizes.append([size for _, size in leaves.groupBy("leaf").count().collect()])
        return original_confirmed_links(leaves, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", record_leaf_sizes)
    return sizes


def test_large_clusters_split_into_bounded_leaves_without_losing_matches(
    shuffling_spark, leaf_sizes
):
    rng = random.Random(6)
    tight_cluster_base = random_words(rng, 150)
    loose_cluster_base = random_words(rng, 150)
    texts = [
        " ".join(
            replace_random_words(rng, tight_cluster_base, rng.choice((1, 1, 1, 4)))
        )
        for _ in range(150)
    ]
    texts += [
        " ".join(replace_random_words(rng, loose_cluster_base, rng.choice((2, 3, 3))))
        for _ in range(150)
    ]
    groups = find_near_duplicate_groups(
        make_documents(shuffling_spark, texts), 0.85, block_shingles=5000
    )
    assert_same_rows(groups.collect(), brute_force_near_duplicate_groups(texts, "0.85"))
    assert len(leaf_sizes) == 3 and max(map(max, leaf_sizes)) < 50


def test_templated_documents_are_resolved_before_exhaustive_step(spark, leaf_sizes):
    # Two documents match if they have at most 35 non-template words in total. Each "twin" copy
    # shares the non-template words of its original.
    rng = random.Random(9)
    template = random_words(rng, 204)
    unique_word_counts = [rng.randint(18, 30) for _ in range(400)] + [13]
    texts = [
        " ".join(template + random_words(rng, count, 10**9))
        for count in unique_word_counts
    ]
    texts += [f"{text} twin" for text in texts[:40]]
    groups = find_near_duplicate_groups(
        make_documents(spark, texts), 0.85, block_shingles=5000
    )
    assert_same_rows(groups.collect(), brute_force_near_duplicate_groups(texts, "0.85"))
    assert len(leaf_sizes) < 3


def test_chosen_path_trees_reach_target_recall():
    rng = np.random.default_rng(7)
    target_recall = 0.9
    num_pairs = 300
    roots = odd_numbers(chosen_paths.compute_num_trees(0.8, 8, target_recall), seed=2)

    def compute_nodes(shingles):
        tokens = np.tile(
            chosen_paths.compute_minhash_signature(shingles), (len(roots), 1)
        )
        return set(chosen_paths.extend_paths(roots, tokens, 8, 0.8)[0].tolist())

    unions = rng.integers(2**64, size=(num_pairs, 100), dtype=np.uint64)
    assert (
        sum(bool(compute_nodes(u[:90]) & compute_nodes(u[10:])) for u in unions)
        >= (target_recall - 0.04) * num_pairs
    )
    assert (
        sum(bool(compute_nodes(u[:65]) & compute_nodes(u[35:])) for u in unions)
        <= 0.03 * num_pairs
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_filter_kept_docs_returns_one_row_per_kept_id(request, session):
    spark = request.getfixturevalue(session)
    rows = [
        (1, "once"),
        (2, "gone"),
        *[(3, "often")] * 50,
        *[(4, "gone")] * 2,
        (None, "no id"),
    ]
    docs = make_df(spark, "doc_id int, row string", rows)
    decisions = make_df(
        spark, "doc_id bigint, kept boolean", [(n, n % 2 == 1) for n in range(1, 5)]
    )
    assert collect_sorted_rows(filter_kept_docs(docs, decisions)) == [
        (1, "once"),
        (3, "often"),
    ]


def test_filter_kept_docs_avoids_shuffle_when_few_are_dropped(spark, capsys):
    decisions = make_df(spark, "doc_id bigint, kept boolean", [(0, True), (1, False)])
    filter_kept_docs(make_documents(spark, ["same", "same"]), decisions).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_connected_components_of_long_paths_stars_and_cycles(spark):
    rng = random.Random(8)
    ids = rng.sample(range(400), 400)
    pairs = [*zip(ids[:100], ids[1:101]), *((ids[101], leaf) for leaf in ids[102:200])]
    pairs += [rng.sample(ids[200:], 2) for _ in range(150)]
    edges = make_df(
        spark, "doc_id bigint, parent bigint", [(max(p), min(p)) for p in pairs]
    )
    expected = [
        (n, min_id)
        for n, min_id in enumerate(min_id_per_component(400, pairs))
        if n != min_id
    ]
    assert_same_rows(find_connected_components(edges).collect(), expected)
