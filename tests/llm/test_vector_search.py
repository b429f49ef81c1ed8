"""Tests for top-k vector search, checked against brute-force pairwise scoring."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from notegauge.llm import vector_search
from notegauge.llm.vector_search import segment_statistics, find_top_k_matches
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def create_vectors_df(spark, rows, element_type="long"):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    )


@pytest.mark.parametrize(
    ("metric", "number"),
    [("inner_product", "long"), ("euclidean", "long"), ("euclidean", "double")],
)
def test_top_k_matches_brute_force_with_ties_and_multiple_blocks(spark, metric, number):
    vectors = np.random.default_rng(1).normal(size=(700, 37)).cumsum(axis=1)
    vectors[200:450] = vectors[0]
    vectors = vectors.astype(np.int64) if number == "long" else vectors
    expected = []
    for query_id in range(0, 700, 2):
        euclidean_scores = -np.square(vectors - vectors[query_id]).sum(axis=1)
        scores = (
            euclidean_scores if metric == "euclidean" else vectors @ vectors[query_id]
        ).tolist()
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:4]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    vectors_df = create_vectors_df(spark, list(enumerate(vectors.tolist())), number)
    matches_df = find_top_k_matches(
        vectors_df.where("vec_id % 2 = 0"), vectors_df, 4, metric, block_rows=300
    )
    assert_same_rows(matches_df.collect(), expected)


def test_lower_bounds_hold_and_tighten_with_shorter_segments():
    left, right = np.random.default_rng(2).normal(size=(2, 500, 64))
    bounds = [
        np.square(
            segment_statistics(left, length) - segment_statistics(right, length)
        ).sum(axis=1)
        for length in (32, 8, 2, 1)
    ]
    assert (np.diff(bounds, axis=0) >= -1e-9).all()
    assert bounds[-1] == pytest.approx(np.square(left - right).sum(axis=1))


def test_only_unpruned_candidates_are_scored_exactly(monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(3000, 64)).cumsum(axis=1)
    table = pa.table({"id": range(3000), "vector": vectors.tolist()})
    scored_counts = []
    original_exact_scores = vector_search._exact_scores

    def spy_exact_scores(queries, rows, *args):
        scored_counts.append(len(rows))
        return original_exact_scores(queries, rows, *args)

    monkeypatch.setattr(vector_search, "_exact_scores", spy_exact_scores)
    vector_search._search_block(table.slice(0, 50), table, 5, False, True)
    assert sum(scored_counts) < 0.05 * 50 * 3000


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0]), (3, [])]
    invalid_vectors = [None, [None, 1.0], [float("nan")], [float("-inf")], [1e200]]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, (None, [9.0]), *enumerate(invalid_vectors, 4)], "double"
    )
    assert collect_sorted_rows(find_top_k_matches(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert find_top_k_matches(vectors_df, vectors_df.limit(0), 5).collect() == []
    assert find_top_k_matches(vectors_df.limit(0), vectors_df, 5).collect() == []


def test_duplicate_id_resolves_to_same_vector_across_blocks(spark):
    vectors_df = create_vectors_df(
        spark, [(0, [1]), *((1, [n]) for n in range(60, 1, -1)), (2, [3])]
    )
    matches_df = find_top_k_matches(vectors_df, vectors_df, 1, block_rows=20)
    assert collect_sorted_rows(matches_df) == [(0, 1, 2, 3), (1, 1, 2, 6), (2, 1, 1, 6)]


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors_df = create_vectors_df(
        spark, [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2])]
    )
    assert collect_sorted_rows(
        find_top_k_matches(vectors_df.where("vec_id = 0"), vectors_df, 1)
    ) == [(0, 1, 2, 2**60 + 2)]
