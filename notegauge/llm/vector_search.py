"""Exact top-k vector search with pruning based on segment means and standard deviations.

Split two vectors into the same segments. On a segment of n components, their squared distance is at
least n * ((mean1 - mean2)^2 + (std1 - std2)^2), and finer segments give tighter bounds.
Since 2 q.x = |q|^2 + |x|^2 - |q - x|^2, that lower bound gives an upper bound on the inner product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

METRICS = ("inner_product", "euclidean")

_SEGMENT_LENGTHS = (32, 8, 2)
_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 1024
_COMPONENT_BATCH_SIZE = 1 << 18
# Above this fraction of unpruned pairs, a dense matrix product is faster than per-pair products.
_DENSE_THRESHOLD = 0.03
# Bounds are relaxed by this fraction of the squared norms, which far exceeds any rounding error.
_PRUNING_TOLERANCE = 1e-9


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    *,
    skip_own_id: bool = True,
    block_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` candidates per query (all if fewer) as ``query_id, rank, vec_id, score``.

    The score is the inner product or the negative squared distance. It is a long if both inputs
    hold integers and a double otherwise. Ties are broken by the smaller id. Each block of
    ``block_rows`` queries is compared with each candidate block in a single task, so neither input
    has to fit in memory.

    A row is excluded if its id, its vector or a component is null, a component is not finite, or
    its scores could overflow (a squared norm of 2^61 for integers). Shorter vectors, including
    empty ones, are zero-padded. Rows are deduplicated by id, keeping the vector that sorts first.
    If either input is empty, the result is empty.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"Choose a positive k and a metric from {METRICS}.")
    inputs = queries, candidates
    element_types = [df.schema[vector_col].dataType.elementType for df in inputs]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    num_query_blocks, num_candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in inputs
    )
    queries, candidates = (
        _select_valid_vectors(df, id_col, vector_col, numeric_type) for df in inputs
    )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(
            query_block, candidate_block, k, metric == "euclidean", skip_own_id
        )

    block_keys = "query_block", "candidate_block"
    local_top_k = (
        _replicate_to_blocks(
            queries,
            block_keys[0],
            num_query_blocks,
            block_keys[1],
            num_candidate_blocks,
        )
        .groupBy(*block_keys)
        .cogroup(
            _replicate_to_blocks(
                candidates,
                block_keys[1],
                num_candidate_blocks,
                block_keys[0],
                num_query_blocks,
            ).groupBy(*block_keys)
        )
        .applyInArrow(
            search_block_pair, f"query_id long, vec_id long, score {numeric_type}"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, number: str
) -> DataFrame:
    vectors = df.select(
        df[id_col].cast("long").alias("id"),
        df[vector_col].cast(f"array<{number}>").alias("vector"),
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    max_squared_norm = 2.0**61 if number == "long" else 1e300
    valid_vectors = vectors.where(
        F.col("id").isNotNull() & (squared_norm < max_squared_norm)
    )
    # Blocks are hash-partitioned by id, so a heavily duplicated id would cause unbounded skew.
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _replicate_to_blocks(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    return df.select(
        F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int").alias(block_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
            other_block_col
        ),
        "id",
        "vector",
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return per-segment mean and std, scaled so that Euclidean distance gives the lower bound."""
    segments = vectors.reshape(len(vectors), vectors.shape[1] // length, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)


class _VectorBlock:
    """Vectors deduplicated and sorted by id, with their segment statistics at each resolution."""

    def __init__(self, table: pa.Table, dim: int) -> None:
        list_array = table["vector"].combine_chunks()
        components = list_array.flatten().to_numpy()
        vectors = np.zeros((len(list_array), dim), components.dtype)
        vectors[np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]] = (
            components
        )
        self.ids, row_indices = np.unique(table["id"].to_numpy(), return_index=True)
        self.vectors = vectors[row_indices]
        self.squared_norms = np.square(self.vectors, dtype=float).sum(axis=1)
        self.levels = [
            segment_statistics(self.vectors, length) for length in _SEGMENT_LENGTHS
        ]


def _search_block(
    query_table: pa.Table,
    candidate_table: pa.Table,
    k: int,
    euclidean: bool,
    skip_own_id: bool,
) -> pa.Table:
    max_dim = max(
        table["vector"].combine_chunks().value_lengths().to_numpy().max(initial=1)
        for table in (query_table, candidate_table)
    )
    padded_dim = math.ceil(max_dim / _SEGMENT_LENGTHS[0]) * _SEGMENT_LENGTHS[0]
    queries = _VectorBlock(query_table, padded_dim)
    candidates = _VectorBlock(candidate_table, padded_dim)
    empty_result = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, queries.vectors.dtype),
    )
    results = [empty_result]
    score_thresholds = np.full(len(queries.ids), -np.inf)
    for batch_start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        query_batch = np.arange(
            batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(queries.ids))
        )
        top_k, offset = empty_result, 0
        # Grow the batch size gradually so few pairs are scored before a pruning threshold exists.
        while batch_size := min(
            offset + k + 1, _CANDIDATE_BATCH_SIZE, len(candidates.ids) - offset
        ):
            candidate_batch = np.arange(offset, offset + batch_size)
            offset = offset + batch_size
            q, c = _prune_pairs(
                queries,
                query_batch,
                candidates,
                candidate_batch,
                score_thresholds,
                euclidean,
                skip_own_id,
            )
            scored_pairs = (
                q,
                c,
                _exact_scores(queries.vectors, q, candidates.vectors, c, euclidean),
            )
            top_k = _merge_top_k(top_k, scored_pairs, k, score_thresholds)
        results.append(top_k)
    q, c, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {"query_id": queries.ids[q], "vec_id": candidates.ids[c], "score": scores}
    )


def _prune_pairs(
    queries: _VectorBlock,
    q: np.ndarray,
    candidates: _VectorBlock,
    c: np.ndarray,
    score_thresholds: np.ndarray,
    euclidean: bool,
    skip_own_id: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs that pass the coarse-to-fine distance bounds."""
    squared_norm_sums = queries.squared_norms[q, None] + candidates.squared_norms[c]
    max_squared_distance = (
        -score_thresholds[q, None]
        if euclidean
        else squared_norm_sums - 2 * score_thresholds[q, None]
    )
    # The statistics preserve norms, so the bound is ``squared_norm_sums`` minus twice their
    # inner product.
    min_inner_product = (
        squared_norm_sums * (1 - _PRUNING_TOLERANCE) - max_squared_distance
    ) / 2
    keep_mask = (queries.ids[q, None] != candidates.ids[c]) | (not skip_own_id)
    for query_level, candidate_level in zip(queries.levels, candidates.levels):
        if np.count_nonzero(keep_mask) > _DENSE_THRESHOLD * keep_mask.size:
            keep_mask &= query_level[q] @ candidate_level[c].T >= min_inner_product
        else:
            rows, columns = np.nonzero(keep_mask)
            upper_bounds = np.einsum(
                "ij,ij->i", query_level[q[rows]], candidate_level[c[columns]]
            )
            keep_mask[rows, columns] = upper_bounds >= min_inner_product[rows, columns]
    rows, columns = np.nonzero(keep_mask)
    return q[rows], c[columns]


def _exact_scores(
    queries: np.ndarray,
    q: np.ndarray,
    candidates: np.ndarray,
    c: np.ndarray,
    euclidean: bool,
) -> np.ndarray:
    scores = np.empty(len(q), queries.dtype)
    batch_size = _COMPONENT_BATCH_SIZE // queries.shape[1] + 1
    for start in range(0, len(q), batch_size):
        left = queries[q[start : start + batch_size]]
        right = candidates[c[start : start + batch_size]]
        if euclidean:
            left, right = left - right, right - left
        scores[start : start + batch_size] = np.einsum("ij,ij->i", left, right)
    return scores


def _merge_top_k(
    top_k: tuple, scored_pairs: tuple, k: int, score_thresholds: np.ndarray
) -> tuple:
    """Merge two (query, candidate, score) results, keeping the top ``k`` per query.

    Updates ``score_thresholds`` in place with each query's k-th best score.
    """
    q, c, scores = map(np.concatenate, zip(top_k, scored_pairs))
    order = np.flatnonzero(scores >= score_thresholds[q])
    order = order[np.lexsort((c[order], -scores[order], q[order]))]
    q, c, scores = q[order], c[order], scores[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    score_thresholds[q[rank == k - 1]] = scores[rank == k - 1]
    return q[rank < k], c[rank < k], scores[rank < k]
