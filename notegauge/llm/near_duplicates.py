"""Near-duplicate detection using a Chosen Path set similarity join.

1. Compute a MinHash signature for each document and deduplicate identical shingle sets.
2. In several independent trees, route documents to child nodes by the tokens each node samples.
3. Every few levels, merge nodes with the same minimum document id into a pool, so that documents
   that collide in many trees are shuffled and compared only once. Small pools are compared
   exhaustively on their full shingle sets.
4. Compare large pools block by block against one hub document, which connects a cluster of near
   duplicates in linear time. Their nodes are then expanded further, unless all of a node's members
   are already connected.
5. Before expanding, prune members with too many unshared shingles to form another link. This
   resolves clusters that only share a template, however close they come to the threshold.
6. At the last level, compare all remaining candidates exhaustively, in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.llm import chosen_paths
from notegauge.llm.components import find_connected_components
from notegauge.llm.tasks import (
    map_batches,
    map_groups,
    map_rows,
    materialize_and_free_shuffle,
    select_texts,
)
from notegauge.llm.words import odd_numbers
from notegauge.operators.joins import lookup

_LEVELS_PER_STEP = 4
_STEPS = 3
# A pool is small if the documents outside its largest component fit in this many blocks.
_BLOCKS_IN_SMALL_POOL = 4
# Minimum document weight in shingles, which also bounds the number of documents per block.
_MIN_WEIGHT = 512


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    *,
    block_shingles: int = 600_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents that are directly or transitively linked by similar shingle sets.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, with A-Z lowercased;
    a shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``threshold``. Every link is verified on the full sets of 64-bit shingle hashes.
    ``recall`` is the probability of finding a worst-case link: exactly at the threshold and in the
    deepest nodes. Each comparison holds about two blocks of ``block_shingles`` shingles.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` for
    each row. Null or wordless text has no shingles and forms a singleton group. Texts are never
    truncated. Duplicate rows produce duplicate results, rows with a null id are dropped, and empty
    input gives empty output.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in [0.5, 1] and the recall in (0, 1).")
    texts = select_texts(docs, id_col, text_col).where("doc_id IS NOT NULL")
    multipliers = odd_numbers(shingle_words)
    sketches = materialize_and_free_shuffle(_compute_sketches(texts, multipliers))
    distinct_sets = materialize_and_free_shuffle(
        sketches.where("n_shingles > 0")
        .groupBy("digest", "tokens", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("weight", F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).cast("int"))
    )
    num_trees = chosen_paths.compute_num_trees(
        threshold, _LEVELS_PER_STEP * _STEPS, recall
    )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    parents = _cluster_similar_sets(
        distinct_sets, texts, multipliers, exact_threshold, num_trees, block_shingles
    )

    canonical_ids = materialize_and_free_shuffle(
        distinct_sets.where("copies > 1").selectExpr("digest", "doc_id AS original")
    )
    resolved_df = lookup(sketches.drop("tokens"), canonical_ids, "digest")
    resolved_df = materialize_and_free_shuffle(
        resolved_df.selectExpr(
            "doc_id", "n_shingles", "nvl(original, doc_id) AS original"
        )
    )
    return lookup(
        resolved_df, parents.toDF("original", "parent"), "original"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(parent, original) AS component_id",
        "nvl(parent, original) = doc_id AS kept",
    )


def _compute_sketches(texts: DataFrame, multipliers: np.ndarray) -> DataFrame:
    def compute_sketch(doc_id: int, text: bytes) -> Iterator[tuple]:
        shingles = chosen_paths.compute_shingle_set(text, multipliers)
        signature = (
            chosen_paths.compute_minhash_signature(shingles).tobytes()
            if len(shingles)
            else None
        )
        yield doc_id, len(shingles), hashlib.sha256(shingles).digest(), signature

    return map_rows(
        texts,
        compute_sketch,
        "doc_id long, n_shingles long, digest binary, tokens binary",
    )


def _cluster_similar_sets(
    distinct_sets: DataFrame,
    texts: DataFrame,
    multipliers: np.ndarray,
    threshold: Fraction,
    num_trees: int,
    block_shingles: int,
) -> DataFrame:
    """Map each set that is connected to a lower id to its component's minimum id, ``parent``."""
    roots = odd_numbers(num_trees, seed=2).view(np.int64).tolist()
    frontier = distinct_sets.withColumn("nodes", F.lit(roots))
    parents = distinct_sets.selectExpr("doc_id", "doc_id AS parent").limit(0)
    slack_df = distinct_sets.selectExpr("doc_id", "0L AS leeway").limit(0)
    for step in range(1, _STEPS + 1):
        members = materialize_and_free_shuffle(
            _filter_shared_nodes(
                materialize_and_free_shuffle(
                    _expand_frontier(frontier, float(threshold))
                )
            )
        )
        pool_members = _with_component(members.drop("node").distinct(), parents)
        pool_members = materialize_and_free_shuffle(
            pool_members.join(slack_df, "doc_id", "left")
        )
        pools = materialize_and_free_shuffle(
            _plan_pool_blocks(pool_members, block_shingles, is_last=step == _STEPS)
        )
        leaves = _assign_block_pairs(lookup(pool_members, pools, "pool", "inner")).join(
            texts, "doc_id"
        )
        links = _confirmed_links(leaves, multipliers, threshold)
        parents = find_connected_components(
            materialize_and_free_shuffle(links.unionByName(parents).distinct())
        )

        large_pools = pools.where("NOT is_small").select("pool")
        if large_pools.isEmpty():
            break
        candidates = _filter_multi_component_nodes(
            _with_component(lookup(members, large_pools, "pool", "inner"), parents)
        )
        if candidates.isEmpty():
            break
        candidate_texts = _materialize_member_texts(texts, candidates)
        texts = candidate_texts.drop("component")
        slack_df = materialize_and_free_shuffle(
            _compute_overlap_slack(candidate_texts, multipliers, threshold)
        )
        candidates = _filter_multi_component_nodes(
            _prune_by_slack(candidates, slack_df)
        )
        if candidates.isEmpty():
            break
        frontier = candidates.groupBy("doc_id").agg(
            F.collect_set("node").alias("nodes")
        )
        frontier = frontier.join(distinct_sets, "doc_id")
    return parents


def _expand_frontier(frontier: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes each document reaches from its current ``nodes`` in one step."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            signatures = np.frombuffer(b"".join(batch["tokens"].to_pylist()), np.uint16)
            doc_indices = batch["nodes"].value_parent_indices().to_numpy()
            nodes, source_indices = chosen_paths.extend_paths(
                batch["nodes"].flatten().to_numpy().view(np.uint64),
                signatures.reshape(-1, chosen_paths.NUM_PERMUTATIONS)[doc_indices],
                _LEVELS_PER_STEP,
                threshold,
            )
            documents = batch.select(["doc_id", "weight"]).take(
                doc_indices[source_indices]
            )
            yield [nodes.view(np.int64), *documents.columns]

    input_df = frontier.select("doc_id", "weight", "tokens", "nodes")
    return map_batches(input_df, expand_batches, "node long, doc_id long, weight int")


def _filter_shared_nodes(paths: DataFrame) -> DataFrame:
    """Keep members of multi-document nodes, adding the node's minimum id as ``pool``."""
    nodes = paths.groupBy("node").agg(
        F.min("doc_id").alias("pool"), F.count("*").alias("size")
    )
    return lookup(
        paths,
        materialize_and_free_shuffle(nodes.where("size > 1").drop("size")),
        "node",
        "inner",
    )


def _with_component(members: DataFrame, parents: DataFrame) -> DataFrame:
    joined_df = members.join(parents, "doc_id", "left")
    return joined_df.withColumn("component", F.coalesce("parent", "doc_id")).drop(
        "parent"
    )


def _filter_multi_component_nodes(members: DataFrame) -> DataFrame:
    """Keep members of nodes that contain more than one connected component."""
    members = materialize_and_free_shuffle(members)
    nodes = members.groupBy("node").agg(
        F.expr("min(component) < max(component) AS is_mixed")
    )
    return materialize_and_free_shuffle(
        lookup(
            members,
            materialize_and_free_shuffle(nodes.where("is_mixed").select("node")),
            "node",
            "inner",
        )
    )


def _materialize_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Materialize the members' texts and components so later steps do not rescan the corpus."""
    member_components = materialize_and_free_shuffle(
        members.select("doc_id", "component").distinct()
    )
    return materialize_and_free_shuffle(
        lookup(texts, member_components, "doc_id", "inner").dropDuplicates(["doc_id"])
    )


def _compute_overlap_slack(
    candidate_texts: DataFrame, multipliers: np.ndarray, threshold: Fraction
) -> DataFrame:
    """Compute each document's overlap slack (``leeway``). A new link needs a combined slack >= 0.

    Only shingles that occur in multiple components can be common to both endpoints. At threshold t,
    a link requires (1 + t) * common >= t * (size1 + size2). A document's slack is therefore (1 + t)
    times its number of such shingles, minus 2t times its size, scaled here to an integer.
    """

    def shingle_document(doc_id: int, text: bytes, component: int) -> Iterator[tuple]:
        yield doc_id, component, chosen_paths.compute_shingle_set(
            text, multipliers
        ).view(np.int64)

    input_df = candidate_texts.select("doc_id", "text", "component")
    shingle_sets = materialize_and_free_shuffle(
        map_rows(
            input_df,
            shingle_document,
            "doc_id long, component long, shingles array<long>",
        )
    )
    doc_shingles = shingle_sets.select(
        "doc_id", "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS is_shared")
    )
    shared_shingles = lookup(
        doc_shingles,
        materialize_and_free_shuffle(
            shingle_flags.where("is_shared").select("shingle")
        ),
        "shingle",
        "inner",
    )
    sizes = shingle_sets.select("doc_id", F.size("shingles").cast("long").alias("size"))
    counts_df = sizes.join(
        shared_shingles.groupBy("doc_id").count(), "doc_id", "left"
    ).fillna(0, "count")
    max_overlap = (threshold.denominator + threshold.numerator) * F.col("count")
    required_overlap = 2 * threshold.numerator * F.col("size")
    return counts_df.select("doc_id", (max_overlap - required_overlap).alias("leeway"))


def _prune_by_slack(members: DataFrame, slack_df: DataFrame) -> DataFrame:
    """Keep members whose slack, added to the maximum slack in their node, still allows a link."""
    members = materialize_and_free_shuffle(members.join(slack_df, "doc_id"))
    max_slack_df = materialize_and_free_shuffle(
        members.groupBy("node").agg(F.max("leeway").alias("greatest"))
    )
    return lookup(members, max_slack_df, "node", "inner").where(
        "leeway + greatest >= 0"
    )


def _plan_pool_blocks(
    pool_members: DataFrame, block_shingles: int, is_last: bool
) -> DataFrame:
    """Plan how to partition each multi-component pool into blocks.

    Outer blocks are compared with every other block; inner blocks are not compared with each other.
    In a small pool, the inner blocks hold the largest component, whose members are already
    connected. In a large pool, they hold everything except the ``hub``: the member with the most
    slack, falling back to the lowest id.
    """
    hub_sort_key = F.struct(-F.col("leeway"), "doc_id")
    components = pool_members.groupBy("pool", "component").agg(
        F.sum("weight").alias("weight"), F.min(hub_sort_key).alias("first")
    )
    pools = components.groupBy("pool").agg(
        F.min("first")["doc_id"].alias("hub"),
        F.max_by("component", "weight").alias("largest"),
        F.max("weight").alias("inside"),
        F.sum("weight").alias("total"),
    )
    outer_blocks = F.ceil((F.col("total") - F.col("inside")) / block_shingles)
    is_small = F.lit(is_last) | (outer_blocks <= _BLOCKS_IN_SMALL_POOL)
    inner_blocks = (
        F.when(is_small, F.col("inside")).otherwise(F.col("total")) / block_shingles
    )
    return pools.where("inside < total").select(
        "pool",
        "hub",
        "largest",
        is_small.alias("is_small"),
        F.when(is_small, outer_blocks).otherwise(1).alias("outer_blocks"),
        F.ceil(inner_blocks).alias("inner_blocks"),
    )


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate each pool member to every block pair (``leaf``) in which it is compared."""
    is_outer = F.expr("if(is_small, component != largest, doc_id = hub)")
    num_outer = F.col("outer_blocks")
    num_inner = F.col("inner_blocks")
    member_hash = F.xxhash64("pool", "doc_id")
    block_pairs = members.select(
        "pool",
        "doc_id",
        F.when(is_outer, F.pmod(member_hash, num_outer))
        .otherwise(num_outer + F.pmod(member_hash, num_inner))
        .alias("own"),
        F.explode(
            F.sequence(
                F.lit(0), num_outer + F.when(is_outer, num_inner).otherwise(0) - 1
            )
        ).alias("other"),
    )
    pair_key = F.xxhash64("pool", F.least("own", "other"), F.greatest("own", "other"))
    return block_pairs.where("own != other").select(pair_key.alias("leaf"), "doc_id")


def _confirmed_links(
    leaves: DataFrame, multipliers: np.ndarray, threshold: Fraction
) -> DataFrame:
    """Return a spanning forest of the verified links in each leaf (fewer edges than members)."""

    def find_links(members: Iterator[tuple]) -> Iterator[tuple]:
        shingle_sets = {
            doc_id: chosen_paths.compute_shingle_set(text, multipliers)
            for doc_id, text in members
        }
        doc_ids = sorted(shingle_sets)
        for child_idx, parent_idx in chosen_paths.find_spanning_edges(
            [shingle_sets[i] for i in doc_ids], threshold
        ):
            yield doc_ids[child_idx], doc_ids[parent_idx]

    input_df = leaves.select("leaf", "doc_id", "text")
    return map_groups(input_df, ["leaf"], find_links, "doc_id long, parent long")
