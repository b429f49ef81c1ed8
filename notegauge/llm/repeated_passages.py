"""Substring deduplication by streaming documents through suffix automata of reference shards.

Matching every document against every shard would be quadratic, so windows are routed by key. A
window's *anchor* is the minimum hash of its word n-grams, and an anchor's *owner* is the document
with the smallest id that contains it. Identical windows have identical anchors, so:

1. The owner's windows with a shared anchor form the reference set, which is sharded by owner.
2. Other documents' windows with that anchor are streamed through that shard's automaton only.
   Matching statistics, computed on the actual words, give the maximal spans to remove.
3. A window missing from its owner may still be duplicated among other documents. These few windows
   repeat the same steps, now anchored by the hash of the whole window, until no anchor is shared.

Hashes are only used for routing, so a collision costs time but cannot change the result. Automata
of the hottest shards are broadcast, up to a size limit. The remaining shards are co-located with
their passages by a shuffle.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.llm.suffix_automaton import SuffixAutomaton
from notegauge.llm.tasks import (
    map_groups,
    map_rows,
    materialize_and_free_shuffle,
    select_texts,
)
from notegauge.llm.words import odd_numbers, ngram_hashes
from notegauge.operators.joins import lookup

_WORD_AND_SPACE_PATTERN = re.compile(rb"\s*\S+\s*")
# Shards are replicated until each replica streams at most this multiple of ``shard_words``.
_STREAMED_PER_REPLICA = 20
# Word range [start, end) of a document: a confirmed duplicate if ``text`` is null, else unresolved.
_MATCH_SCHEMA = "doc_id long, start int, end int, text binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    *,
    shard_words: int = 50_000,
    broadcast_words: int = 500_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every run of ``min_words`` or more words also found in a document with a smaller id.

    Words are compared without normalization, against the original input rather than the
    deduplicated output. Repeats within a single document are ignored. A shard holds about
    ``shard_words`` words, or one longer document. Each pass broadcasts automata covering at most
    ``broadcast_words`` words.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal word ranges, zero-based,
    end-exclusive) and ``text`` for each row. Retained words keep their original whitespace. Null
    text is treated as empty, and long texts are never truncated. Duplicate rows are not matched
    against each other and produce duplicate results. Rows with a null id are dropped, and empty
    input gives empty output.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word.")
    texts = select_texts(docs, id_col, text_col).where("doc_id IS NOT NULL")
    segments = texts.select("doc_id", F.lit(0).alias("start"), "text")
    match_dfs = [docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)]
    anchor_words = max(1, 2 * min_words // 5)
    while (passages := _route_passages(segments, min_words, anchor_words)) is not None:
        match_dfs.append(
            materialize_and_free_shuffle(
                _match_passages(passages, min_words, shard_words, broadcast_words)
            )
        )
        segments = match_dfs[-1].where("text IS NOT NULL").drop("end")
        anchor_words = min_words

    repeats = reduce(DataFrame.union, match_dfs).where("text IS NULL").groupBy("doc_id")
    repeats = repeats.agg(F.collect_set(F.array("start", "end")))
    return map_rows(
        texts.join(repeats, "doc_id", "left"),
        _remove_repeats,
        "doc_id long, n_words long, n_removed long, "
        "removed array<struct<start: long, end: long>>, text string",
    )


def _find_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of equal values."""
    change_points = np.flatnonzero(values[1:] != values[:-1]) + 1
    boundaries = np.concatenate([[0], change_points, [len(values)]]).astype(np.int32)
    return boundaries[:-1], boundaries[1:]


def _compute_anchors(
    segments: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return one row per run of windows ``[first, after)`` that share the same ``anchor``."""
    multipliers = odd_numbers(anchor_words)
    ngrams_per_window = min_words - anchor_words + 1

    def find_anchor_runs(doc_id: int, start: int, text: bytes) -> Iterator[tuple]:
        words = text.split()
        if len(words) < min_words:
            return
        min_hashes = ngram_hashes(words, multipliers).view(np.int64)
        covered = 1
        while step := min(covered, ngrams_per_window - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        run_starts, run_ends = _find_run_bounds(min_hashes)
        yield doc_id, start, min_hashes[run_starts], run_starts, run_ends

    schema = (
        "doc_id long, start int, anchor array<long>, first array<int>, after array<int>"
    )
    anchor_runs = materialize_and_free_shuffle(
        map_rows(segments, find_anchor_runs, schema)
    )
    return anchor_runs.select(
        "doc_id", "start", F.inline(F.arrays_zip("anchor", "first", "after"))
    )


def _route_passages(
    segments: DataFrame, min_words: int, anchor_words: int
) -> DataFrame | None:
    """Merge consecutive windows with shared anchors and the same ``owner`` into passages.

    Returns None if no anchor is shared between documents.
    """
    anchors = _compute_anchors(segments, min_words, anchor_words)
    anchor_owners = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest")
    )
    shared_anchors = materialize_and_free_shuffle(
        anchor_owners.where("owner < latest").drop("latest")
    )
    if shared_anchors.isEmpty():
        return None
    routes = lookup(anchors, shared_anchors, "anchor", "inner").groupBy(
        "doc_id", "start"
    )
    routes = routes.agg(F.collect_set(F.array("first", "after", "owner")))

    def extract_passages(
        doc_id: int, start: int, text: bytes, runs: list[list[int]]
    ) -> Iterator[tuple]:
        merged_runs: list[list[int]] = []
        for run_start, run_end, owner in sorted(runs):
            if merged_runs and merged_runs[-1][1:] == [run_start, owner]:
                merged_runs[-1][1] = run_end
            else:
                merged_runs.append([run_start, run_end, owner])
        words = text.split()
        for run_start, run_end, owner in merged_runs:
            passage = words[run_start : run_end + min_words - 1]
            if len(passage) >= min_words:
                passage_text = b" ".join(passage)
                yield owner, owner == doc_id, len(
                    passage
                ), doc_id, start + run_start, passage_text

    schema = "owner long, is_reference boolean, n_words long, doc_id long, start int, text binary"
    return materialize_and_free_shuffle(
        map_rows(segments.join(routes, ["doc_id", "start"]), extract_passages, schema)
    )


def _match_passages(
    passages: DataFrame, min_words: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    """Stream each non-reference passage through the automaton of its owner's shard."""
    reference_words = F.expr("sum(if(is_reference, n_words, 0)) AS held")
    streamed_words = F.expr("sum(if(is_reference, 0, n_words)) AS streamed")
    num_shards = passages.agg(reference_words).first().held // shard_words + 1
    passages = passages.withColumn(
        "shard", F.pmod(F.xxhash64("owner"), F.lit(num_shards))
    )
    shard_stats = materialize_and_free_shuffle(
        passages.groupBy("shard").agg(reference_words, streamed_words)
    )

    hot_shards = shard_stats.orderBy(F.desc("streamed"), "shard").take(
        broadcast_words // shard_words
    )
    running_totals = accumulate(row.held for row in hot_shards)
    broadcast_shards = [
        row.shard
        for row, total in zip(hot_shards, running_totals)
        if total <= broadcast_words
    ]
    is_broadcast = F.col("shard").isin(broadcast_shards)
    broadcast_matches = _match_broadcast(passages.where(is_broadcast), min_words)

    num_replicas = F.ceil(
        F.col("streamed") / (_STREAMED_PER_REPLICA * shard_words)
    ).alias("copies")
    skewed_shards = shard_stats.select("shard", num_replicas).where("copies > 1")
    return broadcast_matches.union(
        _match_shuffled(
            passages.where(~is_broadcast),
            materialize_and_free_shuffle(skewed_shards),
            min_words,
        )
    )


def _match_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    """Build automata on executors and broadcast them to avoid shuffling non-reference passages."""

    def build_automaton(rows: Iterator[tuple]) -> Iterator[tuple]:
        shards, texts = zip(*rows)
        yield shards[0], pickle.dumps(
            tuple(SuffixAutomaton.of(map(bytes.split, texts)))
        )

    reference_passages = passages.where("is_reference").selectExpr(
        "shard AS key", "shard", "text"
    )
    serialized_automata = map_groups(
        reference_passages, ["key"], build_automaton, "shard long, automaton binary"
    ).collect()
    automata = passages.sparkSession.sparkContext.broadcast(
        {shard: pickle.loads(automaton) for shard, automaton in serialized_automata}
    )

    def match_row(shard: int, *passage) -> Iterator[tuple]:
        return _match_passage(
            SuffixAutomaton(*automata.value[shard]), min_words, *passage
        )

    streamed_passages = passages.where("NOT is_reference").select(
        "shard", "doc_id", "start", "text"
    )
    return map_rows(streamed_passages, match_row, _MATCH_SCHEMA)


def _match_shuffled(
    passages: DataFrame, skewed_shards: DataFrame, min_words: int
) -> DataFrame:
    """Shuffle passages by shard and match them, salting skewed shards across their replicas."""

    def match_group(rows: Iterator[tuple]) -> Iterator[tuple]:
        for is_reference, group in groupby(rows, key=lambda row: row[0]):
            if is_reference:
                automaton = SuffixAutomaton.of(text.split() for *_, text in group)
            else:
                for _, *passage in group:
                    yield from _match_passage(automaton, min_words, *passage)

    num_replicas = F.coalesce("copies", F.lit(1))
    all_replicas = F.sequence(F.lit(0), num_replicas - 1)
    assigned_replica = F.array(F.pmod(F.xxhash64("doc_id", "start"), num_replicas))
    replica_id = F.explode(
        F.when(F.col("is_reference"), all_replicas).otherwise(assigned_replica)
    ).alias("copy")
    salted = lookup(passages, skewed_shards, "shard")
    salted = salted.select(
        "shard", replica_id, "is_reference", "doc_id", "start", "text"
    )
    return map_groups(
        salted, ["shard", "copy"], match_group, _MATCH_SCHEMA, [F.desc("is_reference")]
    )


def _match_passage(
    automaton: SuffixAutomaton, min_words: int, doc_id: int, start: int, text: bytes
) -> Iterator[tuple]:
    """Split a passage into runs of windows that do and do not match the automaton."""
    words = text.split()
    is_match = (
        np.array(automaton.matching_statistics(words)[min_words - 1 :]) >= min_words
    )
    for run_start, run_end in zip(
        *(bounds.tolist() for bounds in _find_run_bounds(is_match))
    ):
        end = run_end + min_words - 1
        unresolved_text = (
            None if is_match[run_start] else b" ".join(words[run_start:end])
        )
        yield doc_id, start + run_start, start + end, unresolved_text


def _remove_repeats(
    doc_id: int, text: bytes, repeats: list[list[int]] | None
) -> Iterator[tuple]:
    if not repeats:
        yield doc_id, len(text.split()), 0, [], text.decode(errors="replace")
        return
    words = _WORD_AND_SPACE_PATTERN.findall(text)
    kept_words, removed_ranges, cursor = [], [], 0
    for start, end in sorted(repeats):
        kept_words += words[cursor:start]
        if removed_ranges and start <= cursor:
            start = removed_ranges.pop()[0]
        cursor = max(cursor, end)
        removed_ranges.append((start, cursor))
    kept_words += words[cursor:]
    deduplicated_text = b"".join(kept_words).decode(errors="replace")
    yield doc_id, len(words), len(words) - len(
        kept_words
    ), removed_ranges, deduplicated_text
