"""Deterministic, exact-size random sampling that depends only on row ids and a seed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BITS = 64
_BITS_PER_PASS = 12


def sampling_hash(id_column: str, seed: int, sample_name: str) -> Column:
    """Return a row's hash for the named sample. Rows with the lowest hashes are selected.

    The hash of a 64-bit integer is one-to-one, so distinct ids never collide.
    """
    return F.xxhash64(F.lit(f"{seed}/{sample_name}"), F.col(id_column).cast("bigint"))


def exact_sample_conditions(
    df: DataFrame, id_column: str, seed: int, sample_sizes: Mapping[str, int]
) -> dict[str, Column]:
    """Return a filter condition for each named sample that selects exactly its size in rows.

    A sample may be as large as the table, so this uses radix selection instead of a sort. Each pass
    over the ids, which must be unique, counts hashes in at most 4,096 buckets per sample and
    narrows to the bucket containing the cutoff, until the cutoff falls on a bucket boundary. This
    takes two passes for a million rows and four for 10**12.
    """
    hashes = {name: sampling_hash(id_column, seed, name) for name in sample_sizes}
    conditions = {name: F.lit(False) for name in sample_sizes}
    pending = {
        name: (F.lit(True), size) for name, size in sample_sizes.items() if size > 0
    }
    shift = _HASH_BITS
    while pending:
        shift = max(shift - _BITS_PER_PASS, 0)
        buckets = {name: F.shiftright(hashes[name], shift) for name in pending}
        counts = _count_by_bucket(
            df,
            {
                name: F.when(in_range, buckets[name])
                for name, (in_range, _) in pending.items()
            },
        )
        for name, bucket in buckets.items():
            cutoff_bucket, remaining = _find_cutoff_bucket(
                counts[name], pending.pop(name)[1]
            )
            if remaining == counts[name][cutoff_bucket]:
                conditions[name] = bucket <= cutoff_bucket
            elif shift == 0:
                raise ValueError(
                    f"Cannot draw an exact number: {id_column} is not unique."
                )
            else:
                pending[name] = (bucket == cutoff_bucket, remaining)
    return conditions


def _count_by_bucket(
    df: DataFrame, buckets: Mapping[str, Column]
) -> dict[str, dict[int, int]]:
    wide_df = df.select(*[bucket.alias(name) for name, bucket in buckets.items()])
    grouped = (
        wide_df.unpivot([], list(buckets), "draw", "bucket")
        .dropna()
        .groupBy("draw", "bucket")
    )
    bucket_counts: dict[str, dict[int, int]] = {name: {} for name in buckets}
    for name, bucket, count in grouped.count().collect():
        bucket_counts[name][bucket] = count
    return bucket_counts


def _find_cutoff_bucket(
    bucket_counts: Mapping[int, int], remaining: int
) -> tuple[int, int]:
    """Return the bucket where the lowest ``remaining`` hashes end, and how many it contains."""
    for bucket in sorted(bucket_counts):
        if remaining <= bucket_counts[bucket]:
            return bucket, remaining
        remaining -= bucket_counts[bucket]
    raise ValueError("Cannot draw more rows than there are.")
