"""Exact distinct counts and duplicate detection for integer ids, using one bit per id.

Ids that differ only in their lowest six bits form a *block*, stored as a single 64-bit bitmap.
Grouping by block shuffles one row for up to 64 ids. Ids need not be dense: the worst case is one
row per id, the same as grouping by the id itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from notegauge.operators.grouping import unpivot_keys
from notegauge.sources.scratch import materialize

_OFFSET_BITS = 6
_OFFSET_MASK = 2**_OFFSET_BITS - 1

# A 4 MB bitmap. Two million duplicate keys set about 6% of its bits.
_FILTER_SLOTS = 2**25


def group_by_block(df: DataFrame, key: str, *group_cols: str) -> GroupedData:
    """Group by ``group_cols`` and the key's ``_block``. Non-integer keys get one block each."""
    block = F.shiftright(key, _OFFSET_BITS) if _is_integer(df, key) else F.col(key)
    offset = F.col(key).bitwiseAND(_OFFSET_MASK) if _is_integer(df, key) else F.lit(0)
    with_bit = df.withColumn(
        "_bit", F.when(F.col(key).isNotNull(), _bit_mask(offset)).otherwise(0)
    )
    return with_bit.groupBy(*group_cols, block.alias("_block"))


def count_distinct_in_block() -> Column:
    """Return an aggregate that counts the distinct non-null keys in a ``group_by_block`` group."""
    return F.bit_count(F.bit_or("_bit"))


def with_distinct_counts(
    df: DataFrame, group_cols: Sequence[str], agg_exprs: Sequence[Column], **keys: str
) -> DataFrame:
    """Compute ``agg_exprs`` and the distinct non-null count of each of ``keys`` per group.

    ``keys`` maps output names to key columns, which must have the same type. They are all counted
    in one pass, separate from ``agg_exprs``. Putting distinct counts in the same aggregation would
    shuffle every partial aggregate alongside each id.
    """
    partials = df.groupBy(*group_cols).agg(*agg_exprs)
    passthrough_aggs = [
        F.max(name).alias(name) for name in partials.columns[len(group_cols) :]
    ]
    ids = unpivot_keys(df, list(keys.values()))
    blocks = group_by_block(ids, "_id", *group_cols, "_key_no").agg(
        count_distinct_in_block().alias("_ids")
    )
    partials = partials.unionByName(blocks.drop("_block"), allowMissingColumns=True)
    distinct_counts = [
        F.zeroifnull(F.sum(F.when(F.col("_key_no") == key_index, F.col("_ids")))).alias(
            name
        )
        for key_index, name in enumerate(keys)
    ]
    return partials.groupBy(*group_cols).agg(*passthrough_aggs, *distinct_counts)


def find_candidate_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated ``key`` (including null) once, possibly with false positives.

    A key's bit cancels out under XOR if the key occurs twice. If those keys account for all of a
    block's excess rows, no other key in it is duplicated. Otherwise all its keys are returned.
    """
    if not _is_integer(df, key):
        return df.groupBy(key).count().where("count > 1").select(key)
    present_bits = F.bit_or("_bit")
    excess_rows = F.count("*") - F.greatest(count_distinct_in_block(), F.lit(1))
    even_count_bits = present_bits.bitwiseXOR(F.bit_xor("_bit"))
    candidate_bits = F.when(
        excess_rows == F.bit_count(even_count_bits), even_count_bits
    ).otherwise(present_bits)
    blocks = group_by_block(df, key).agg(
        excess_rows.alias("_surplus"), candidate_bits.alias("_suspects")
    )
    all_offsets = F.sequence(F.lit(0), F.lit(_OFFSET_MASK))
    offsets = F.filter(all_offsets, lambda offset: F.bit_get("_suspects", offset) == 1)
    exploded = blocks.where("_surplus > 0").withColumn(
        "_place", F.explode_outer(offsets)
    )
    key_value = F.shiftleft("_block", _OFFSET_BITS) + F.col("_place")
    return exploded.select(key_value.cast(df.schema[key].dataType).alias(key))


def flag_unique_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_single``, true if the row is guaranteed unique on ``keys`` (nulls compare equal).

    Only a hash of the keys is shuffled. Duplicate hashes set bits in a bounded-size bitmap, which
    is broadcast. As it fills up, more unique rows are flagged as possible duplicates, but no
    duplicate is missed and no row is dropped.
    """
    key_hash = F.xxhash64(*keys)
    duplicate_hashes = df.groupBy(key_hash.alias("_digest")).count().where("count > 1")
    slots = duplicate_hashes.select(
        F.pmod("_digest", F.lit(_FILTER_SLOTS)).alias("_slot")
    )
    bitmap = materialize(
        group_by_block(slots, "_slot").agg(F.bit_or("_bit").alias("_marks"))
    )

    with_slot = df.withColumn("_slot", F.pmod(key_hash, F.lit(_FILTER_SLOTS)))
    with_slot = with_slot.withColumn("_block", F.shiftright("_slot", _OFFSET_BITS))
    joined = with_slot.join(F.broadcast(bitmap), "_block", "left")
    offset = F.col("_slot").bitwiseAND(_OFFSET_MASK).cast("int")
    is_possible_duplicate = F.bit_get("_marks", offset).eqNullSafe(1)
    return joined.select(*df.columns, (~is_possible_duplicate).alias("is_single"))


def _is_integer(df: DataFrame, key: str) -> bool:
    return isinstance(df.schema[key].dataType, IntegralType)


def _bit_mask(offset: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), offset.cast("int"))
