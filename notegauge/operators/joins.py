"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.sources.scratch import is_broadcastable, materialize

_SPLITS_PER_PARTITION = 4
_SLOTS_PER_SPLIT = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_equal: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join ``df`` to ``lookup_df``, which should have one or a few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled and hot
    keys are salted. Detecting hot keys takes a pass over the join keys of ``df``; if those are
    expensive to compute, pass a cheaper DataFrame with a similar distribution as ``skewed_like``.
    """
    return SkewAwareLookup(df, on, skewed_like).into(
        lookup_df, how, nulls_equal=nulls_equal
    )


class SkewAwareLookup:
    """A reusable ``lookup`` for one DataFrame that detects hot keys once across multiple joins."""

    def __init__(
        self,
        df: DataFrame,
        on: str | Sequence[str],
        skewed_like: DataFrame | None = None,
    ) -> None:
        self._rows = df
        self._keys = [on] if isinstance(on, str) else list(on)
        self._counted = df if skewed_like is None else skewed_like

    def into(
        self, lookup_df: DataFrame, how: str = "left", *, nulls_equal: bool = False
    ) -> DataFrame:
        """Join the DataFrame to ``lookup_df``."""
        if how not in ("left", "inner"):
            raise ValueError(f"A lookup is a 'left' or 'inner' join, not {how!r}.")
        df, join_keys = self._rows, self._keys
        if is_broadcastable(lookup_df):
            lookup_df = F.broadcast(lookup_df)
        elif not is_broadcastable(df):
            # Salting by input partition id spreads out even identical rows and, unlike a random
            # salt, is deterministic across task retries.
            df = self._salted(df, F.spark_partition_id() % F.col("_ways"))
            lookup_df = self._salted(
                lookup_df, F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
            )
            join_keys = [*join_keys, "_salt"]
        if nulls_equal:
            return null_safe_join(df, lookup_df, join_keys, how).drop("_salt")
        return df.join(lookup_df, join_keys, how).drop("_salt")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        slot, hot_slots = self._crowded_slots
        with_salt_factor = df.withColumn("_slot", slot).join(
            F.broadcast(hot_slots), "_slot", "left"
        )
        return (
            with_salt_factor.fillna(1, "_ways")
            .withColumn("_salt", salt)
            .drop("_slot", "_ways")
        )

    @cached_property
    def _crowded_slots(self) -> tuple[Column, DataFrame]:
        """Return the hash slot expression and the salt factor (``_ways``) of each hot slot.

        Counting by slot keeps the aggregation small regardless of key cardinality. A split is a
        fixed fraction of a shuffle partition, and fewer than ``num_splits`` slots can exceed one
        split. This bounds the result size, and only lookup rows in hot slots are replicated.
        """
        num_partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_splits = num_partitions * _SPLITS_PER_PARTITION
        dtypes = dict(self._rows.dtypes)
        join_keys = [F.col(key).try_cast(dtypes[key]) for key in self._keys]
        slot = F.pmod(F.xxhash64(*join_keys), F.lit(num_splits * _SLOTS_PER_SPLIT))

        slot_counts = self._counted.groupBy(slot.alias("_slot")).count()
        split_size = slot_counts.agg(F.sum("count") / num_splits).scalar()
        salt_factor = F.ceil(F.col("count") / split_size).cast("int")
        return slot, materialize(
            slot_counts.select("_slot", salt_factor.alias("_ways")).where("_ways > 1")
        )
