"""Single-pass grouping by multiple keys, and per-group selection without collecting the group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)


def unpivot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each row into one per key, with the key's value as ``_id`` and index as ``_key_no``.

    Grouping by these two columns aggregates all keys in one pass. The keys must have the same type.
    """
    return df.select("*", F.posexplode(F.array(*keys)).alias("_key_no", "_id"))


def deduplicate_by_min(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate on ``keys`` (nulls compare equal), keeping the row with the lowest ``order_col``.

    ``order_col`` must be non-null. Both plans reduce each input partition to one row per group
    before the shuffle. Fixed-width columns such as numbers and dates allow a hash aggregate, which
    avoids a sort, so select only the columns you need.
    """
    non_key_fields = [field for field in df.schema if field.name not in keys]
    if all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in non_key_fields):
        min_by_exprs = [
            F.min_by(field.name, order_col).alias(field.name)
            for field in non_key_fields
        ]
        return df.groupBy(*keys).agg(*min_by_exprs).select(*df.columns)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_col))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def most_frequent(value: str, count: Column) -> Column:
    """Return an aggregate for the mode of value counts. Ties go to the smallest, nulls last."""
    value_column = F.col(value)
    sort_key = F.struct(
        (-count).alias("rarity"), value_column.isNull().alias("last"), value_column
    )
    return F.min(sort_key)[value]
