"""Aggregation at multiple grains, such as crosstab cells with row, column and grand totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.functions import labels

# Maps each grain name to its grouping columns.
Grains = Mapping[str, Sequence[str]]

_NULL_PLACEHOLDER = "-"


def aggregate_at_grains(df: DataFrame, grains: Grains, *agg_exprs: Column) -> DataFrame:
    """Aggregate at every grain in one pass using grouping sets.

    The ``grain`` column holds the grain name. Columns that a grain does not group by are null.
    """
    columns = _grain_columns(grains)
    grain_by_grouping_id = {
        sum(
            2**bit
            for bit, name in enumerate(reversed(columns))
            if name not in group_cols
        ): grain
        for grain, group_cols in grains.items()
    }
    grouped = df.groupingSets(
        [list(group_cols) for group_cols in grains.values()], *columns
    )
    totals = grouped.agg(
        labels.map_by_value(F.grouping_id(), grain_by_grouping_id).alias("grain"),
        *agg_exprs,
    )
    return totals.select("grain", *totals.drop("grain").columns)


def with_distinct_count(
    totals: DataFrame, df: DataFrame, grains: Grains, value_col: str, output_col: str
) -> DataFrame:
    """Add each group's exact distinct count of ``value_col`` to an ``aggregate_at_grains`` result.

    Null is counted as a value, and the grain columns must be strings. ``count_distinct`` would
    shuffle every row once per grain. Here each row is shuffled once, to collect the set of cells in
    which each value occurs, which is bounded by the result's row count. Each value then adds 1 to
    every group those cells roll up to.
    """
    key_parts = {name: _length_prefixed(name) for name in _grain_columns(grains)}
    prefixes = {grain: F.lit(f"{index}/") for index, grain in enumerate(grains)}

    def build_group_keys(cell: Column) -> Column:
        keys = []
        for grain, group_cols in grains.items():
            grain_parts = [
                cell[name] if name in group_cols else F.lit(_NULL_PLACEHOLDER)
                for name in key_parts
            ]
            keys.append(F.concat(prefixes[grain], *grain_parts))
        return F.array(*keys)

    cells = F.collect_set(
        F.struct(*[part.alias(name) for name, part in key_parts.items()])
    )
    group_keys = F.array_distinct(F.flatten(F.transform(cells, build_group_keys)))
    groups_by_value = df.groupBy(value_col).agg(group_keys.alias("_groups"))
    counts = (
        groups_by_value.select(F.explode("_groups").alias("_group"))
        .groupBy("_group")
        .count()
    )

    join_key = F.concat(labels.map_by_value("grain", prefixes), *key_parts.values())
    joined = totals.join(
        counts.withColumnRenamed("count", output_col),
        join_key == F.col("_group"),
        "left",
    )
    return joined.fillna(0, output_col).drop("_group")


def _grain_columns(grains: Grains) -> list[str]:
    return list(
        dict.fromkeys(name for group_cols in grains.values() for name in group_cols)
    )


def _length_prefixed(column: str) -> Column:
    """Prefix a string column with its length so that concatenated keys cannot collide."""
    return F.coalesce(
        F.concat(F.length(column).cast("string"), F.lit(":"), column),
        F.lit(_NULL_PLACEHOLDER),
    )
