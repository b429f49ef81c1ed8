"""Distributed row numbering and ranking for tables too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notegauge.functions import ColumnOrName
from notegauge.operators.joins import lookup
from notegauge.sources.scratch import materialize, materialize_if_large

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33

_SCORES_PER_BAND = 2**16


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, first: int = 1
) -> NumberedRows:
    """Add ``output_col`` with consecutive row numbers in ``order_by`` order, starting at ``first``.

    Rows are range-partitioned, sorted in parallel and materialized, which keeps partitions stable
    across retries. Only partition sizes are collected, to compute each partition's offset.
    ``order_by`` should have no ties, because tied rows land in one partition in arbitrary order.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_id = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    row_index = F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)

    partition_sizes = dict(with_id.groupBy(partition_id).count().collect())
    partition_ids = range(max(partition_sizes, default=0))
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in partition_ids), initial=first
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return NumberedRows(
        with_id.withColumn(output_col, partition_offset + row_index),
        sum(partition_sizes.values()),
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with 1-based row numbers in ``output_col``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(output_col, row_number)


def ntile_from_position(position: Column, total_rows: int, num_tiles: int) -> Column:
    """Map a 1-based position to one of ``num_tiles`` near-equal tiles, larger tiles first."""
    tile_size, remainder = divmod(total_rows, num_tiles)
    upper_bounds = [
        tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
    ]
    return sum(((position > bound).cast("int") for bound in upper_bounds), F.lit(1))


def with_rank(
    df: DataFrame,
    score: Column,
    output_col: str,
    partition_by: Sequence[str] = (),
    *,
    dense: bool = False,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col`` with each row's rank by descending score in its ``partition_by`` group.

    The rank is 1 plus the number of rows with a higher score, or of distinct higher scores if
    ``dense``. ``score`` must be a non-null integer. If ``among`` is given, rows are ranked against
    that DataFrame instead of each other.

    No group is shuffled to a single task. Rows are counted per score, then cumulative counts are
    computed within fixed-width score bands and across the bands, and joined back.
    """
    df = materialize_if_large(df).withColumn("_score", score)
    weighted_scores = df.select(
        *partition_by, "_score", F.lit(int(among is None)).alias("_weight")
    )
    if among is not None:
        weighted_scores = weighted_scores.union(
            among.select(*partition_by, score, F.lit(1))
        )

    weight = F.max("_weight") if dense else F.sum("_weight")
    score_counts = weighted_scores.groupBy(*partition_by, "_score").agg(
        weight.alias("_weight")
    )
    score_counts = score_counts.withColumn(
        "_band", F.floor(F.col("_score") / _SCORES_PER_BAND)
    )
    bands = score_counts.groupBy(*partition_by, "_band").agg(
        F.sum("_weight").alias("_weight")
    )

    bands = bands.select(
        *partition_by,
        "_band",
        _cumulative_weight_above(partition_by, "_band").alias("_earlier"),
    )
    score_counts = score_counts.withColumn(
        "_in_band", _cumulative_weight_above([*partition_by, "_band"], "_score")
    )
    ranks = lookup(
        score_counts,
        materialize_if_large(bands),
        [*partition_by, "_band"],
        nulls_equal=True,
    )
    rank = (F.col("_earlier") + F.col("_in_band") + 1).cast("int")
    ranks = materialize_if_large(
        ranks.select(*partition_by, "_score", rank.alias(output_col))
    )
    return lookup(df, ranks, [*partition_by, "_score"], nulls_equal=True).drop("_score")


def _cumulative_weight_above(partition_by: Sequence[str], order_col: str) -> Column:
    descending_window = Window.partitionBy(*partition_by).orderBy(F.desc(order_col))
    return F.sum("_weight").over(descending_window) - F.col("_weight")
