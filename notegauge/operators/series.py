"""Helpers for time series with one row per day or month.

The row count is bounded by the date range, regardless of the source data volume. Apart from top-k
lists, these are the only tables on which the package runs an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def trailing_window(order_col: str, num_rows: int, *partition_cols: str) -> WindowSpec:
    """Return a window over the current row and up to ``num_rows`` - 1 preceding rows."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(1 - num_rows, Window.currentRow)
    )


def unbounded_window() -> WindowSpec:
    """Return an unpartitioned window over all rows."""
    return Window.partitionBy()


def last_n_periods(df: DataFrame, period_col: str, n: int) -> DataFrame:
    """Return the latest ``n`` rows of a time series, oldest first."""
    return df.orderBy(F.desc(period_col)).limit(n).orderBy(period_col)


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day from the earliest to the latest date in ``date_col``."""
    return df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias(date_col)).select(
        F.explode(date_col).alias(date_col)
    )


def fill_missing_periods(df: DataFrame, period_col: str, unit: str) -> DataFrame:
    """Fill gaps in a time series with null rows. ``unit`` is either 'day' or 'month'."""
    interval = F.expr(f"interval 1 {unit}")
    gap_end = F.lead(period_col).over(Window.orderBy(period_col)) - interval
    ranges_df = df.withColumn("_until", F.coalesce(gap_end, period_col))
    exploded_df = ranges_df.withColumn(
        "_period", F.explode(F.sequence(period_col, "_until", interval))
    )
    is_original = F.col("_period") == F.col(period_col)
    value_cols = [
        F.when(is_original, F.col(name)).alias(name)
        for name in df.columns
        if name != period_col
    ]
    return exploded_df.select(F.col("_period").alias(period_col), *value_cols)
