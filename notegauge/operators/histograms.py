"""Exact order statistics from value counts.

A histogram has the grouping columns, ``value`` (fixed-point, see ``functions.exact``) and ``rows``.
Counting distributes a skewed group across all tasks and reduces it to one row per distinct value.
Its size is therefore bounded by the value range at two decimal places, regardless of data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from notegauge.functions import ColumnOrName, to_column, exact


def to_entries(df: DataFrame, value: ColumnOrName, *group_cols: str) -> DataFrame:
    """Convert each row to a histogram entry with a count of 1, ready to be merged."""
    count = F.lit(1).cast("bigint")
    return df.select(
        *group_cols, exact.to_fixed_point(value).alias("value"), count.alias("rows")
    )


def negate_counts(histogram: DataFrame) -> DataFrame:
    """Negate the counts so that merging subtracts these entries."""
    return histogram.withColumn("rows", -F.col("rows"))


def build_histogram(df: DataFrame, value: ColumnOrName, *group_cols: str) -> DataFrame:
    """Count the rows per group and value. Null is counted as a value."""
    return merge_histograms(to_entries(df, value, *group_cols), *group_cols)


def merge_histograms(histograms: DataFrame, *group_cols: str) -> DataFrame:
    """Merge histograms into one per (coarser) group."""
    return histograms.groupBy(*group_cols, "value").agg(F.sum("rows").alias("rows"))


def quantile(fraction: float | list[float]) -> Column:
    """Return an aggregate for linearly interpolated quantiles of a histogram's non-null values."""
    return F.percentile("value", fraction, F.col("rows"))


def with_mean_and_stddev(
    histogram: DataFrame, window: WindowSpec, weight: ColumnOrName = "rows"
) -> DataFrame:
    """Add the group's ``mean`` and sample standard ``deviation``, in fixed-point units.

    The deviation is exactly 0 if all values are equal, and null for a single observation.
    """
    value, weight = F.col("value"), to_column(weight)
    with_mean = histogram.withColumns(
        {
            "_size": F.sum(weight).over(window),
            "_sum": F.sum(weight * value).over(window),
        }
    ).withColumn("mean", F.try_divide("_sum", "_size"))
    sum_of_squares = F.sum(weight * (value - F.col("mean")) ** 2).over(window)
    stddev = F.sqrt(F.try_divide(sum_of_squares, F.col("_size") - 1))
    return with_mean.withColumn("deviation", stddev).drop("_size", "_sum")


def median_fill_values(histogram: DataFrame, group_col: str) -> DataFrame:
    """Return the ``fill`` value used to impute nulls in each group of a histogram.

    The fill value is the group's median. All-null groups and the null group fall back to the
    overall median, computed after the other groups have been imputed.
    """
    histogram = with_median(histogram, group_col)
    fill_value = median_or_overall(merge_histograms(impute_with_median(histogram)))
    return (
        histogram.select(group_col, "median")
        .distinct()
        .select(group_col, fill_value.alias("fill"))
    )


def with_median(histogram: DataFrame, group_col: str) -> DataFrame:
    """Add the group's ``median``, in fixed-point units. It is null for the null group."""
    group_median = F.when(
        F.col(group_col).isNotNull(), quantile(0.5).over(Window.partitionBy(group_col))
    )
    return histogram.withColumn("median", group_median)


def impute_with_median(histogram: DataFrame) -> DataFrame:
    """Return the entries of a ``with_median`` histogram with nulls replaced by the group median."""
    return histogram.select(F.coalesce("value", "median").alias("value"), "rows")


def median_or_overall(imputed_histogram: DataFrame) -> Column:
    """Return ``median``, or that of ``imputed_histogram`` if null, converted from fixed-point."""
    return exact.from_fixed_point(
        F.coalesce("median", imputed_histogram.agg(quantile(0.5)).scalar())
    )
