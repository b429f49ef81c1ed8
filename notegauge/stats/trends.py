"""Least-squares trends of monthly quality. Months are indexed consecutively, ignoring gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notegauge.functions import exact, notes, significance
from notegauge.kpis import monthly

MIN_MONTHS_PER_PROVIDER = 3

_SLOPE_TOLERANCE = 1e-12
_PERFECT_R_SQUARED = 1 - 1e-9


def fit_quality_trend(monthly_means: DataFrame) -> DataFrame:
    """Regress ``avg_quality`` on ``month``, returning the fit and its slope's t-test in one row.

    Both variables are integer-valued here, so the fit is computed from exact ratios of sums. A
    perfect fit has no residual error to test against and is reported with p = 1.
    """
    points = monthly_means.select(
        _month_number().alias("x"), exact.to_fixed_point("avg_quality").alias("y")
    )
    n, x, y = F.count("*"), F.col("x"), F.col("y")
    sums = points.agg(
        n.alias("months"),
        F.sum(x).alias("sum_x"),
        F.sum(y).alias("sum_y"),
        *[
            (n * F.sum(a * b) - F.sum(a) * F.sum(b)).alias(name)
            for name, (a, b) in {"xx": (x, x), "xy": (x, y), "yy": (y, y)}.items()
        ],
    )

    count, xx, xy, yy = (F.col(name) for name in ("months", "xx", "xy", "yy"))
    t_stat = significance.t_from_r_squared(F.try_divide(xy * xy, xx * yy), count)
    p_value = F.coalesce(
        F.when(count > 2, significance.t_p_value("t", count - 2)), F.lit(1.0)
    )
    intercept_numerator = F.col("sum_y") * xx - F.col("sum_x") * xy
    r_squared = F.coalesce(exact.ratio(xy * xy, xx * yy, 4), F.lit(0.0))
    direction = F.when(xy > 0, "upward").otherwise("downward")
    test_stats = sums.withColumn("t", t_stat).withColumn("p", p_value)
    return test_stats.select(
        count,
        exact.ratio(xy, xx * exact.FIXED_POINT_SCALE, 6).alias("slope"),
        exact.ratio(intercept_numerator, count * xx * exact.FIXED_POINT_SCALE, 4).alias(
            "intercept"
        ),
        F.when(count >= 2, r_squared).alias("r_squared"),
        F.round("p", 4).alias("p_value"),
        F.when(count >= 2, direction).alias("direction"),
        significance.is_significant("p").alias("significant"),
    )


def fit_provider_trends(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Fit a quality trend per known provider, flagging significant decreases as ``declining``."""
    means = monthly.group_by_month(encounters, "provider_id").agg(
        exact.mean(notes.QUALITY_COLUMN).alias("y")
    )
    points = means.withColumn("x", _month_number("provider_id"))
    fits = points.groupBy("provider_id").agg(
        F.count("*").alias("months"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r_squared"),
    )
    is_flat = F.abs("slope") <= _SLOPE_TOLERANCE
    eligible_fits = fits.where(F.col("months") >= MIN_MONTHS_PER_PROVIDER).withColumns(
        {
            name: F.when(is_flat, 0.0).otherwise(F.col(name))
            for name in ("slope", "r_squared")
        }
    )
    t_stat = significance.t_from_r_squared("r_squared", "months")
    is_declining = (
        (F.col("slope") < 0)
        & (F.col("r_squared") <= _PERFECT_R_SQUARED)
        & significance.is_significant_t(t_stat, F.col("months") - 2)
    )
    matched_fits = eligible_fits.join(providers.select("provider_id"), "provider_id")
    return matched_fits.withColumn("declining", is_declining)


def _month_number(*partition_cols: str) -> Column:
    return (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy("month")) - 1.0
    )
