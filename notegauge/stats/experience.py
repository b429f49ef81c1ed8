"""Correlation and regression of note quality against scribe experience."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.functions import exact, labels, significance

# Exclusive upper bound on |r| for each correlation strength.
STRENGTH_THRESHOLDS = {"weak": 0.3, "moderate": 0.7}


def correlation(activity: DataFrame, scribes: DataFrame) -> DataFrame:
    """Return one row with Pearson's r of scribe experience and mean quality, and its significance."""
    stddev_product = F.sqrt(exact.variance("x") * exact.variance("y"))
    # Round to 12 places so that an r of exactly 0 or 1 is not shifted by floating-point error.
    pearson_r = F.round(F.try_divide(F.covar_samp("x", "y"), stddev_product), 12)
    fit = _experience_quality_points(activity, scribes).agg(
        F.count("*").alias("scribe_count"), pearson_r.alias("r")
    )

    count, r = F.col("scribe_count"), F.col("r")
    p_value = (
        F.when(r.isNull(), None)
        .when(count == 2, 1.0)
        .when(F.abs(r) == 1, 0.0)
        .otherwise(significance.t_p_value("t", count - 2))
    )
    test_stats = fit.withColumn(
        "t", significance.t_from_r_squared(r * r, count)
    ).withColumn("p", p_value)
    strength_cases = [
        (F.abs(r) < threshold, strength)
        for strength, threshold in STRENGTH_THRESHOLDS.items()
    ]
    return test_stats.select(
        count,
        F.round(r, 4).alias("pearson_r"),
        F.round("p", 4).alias("p_value"),
        labels.case_when([*strength_cases, (r.isNotNull(), "strong")]).alias(
            "strength"
        ),
        F.when(r > 0, "positive").when(r <= 0, "negative").alias("direction"),
        significance.is_significant("p").alias("significant"),
    )


def trend_line(activity: DataFrame, scribes: DataFrame) -> DataFrame:
    """Regress rounded mean quality on experience, returning the fit and its endpoints in one row."""
    has_variance = F.min("x") < F.max("x")
    slope = F.when(has_variance, F.regr_slope("y", "x"))
    intercept = F.when(has_variance, F.regr_intercept("y", "x"))
    return _experience_quality_points(activity, scribes, places=3).agg(
        F.count("*").alias("scribe_count"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        F.min("x").alias("x_min"),
        (intercept + slope * F.min("x")).alias("y_at_min"),
        F.max("x").alias("x_max"),
        (intercept + slope * F.max("x")).alias("y_at_max"),
    )


def _experience_quality_points(
    activity: DataFrame, scribes: DataFrame, places: int | None = None
) -> DataFrame:
    means = activity.groupBy("scribe_id").agg(
        exact.mean("quality_score", places).alias("y")
    )
    experience = scribes.select("scribe_id", F.col("experience_months").alias("x"))
    return experience.join(means, "scribe_id").dropna()
