"""Per-provider outlier detection for note turnaround times.

All statistics are computed from per-provider turnaround histograms. This limits skew: a task's work
is bounded by a provider's number of distinct values rather than its row count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notegauge.functions import exact, notes
from notegauge.operators import histograms
from notegauge.operators.joins import lookup
from notegauge.sources.scratch import materialize, materialize_if_large

Z_SCORE_THRESHOLD = 2
IQR_MULTIPLIER = 1.5
CLIPPING_THRESHOLD = 3

# Values must exceed a threshold by more than this, so floating-point error causes no false flags.
_TOLERANCE = 1e-9

_CLIPS_PER_PASS = 5


def find_outlier_notes(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Return notes with a per-provider |z-score| over 2 or a turnaround above the upper IQR fence."""
    histogram = _with_baseline_stats(_turnaround_histogram(encounters))
    baselines = histogram.select("provider_id", "mean", "deviation", "fence").distinct()
    provider_baselines = baselines.join(
        providers.select("provider_id", "name", "specialty"), "provider_id"
    )
    turnarounds = encounters.where(notes.has_positive_turnaround()).withColumn(
        "value", exact.to_fixed_point(notes.TURNAROUND_COLUMN)
    )
    flagged = _with_anomaly_flags(
        lookup(
            turnarounds,
            materialize_if_large(provider_baselines),
            "provider_id",
            "inner",
        )
    )
    return flagged.where(F.col("is_zscore_anomaly") | F.col("is_iqr_anomaly")).select(
        "encounter_id",
        "provider_id",
        "name",
        "specialty",
        notes.TURNAROUND_COLUMN,
        "z_score",
        exact.from_fixed_point("fence").alias("iqr_upper"),
        "is_zscore_anomaly",
        "is_iqr_anomaly",
    )


def top_anomalies(flagged: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` z-score anomalies with the largest absolute z-scores."""
    anomalies = flagged.where("is_zscore_anomaly")
    top_n = anomalies.orderBy(
        F.round(F.abs("z_score"), 9).desc(), "encounter_id"
    ).limit(count)
    return top_n.select(
        "encounter_id", "name", "specialty", notes.TURNAROUND_COLUMN, "z_score"
    )


def rates(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Return anomaly counts and rates, overall and for each specialty with a z-score anomaly."""
    flagged = _with_anomaly_flags(
        _with_baseline_stats(_turnaround_histogram(encounters))
    )
    conditions = {
        "total_analyzed": F.lit(True),
        "zscore_anomalies": F.col("is_zscore_anomaly"),
        "iqr_anomalies": F.col("is_iqr_anomaly"),
    }
    counts = [
        F.sum(F.col("rows") * flag.cast("int")).alias(name)
        for name, flag in conditions.items()
    ]
    specialty_counts = (
        flagged.join(providers, "provider_id").groupBy("specialty").agg(*counts)
    )
    overall_counts = specialty_counts.agg(
        F.lit("overall").alias("scope"),
        F.lit(None).cast("string").alias("specialty"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in conditions],
    )
    # A single predicate on both columns is not pushed below the aggregate, so both sides of the
    # union reuse its shuffle.
    has_anomalies = F.nvl2("specialty", "zscore_anomalies", F.lit(0)) > 0
    affected_specialties = specialty_counts.where(has_anomalies).select(
        F.lit("specialty").alias("scope"), "*"
    )
    rate = exact.percent("zscore_anomalies", "total_analyzed")
    return overall_counts.union(affected_specialties).withColumn(
        "anomaly_rate_pct", rate
    )


def sigma_clipped_baselines(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each provider's mean and standard deviation after sigma clipping to convergence.

    Providers are independent, so each pass runs several iterations on one shuffle of the
    histograms. Providers that have converged are excluded from later passes.
    """
    histogram = _turnaround_histogram(encounters).join(
        providers.select("provider_id"), "provider_id"
    )
    active = histogram.withColumn("dropped_in", F.lit(None).cast("int"))
    provider_window = Window.partitionBy("provider_id")
    retained_count = F.when(F.col("dropped_in").isNull(), F.col("rows"))
    excess = F.abs(F.col("value") - F.col("mean")) - CLIPPING_THRESHOLD * F.col(
        "deviation"
    )

    converged, iteration = [], 0
    while not converged or not active.isEmpty():
        for _ in range(_CLIPS_PER_PASS):
            iteration += 1
            dropped_in = F.coalesce(
                "dropped_in",
                F.when(exact.from_fixed_point(excess) > _TOLERANCE, iteration),
            )
            active = histograms.with_mean_and_stddev(
                active, provider_window, retained_count
            )
            active = active.withColumn("dropped_in", dropped_in)
        last_drop_iteration = F.coalesce(
            F.max("dropped_in").over(provider_window), F.lit(0)
        )
        state = materialize(active.withColumn("rounds", last_drop_iteration))
        converged.append(state.where(F.col("rounds") < iteration))
        active = state.where(F.col("rounds") == iteration)

    per_provider = reduce(DataFrame.unionByName, converged).groupBy("provider_id")
    return per_provider.agg(
        F.sum("rows").alias("notes"),
        F.sum(retained_count).alias("kept_notes"),
        F.max("rounds").alias("rounds"),
        exact.from_fixed_point(F.max("mean")).alias("baseline_mean"),
        exact.from_fixed_point(F.max("deviation")).alias("baseline_std"),
    )


def _turnaround_histogram(encounters: DataFrame) -> DataFrame:
    valid_encounters = encounters.where(
        notes.has_positive_turnaround() & F.col("provider_id").isNotNull()
    )
    return histograms.build_histogram(
        valid_encounters, notes.TURNAROUND_COLUMN, "provider_id"
    )


def _with_baseline_stats(histogram: DataFrame) -> DataFrame:
    provider_window = Window.partitionBy("provider_id")
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    with_quartiles = histogram.withColumn(
        "quartiles", histograms.quantile([0.25, 0.75]).over(provider_window)
    )
    with_fence = with_quartiles.withColumn(
        "fence", q3 + IQR_MULTIPLIER * (q3 - q1)
    ).drop("quartiles")
    return histograms.with_mean_and_stddev(with_fence, provider_window)


def _with_anomaly_flags(df: DataFrame) -> DataFrame:
    z_score = F.try_divide(F.col("value") - F.col("mean"), "deviation")
    return df.withColumns(
        {
            "z_score": z_score,
            "is_zscore_anomaly": F.coalesce(
                F.abs(z_score) > Z_SCORE_THRESHOLD + _TOLERANCE, F.lit(False)
            ),
            "is_iqr_anomaly": exact.from_fixed_point(F.col("value") - F.col("fence"))
            > _TOLERANCE,
        }
    )
