"""Provider scorecards.

Encounters are aggregated by provider before joining the provider table, so both sides have one row
per join key and high-volume providers cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.functions import exact, notes
from notegauge.kpis import figures
from notegauge.operators.ordering import with_rank

PROVIDER_COLUMNS = ("provider_id", "name", "specialty", "department")

# Composite score weights in percent, and the turnaround at which the speed score reaches zero.
QUALITY_WEIGHT = 40
SPEED_WEIGHT = 30
COMPLETION_WEIGHT = 30
SPEED_SCORE_MAX_MINUTES = 120


def build_scorecard(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute provider metrics, composite score and rank within specialty; ties share a rank."""
    by_provider = encounters.where(notes.has_quality_and_turnaround()).groupBy(
        "provider_id"
    )
    metrics = by_provider.agg(
        *figures.volume_and_means(),
        figures.completion_rate(),
        figures.unique_patients(),
    )
    scored = providers.select(*PROVIDER_COLUMNS).join(metrics, "provider_id")
    scored = scored.withColumn("composite_score", _composite_score())
    return with_rank(
        scored,
        exact.to_fixed_point("composite_score"),
        "rank_in_specialty",
        ["specialty"],
    )


def specialty_summary(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute mean quality and turnaround by specialty, weighting providers equally."""
    by_provider = encounters.where(notes.has_quality_and_turnaround()).groupBy(
        "provider_id"
    )
    provider_means = by_provider.agg(*figures.volume_and_means())
    return aggregate_by_specialty(provider_means.join(providers, "provider_id"))


def aggregate_by_specialty(provider_means: DataFrame) -> DataFrame:
    """Aggregate a scorecard, or other per-provider means, as in ``specialty_summary``."""
    return provider_means.groupBy("specialty").agg(
        exact.mean("avg_quality", 3).alias("avg_quality"),
        exact.mean("avg_tat", 3).alias("avg_tat"),
        F.count("*").alias("provider_count"),
    )


def _composite_score() -> Column:
    """Return the weighted sum of quality, speed and completion (each 0 to 1), to three decimals.

    The components are scaled to a common integer denominator so that halfway values round exactly.
    """
    minutes_under_max = SPEED_SCORE_MAX_MINUTES - F.least(
        "avg_tat", F.lit(SPEED_SCORE_MAX_MINUTES)
    )
    quality = exact.to_fixed_point("avg_quality") * (100 * SPEED_SCORE_MAX_MINUTES)
    speed = exact.to_fixed_point(minutes_under_max) * 100
    completion = exact.to_fixed_point("completion_rate") * SPEED_SCORE_MAX_MINUTES
    weighted_sum = (
        quality * QUALITY_WEIGHT + speed * SPEED_WEIGHT + completion * COMPLETION_WEIGHT
    )
    common_denominator = exact.FIXED_POINT_SCALE * 100 * SPEED_SCORE_MAX_MINUTES
    return exact.ratio(weighted_sum, F.lit(100 * common_denominator), 3)
