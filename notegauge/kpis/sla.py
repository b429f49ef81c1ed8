"""SLA compliance against per-specialty turnaround targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.functions import exact, labels, notes
from notegauge.kpis.scorecards import PROVIDER_COLUMNS
from notegauge.operators.joins import lookup
from notegauge.sources.scratch import materialize_if_large

# Providers more than this many percentage points below the department mean are flagged.
COMPLIANCE_TOLERANCE = 10

_TARGETS = sorted({*notes.TURNAROUND_TARGETS.values(), notes.DEFAULT_TURNAROUND_TARGET})


def timeliness_counts() -> list[Column]:
    """Return aggregates for ``total_notes`` and the number of notes within each distinct target.

    There are only a few targets. Counting against all of them allows aggregating by provider before
    the specialty is known, which avoids joining the encounter rows.
    """
    within_target_counts = [
        F.count_if(F.col(notes.TURNAROUND_COLUMN) <= target).alias(f"within_{target}")
        for target in _TARGETS
    ]
    return [F.count("*").alias("total_notes"), *within_target_counts]


def compute_target_metrics(counts: DataFrame) -> DataFrame:
    """Add compliance metrics for each row's specialty target, based on ``timeliness_counts``."""
    count_by_target = {target: F.col(f"within_{target}") for target in _TARGETS}
    return (
        counts.withColumn("target_tat", notes.turnaround_target())
        .withColumn("in_time", labels.map_by_value("target_tat", count_by_target))
        .withColumn("sla_compliance_pct", exact.percent("in_time", "total_notes"))
    )


def filter_with_specialty_target(providers: DataFrame) -> DataFrame:
    """Keep providers whose specialty has a specific turnaround target."""
    return providers.where(F.col("specialty").isin(*notes.TURNAROUND_TARGETS))


def compute_compliance(
    encounters: DataFrame, providers: DataFrame, *, against_rounded_mean: bool = False
) -> DataFrame:
    """Compute each provider's share of notes within target and compare it with the department mean.

    The flag uses the unrounded mean, or the reported rounded mean if ``against_rounded_mean``.
    """
    by_provider = encounters.where(notes.has_positive_turnaround()).groupBy(
        "provider_id"
    )
    avg_tat = exact.mean(notes.TURNAROUND_COLUMN, 1).alias("avg_tat")
    counts = by_provider.agg(*timeliness_counts(), avg_tat).join(
        providers, "provider_id"
    )
    output_columns = (
        *PROVIDER_COLUMNS,
        "total_notes",
        "sla_compliance_pct",
        "avg_tat",
        "target_tat",
    )
    metrics = materialize_if_large(
        compute_target_metrics(counts).select(*output_columns)
    )

    compliance = exact.to_fixed_point("sla_compliance_pct")
    dept_means = materialize_if_large(
        metrics.groupBy("department").agg(F.avg(compliance).alias("mean"))
    )
    rounded_mean = exact.from_fixed_point("mean", 1)
    benchmark = (
        exact.to_fixed_point(rounded_mean) if against_rounded_mean else F.col("mean")
    )
    is_below_benchmark = (
        compliance + COMPLIANCE_TOLERANCE * exact.FIXED_POINT_SCALE < benchmark
    )
    return lookup(metrics, dept_means, "department", nulls_equal=True).select(
        *output_columns,
        rounded_mean.alias("dept_avg_compliance"),
        F.when(is_below_benchmark, "Below Dept Avg")
        .otherwise("Meets Standard")
        .alias("compliance_flag"),
    )
