"""Approximate aggregates from mergeable sketches, which roll up without rescanning encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.functions import dates, notes
from notegauge.operators.dimensions import filter_known_specialty, with_specialty
from notegauge.operators.rollups import aggregate_at_grains

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 kB.
_HLL_LOG_REGISTERS = 14

# A KLL sketch of this size has a rank error of about 0.3%, and is exact for up to this many values.
_KLL_SIZE = 1000

_QUARTILES = {"q1_tat": 0.25, "median_tat": 0.5, "q3_tat": 0.75}


def build_patient_sketches(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the encounter count and an HLL sketch of patient IDs per known specialty and month."""
    specialty_providers = filter_known_specialty(providers)
    enriched = with_specialty(
        encounters.where(notes.has_encounter_date()), specialty_providers, "inner"
    )
    sketches = enriched.groupBy(
        "specialty", dates.truncate_to_month("encounter_date").alias("month")
    ).agg(
        F.count("*").alias("encounters"),
        F.hll_sketch_agg("patient_id", _HLL_LOG_REGISTERS).alias("patients"),
    )
    return sketches.withColumn("month", dates.month_label("month"))


def unique_patients(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct patients by specialty, by month, by both and in total."""
    grains = {
        "cell": ["specialty", "month"],
        "specialty": ["specialty"],
        "month": ["month"],
        "total": [],
    }
    estimate = F.hll_sketch_estimate(F.hll_union_agg("patients")).alias(
        "approx_patients"
    )
    return aggregate_at_grains(
        sketches, grains, F.sum("encounters").alias("encounters"), estimate
    )


def estimate_turnaround_quartiles(
    encounters: DataFrame, providers: DataFrame
) -> DataFrame:
    """Estimate turnaround quartiles by provider, specialty and in total from provider KLL sketches."""
    per_provider = encounters.where(notes.has_valid_turnaround()).groupBy("provider_id")
    sketches = per_provider.agg(
        F.count("*").alias("notes"),
        F.kll_sketch_agg_double(notes.TURNAROUND_COLUMN, _KLL_SIZE).alias("sketch"),
    )
    merged = aggregate_at_grains(
        sketches.join(providers, "provider_id"),
        {
            "provider": ["specialty", "provider_id"],
            "specialty": ["specialty"],
            "total": [],
        },
        F.sum("notes").alias("notes"),
        F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    quartiles = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(fraction))
        for name, fraction in _QUARTILES.items()
    }
    return merged.withColumns(quartiles).drop("sketch")
