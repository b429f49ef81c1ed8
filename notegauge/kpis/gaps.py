"""Gaps between a patient's consecutive finished visits, and the resulting attrition risk.

To avoid sorting all of a patient's visits in one task, they are pre-aggregated into *spans*: the
first and last visit in each fixed-width time bucket (the ``stretch`` column). Any gap longer than
the bucket width runs from the end of one span to the start of the next, and the date range bounds
the number of spans per patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notegauge.functions import dates, exact, labels, notes
from notegauge.operators.dimensions import with_chronic_flag, with_diagnosis
from notegauge.operators.joins import lookup
from notegauge.sources.scratch import is_broadcastable, materialize

MAX_NORMAL_GAP_DAYS = 60
MAX_LOW_RISK_GAP_DAYS = 90

RISK_LEVELS = {
    "HIGH": "HIGH RISK: Chronic patient, 90+ day gap",
    "MEDIUM": "MEDIUM RISK: 90+ day gap",
    "LOW": "LOW RISK: 60-90 day gap",
}


def spans(
    encounters: DataFrame, stretch_days: float = MAX_NORMAL_GAP_DAYS
) -> DataFrame:
    """Aggregate finished visits by patient and time bucket of ``stretch_days`` days.

    Each span holds the ``visits`` count, the ``first`` timestamp and the ``last`` visit.
    """
    epoch_micros = dates.micros_between(dates.epoch(), "encounter_date")
    time_bucket = F.floor(epoch_micros / (stretch_days * dates.MICROS_PER_DAY)).alias(
        "stretch"
    )
    single_visit_spans = _finished(encounters).select(
        "patient_id",
        time_bucket,
        F.lit(1).alias("visits"),
        F.col("encounter_date").alias("first"),
        F.struct("encounter_date", "encounter_id", "diagnosis_code").alias("last"),
    )
    return merge_spans(single_visit_spans)


def merge_spans(partial_spans: DataFrame) -> DataFrame:
    """Merge partial spans with the same patient and time bucket."""
    return partial_spans.groupBy("patient_id", "stretch").agg(
        F.sum("visits").alias("visits"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def find_long_gaps(
    visit_spans: DataFrame, patients: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Return known patients' visits that are followed by a gap of over 60 days, with a risk level."""
    gaps = _compute_gaps_between_spans(visit_spans).where(
        F.col("days_to_next") > MAX_NORMAL_GAP_DAYS
    )
    patient_names = patients.select("patient_id", F.col("name").alias("patient_name"))
    return with_chronic_flag(gaps.join(patient_names, "patient_id"), diagnoses).select(
        "encounter_id",
        "patient_id",
        "patient_name",
        "encounter_date",
        "next_visit_date",
        "days_to_next",
        "diagnosis_code",
        labels.map_by_value(_risk_level(), RISK_LEVELS).alias("risk_level"),
    )


def find_longest_gaps(
    encounters: DataFrame, patients: DataFrame, diagnoses: DataFrame, count: int = 50
) -> DataFrame:
    """Return the ``count`` longest gaps, each with the diagnosis of the preceding visit."""
    sort_keys = (F.desc("days_to_next"), "patient_id", "encounter_date", "encounter_id")
    candidate_visits = _get_candidate_visits(encounters, patients, count)
    top_gaps = (
        find_long_gaps(spans(candidate_visits), patients, diagnoses)
        .orderBy(*sort_keys)
        .limit(count)
    )
    enriched_gaps = with_diagnosis(top_gaps, diagnoses).orderBy(*sort_keys)
    return enriched_gaps.select(
        "encounter_id",
        "patient_id",
        "patient_name",
        "encounter_date",
        "next_visit_date",
        "days_to_next",
        F.col("description").alias("diagnosis"),
        F.col("category").alias("diagnosis_category"),
        "risk_level",
    )


def compute_patient_risk(
    encounters: DataFrame, patients: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Compute each known patient's longest gap and gap count per risk level."""
    # Short gaps matter here too, so use half-day buckets: any gap within one rounds to 0 days.
    gaps = with_chronic_flag(
        _compute_gaps_between_spans(spans(encounters, stretch_days=0.5)), diagnoses
    )
    within_span_gap = F.when(F.col("visits") > 1, 0)
    risk_counts = {level: F.count_if(F.col("risk") == level) for level in RISK_LEVELS}
    worst_risk = labels.case_when(
        ((count > 0, level) for level, count in risk_counts.items()), "Normal"
    )
    by_patient = gaps.withColumn("risk", _risk_level()).groupBy("patient_id")
    patient_risk = by_patient.agg(
        F.sum("visits").alias("visits"),
        F.max("encounter_date").alias("last_visit"),
        F.max(F.coalesce("days_to_next", within_span_gap)).alias("longest_gap_days"),
        *[count.alias(f"{level.lower()}_gaps") for level, count in risk_counts.items()],
        worst_risk.alias("worst_risk"),
    )
    return patient_risk.join(patients.select("patient_id"), "patient_id")


def _finished(encounters: DataFrame) -> DataFrame:
    has_patient = F.col("patient_id").isNotNull()
    return encounters.where(
        notes.is_finished() & notes.has_encounter_date() & has_patient
    )


def _get_candidate_visits(
    encounters: DataFrame, patients: DataFrame, count: int
) -> DataFrame:
    """Return the visits of every patient who could have one of the ``count`` longest gaps.

    A patient's longest gap is bounded below by their mean gap and above by the time from their
    first to last visit. Patients are pruned if their upper bound is below the mean gaps of
    ``count`` known patients. A one-day margin retains those who could tie after rounding.
    """
    if is_broadcastable(encounters):
        return encounters
    finished_visits = _finished(encounters)
    elapsed_micros = dates.micros_between(
        F.min("encounter_date"), F.max("encounter_date")
    )
    per_patient = finished_visits.groupBy("patient_id").agg(
        (elapsed_micros / dates.MICROS_PER_DAY).alias("days"),
        (F.count("*") - 1).alias("gaps"),
    )
    returning_patients = per_patient.where(F.col("days") > MAX_NORMAL_GAP_DAYS)
    known_patients = materialize(
        returning_patients.join(patients, "patient_id", "left_semi")
    )
    mean_gaps = known_patients.select((F.col("days") / F.col("gaps")).alias("mean_gap"))
    top_mean_gaps = mean_gaps.orderBy(F.desc("mean_gap")).limit(count)
    min_days = F.when(F.count("*") == count, F.floor(F.min("mean_gap")) - 1).otherwise(
        0
    )
    candidate_ids = known_patients.where(
        F.col("days") >= top_mean_gaps.agg(min_days).scalar()
    ).select("patient_id")
    return lookup(finished_visits, materialize(candidate_ids), "patient_id", "inner")


def _compute_gaps_between_spans(visit_spans: DataFrame) -> DataFrame:
    """Return each span's last visit with the patient's next visit time and the gap in rounded days."""
    next_visit = F.lead("first").over(
        Window.partitionBy("patient_id").orderBy("stretch")
    )
    last_visits = visit_spans.select(
        "patient_id", "visits", "last.*", next_visit.alias("next_visit_date")
    )
    gap_micros = dates.micros_between("encounter_date", "next_visit_date")
    gap_days = exact.ratio(gap_micros, F.lit(dates.MICROS_PER_DAY), 0)
    return last_visits.withColumn("days_to_next", gap_days.cast("int"))


def _risk_level() -> Column:
    gap_days = F.col("days_to_next")
    return (
        F.when((gap_days > MAX_LOW_RISK_GAP_DAYS) & F.col("is_chronic"), "HIGH")
        .when(gap_days > MAX_LOW_RISK_GAP_DAYS, "MEDIUM")
        .when(gap_days > MAX_NORMAL_GAP_DAYS, "LOW")
    )
