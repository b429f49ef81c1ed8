"""Predict the probability that a note misses its turnaround target from visit-time features.

The model has two parts. Each provider's breach rate is shrunk towards the specialty rate, which is
shrunk towards the overall rate, so new and low-volume providers get a reasonable estimate. The
visit type (procedure code and telehealth flag) then adjusts the log-odds for what the provider
rates leave unexplained. Both parts are count-based, so fitting is single-pass and deterministic.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.functions import dates, notes
from notegauge.kpis import sla
from notegauge.operators.dimensions import with_specialty
from notegauge.operators.joins import lookup
from notegauge.sources.scratch import materialize, materialize_if_large

# Weight of the prior rate that a group is shrunk towards, as a pseudo-count of notes.
PRIOR_WEIGHT = 6.0

# Ridge penalty on each visit type's log-odds shift.
SHIFT_PENALTY = 5.0

_VISIT_KIND_COLUMNS = ("procedure_code", "is_telehealth")


class BreachModel(NamedTuple):
    """Per-provider ``target_tat`` and breach rate (``share``), and per-visit-type ``shift``."""

    providers: DataFrame
    visit_kinds: DataFrame

    def score(self, encounters: DataFrame) -> DataFrame:
        """Add ``target_tat`` and ``breach_probability``, keeping only known providers' visits."""
        visits = _with_telehealth_flag(encounters)
        joined = lookup(visits, self.providers, "provider_id", "inner")
        joined = lookup(
            joined,
            self.visit_kinds,
            _VISIT_KIND_COLUMNS,
            nulls_equal=True,
            skewed_like=visits,
        )
        scaled_rate = F.col("share") * F.exp(F.coalesce("shift", F.lit(0.0)))
        probability = (scaled_rate / (scaled_rate + 1 - F.col("share"))).alias(
            "breach_probability"
        )
        return joined.select(*encounters.columns, "target_tat", probability)


def fit(encounters: DataFrame, providers: DataFrame) -> BreachModel:
    """Fit the model on all ``encounters`` with a positive turnaround and a known provider."""
    grouped = _with_telehealth_flag(
        encounters.where(notes.has_positive_turnaround())
    ).groupBy("provider_id", *_VISIT_KIND_COLUMNS)
    counts = materialize_if_large(grouped.agg(*sla.timeliness_counts()))
    history = materialize(
        sla.compute_target_metrics(with_specialty(counts, providers, "inner")).select(
            "provider_id",
            "specialty",
            *_VISIT_KIND_COLUMNS,
            F.col("total_notes").alias("notes"),
            (F.col("total_notes") - F.col("in_time")).alias("breaches"),
        )
    )
    provider_rates = materialize(_provider_breach_rates(history, providers))

    # One Newton step of a logistic regression with the provider log-odds as the offset.
    expected_breaches = F.col("notes") * F.col("share")
    fisher_information = F.sum(expected_breaches * (1 - F.col("share")))
    shift = F.sum(F.col("breaches") - expected_breaches) / (
        fisher_information + SHIFT_PENALTY
    )
    shifts = (
        lookup(history, provider_rates, "provider_id")
        .groupBy(*_VISIT_KIND_COLUMNS)
        .agg(shift.alias("shift"))
    )
    return BreachModel(provider_rates, materialize_if_large(shifts))


def backtest(encounters: DataFrame, providers: DataFrame, cutoff: date) -> DataFrame:
    """Train on notes before ``cutoff`` and return the label and prediction for the rest."""
    is_before_cutoff = dates.truncate_to_day("encounter_date") < F.lit(cutoff)
    model = fit(encounters.where(is_before_cutoff), providers)
    scored = model.score(
        encounters.where(~is_before_cutoff & notes.has_positive_turnaround())
    )
    breached = (F.col(notes.TURNAROUND_COLUMN) > F.col("target_tat")).alias("breached")
    return scored.select("encounter_id", breached, "breach_probability")


def _with_telehealth_flag(encounters: DataFrame) -> DataFrame:
    return encounters.withColumn("is_telehealth", notes.is_telehealth())


def _provider_breach_rates(history: DataFrame, providers: DataFrame) -> DataFrame:
    def sum_counts_by(*group_cols: str) -> DataFrame:
        return history.groupBy(*group_cols).agg(
            *[F.sum(name).alias(name) for name in ("notes", "breaches")]
        )

    overall_rate = sum_counts_by().select(_smoothed_rate(F.lit(0.5))).scalar()
    specialty_rates = sum_counts_by("specialty").select(
        "specialty", _smoothed_rate(overall_rate).alias("prior")
    )
    priors = lookup(
        providers, materialize_if_large(specialty_rates), "specialty", nulls_equal=True
    )
    return priors.join(sum_counts_by("provider_id"), "provider_id", "left").select(
        "provider_id",
        notes.turnaround_target().alias("target_tat"),
        _smoothed_rate(F.coalesce("prior", overall_rate)).alias("share"),
    )


def _smoothed_rate(prior: Column) -> Column:
    breach_count = F.zeroifnull("breaches")
    note_count = F.zeroifnull("notes")
    return (breach_count + PRIOR_WEIGHT * prior) / (note_count + PRIOR_WEIGHT)
