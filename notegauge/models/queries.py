"""Entry points that fit each model on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from notegauge.models import (
    DEFAULT_CUTOFF,
    breaches,
    downgrades,
    note_quality,
    scribe_effects,
)
from notegauge.sources.tables import TableFolder


def note_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint effect of turnaround, telehealth and time on note quality.

    Uses least squares. Coefficients are per minute of turnaround, for telehealth versus all other
    visit types, and per year since 2023.
    """
    return note_quality.fit(TableFolder(spark, data_dir)["encounters"])


def provider_adjusted_scribe_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scribe's quality adjusted for provider effects, for a fairer leaderboard.

    Scribe and provider effects are fitted alternately for ten iterations.
    """
    tables = TableFolder(spark, data_dir)
    return scribe_effects.fit_adjusted_quality(
        tables["scribe_activity"],
        tables["encounters"],
        tables["scribes"],
        tables["providers"],
    )


def sla_breach_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the SLA breach probability of each note on or after the cutoff.

    Trains on earlier notes by provider, procedure code and visit type. The actual outcome is
    returned with each prediction so that the model can be evaluated.
    """
    tables = TableFolder(spark, data_dir)
    return breaches.backtest(tables["encounters"], tables["providers"], cutoff)


def audit_downgrade_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the downgrade probability of each audit on or after the cutoff.

    Trains a logistic regression on the original score, turnaround and visit type of earlier audits.
    """
    tables = TableFolder(spark, data_dir)
    return downgrades.backtest(
        tables["quality_audit_log"], tables["encounters"], cutoff
    )
