"""Dashboard and report queries over a directory of tables.

All queries use cleaned visits, read from ``cleaned_dir`` if given or else cleaned on the fly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from notegauge.dashboard import cards, sheets, slices
from notegauge.dashboard.slices import Slice
from notegauge.kpis import daily, scorecards
from notegauge.kpis.figures import RATE_COLUMNS
from notegauge.operators.dimensions import filter_complete_providers
from notegauge.quality.cleaned_tables import CleanedTables
from notegauge.quality.cleaning import select_deduplicated_visits, normalize_encounters

# The dashboard's default views.
DEFAULT_CARD_SLICES = (
    Slice(),
    Slice("Cardiology", "Telehealth", date(2024, 1, 1), date(2024, 12, 31)),
    Slice("General Practice", start=date(2025, 1, 1)),
    Slice(encounter_type="In-Person", start=date(2022, 11, 1), end=date(2022, 11, 30)),
)
DEFAULT_CHART_SLICE = Slice(
    "General Practice", start=date(2024, 1, 1), end=date(2024, 12, 31)
)


def dashboard_kpi_cards(
    spark: SparkSession,
    data_dir: str,
    chosen: Sequence[Slice] = DEFAULT_CARD_SLICES,
    cleaned_dir: str | None = None,
) -> DataFrame:
    """Compute the six headline KPIs for each slice of specialty, visit type and date range.

    An empty slice still produces a row, with counts and rates of 0.
    """
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    cleaned = tables.visits_with_scores(*RATE_COLUMNS, specialty=True)
    return cards.compute_for_slices(cleaned, tables["providers"], chosen)


def dashboard_card_cube(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Build a cube of the six KPI cards by specialty, visit type and month, with 'All' rollups."""
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    cleaned = tables.visits_with_scores(*RATE_COLUMNS, specialty=True)
    return cards.build_cube(cleaned, tables["providers"])


def dashboard_filter_domains(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Return the dashboard's filter options: specialties, visit types and the date range."""
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    visits = tables.visits("encounter_type")
    return slices.filter_choices(visits, tables["providers"])


def dashboard_slice_distributions(
    spark: SparkSession,
    data_dir: str,
    chosen: Slice = DEFAULT_CHART_SLICE,
    cleaned_dir: str | None = None,
) -> DataFrame:
    """Count a slice's visits by visit type and by diagnosis category."""
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    prefilter = [replace(chosen, encounter_type=slices.ALL)]
    if cleaned_dir:
        visits = slices.filter_by_slices(
            tables.visits(), tables["providers"], prefilter
        )
    else:
        # Duplicates share a day and provider, so these filters can run before the dedup shuffle.
        candidates = slices.filter_by_slices(
            tables["encounters"], tables["providers"], prefilter
        )
        visits = select_deduplicated_visits(
            normalize_encounters(candidates), "encounter_type", "diagnosis_code"
        )
    filtered = visits.where(
        Slice(encounter_type=chosen.encounter_type).condition(visits)
    )
    return slices.compute_distributions(filtered, tables["diagnoses"])


def specialty_summary(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Aggregate the provider scorecard by specialty, weighting all providers equally."""
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    cleaned = tables.visits_with_scores()
    return scorecards.specialty_summary(
        cleaned, filter_complete_providers(tables["providers"])
    )


def provider_sheet_bands(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Build the report's provider table, with good/bad bands for quality, turnaround and rank."""
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    cleaned = tables.visits_with_scores("notes_status")
    scorecard = scorecards.build_scorecard(
        cleaned, filter_complete_providers(tables["providers"])
    )
    return sheets.with_provider_bands(scorecard)


def recent_anomaly_days(
    spark: SparkSession,
    data_dir: str,
    recorded_days: int = 90,
    cleaned_dir: str | None = None,
) -> DataFrame:
    """Return the anomalous days among the most recent days with data, and their count."""
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    trends = daily.compute_trends(tables.visits_with_scores())
    return daily.get_recent_anomalies(trends, recorded_days)
