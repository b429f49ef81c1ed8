"""Compute the KPI tables for the dashboard and the report from cleaned encounters."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from notegauge.kpis import (
    daily,
    diagnoses,
    figures,
    monthly,
    scorecards,
    scribes,
    sla,
    specialties,
)
from notegauge.operators.dimensions import (
    filter_complete_providers,
    filter_known_specialty,
)
from notegauge.quality.cleaned_tables import CleanedTables
from notegauge.sources.tables import TableFolder


class KpiResults:
    """The nine KPI results for one set of cleaned encounters, each computed on demand.

    If ``kpi_dir`` is given, the four results saved there by the KPI job are read instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        cleaned_dir: str | None = None,
        kpi_dir: str | None = None,
    ) -> None:
        self.tables = CleanedTables(spark, data_dir, cleaned_dir)
        self._saved = TableFolder(spark, kpi_dir) if kpi_dir else None
        self._cleaned: DataFrame | None = None
        self._cleaning = Lock()

    @property
    def cleaned(self) -> DataFrame:
        """The cleaned encounters, initialized once and shared by concurrently built results."""
        with self._cleaning:
            if self._cleaned is None:
                columns = ("diagnosis_code", *figures.RATE_COLUMNS)
                self._cleaned = self.tables.visits_with_scores(*columns)
            return self._cleaned

    def monthly(self) -> DataFrame:
        """Return the headline KPIs for each month, with growth rates."""
        if self._saved:
            return self._saved["kpi_monthly"]
        return monthly.with_growth(monthly.compute_summary(self.cleaned))

    def provider_scorecard(self) -> DataFrame:
        """Return the scorecard for providers with complete records."""
        if self._saved:
            return self._saved["kpi_provider_scorecard"]
        return scorecards.build_scorecard(
            self.cleaned, filter_complete_providers(self.tables["providers"])
        )

    def scribe_leaderboard(self) -> DataFrame:
        """Return the active scribes with their bins and tiers."""
        if self._saved:
            return self._saved["kpi_scribe_leaderboard"]
        return scribes.compute_active_tiers(
            self.tables["scribe_activity"], self.tables["scribes"]
        )

    def daily_trends(self) -> DataFrame:
        """Return the daily time series with anomaly flags."""
        if self._saved:
            return self._saved["kpi_daily_trends"]
        return daily.compute_trends(self.cleaned)

    def overall(self) -> DataFrame:
        """Return the headline KPIs across all encounters."""
        return figures.overall(self.cleaned)

    def specialty_pivot(self) -> DataFrame:
        """Return encounter counts by specialty and month."""
        return specialties.build_month_grid(self.cleaned, self.tables["providers"])

    def sla_compliance(self) -> DataFrame:
        """Return each provider's compliance with the turnaround SLA."""
        providers_df = filter_complete_providers(self.tables["providers"])
        return sla.compute_compliance(
            self.cleaned, providers_df, against_rounded_mean=True
        )

    def telehealth_trend(self) -> DataFrame:
        """Return the monthly telehealth share for each known specialty."""
        providers_df = filter_known_specialty(self.tables["providers"])
        return specialties.telehealth_trend(self.cleaned, providers_df)

    def diagnosis_distribution(self) -> DataFrame:
        """Return the count and share of each diagnosis."""
        return diagnoses.compute_distribution(self.cleaned, self.tables["diagnoses"])

    def dashboard_tables(self) -> dict[str, Callable[[], DataFrame]]:
        """Return the builders for the tables the KPI job writes, keyed by table name."""
        return {
            "kpi_monthly": self.monthly,
            "kpi_provider_scorecard": self.provider_scorecard,
            "kpi_scribe_leaderboard": self.scribe_leaderboard,
            "kpi_daily_trends": self.daily_trends,
        }


def publish_kpi_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaned_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the four dashboard tables and return the monthly KPIs."""
    kpis = KpiResults(spark, data_dir, cleaned_dir)
    output = TableFolder.for_output(spark, output_dir, file_format)
    return output.write_all(kpis.dashboard_tables())["kpi_monthly"]
