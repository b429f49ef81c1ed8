"""Build the tables for the management report's five sheets from KPI results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notegauge.dashboard import sheets
from notegauge.kpis import specialties
from notegauge.plans.kpi_job import KpiResults
from notegauge.plans.statistics_job import load_or_compute_results
from notegauge.quality.cleaned_tables import CleanedTables
from notegauge.sources.scratch import materialize
from notegauge.sources.tables import TableFolder, run_concurrently
from notegauge.stats import findings

PIVOT_MONTHS = 6


def publish_report_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaned_dir: str | None = None,
    kpi_dir: str | None = None,
    file_format: str = "parquet",
    kpis: KpiResults | None = None,
    statistics_dir: str | None = None,
) -> DataFrame:
    """Write the report tables and return the executive summary for the last twelve months.

    KPIs are computed unless ``kpis`` is provided. ``cleaned_dir``, ``kpi_dir`` and
    ``statistics_dir`` point to saved outputs of upstream jobs to reuse.
    """
    kpis = kpis or KpiResults(spark, data_dir, cleaned_dir, kpi_dir)
    output = TableFolder.for_output(spark, output_dir, file_format)
    tasks = {
        "diagnoses": lambda: _write_diagnosis_sheets(kpis, output),
        "others": lambda: _write_other_sheets(kpis, statistics_dir, output),
    }
    return run_concurrently(spark, tasks)["others"]["executive_summary"]


def report_findings_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaned_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write and return only the ``findings`` sheet: method, effect and conclusion per analysis."""
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    results_df = load_or_compute_results(
        tables, tables.visits_with_scores("encounter_type")
    )
    output = TableFolder.for_output(spark, output_dir, file_format)
    return output.write("findings", _findings_sheet(results_df))


def _findings_sheet(results_df: DataFrame) -> DataFrame:
    return (
        findings.build_sheet(results_df)
        .repartition(1)
        .sortWithinPartitions("sheet_row")
    )


def _write_diagnosis_sheets(
    kpis: KpiResults, output: TableFolder
) -> dict[str, DataFrame]:
    distribution_df = materialize(kpis.diagnosis_distribution())
    return output.write_all(
        {
            "top_diagnoses": lambda: sheets.get_top_diagnoses(distribution_df),
            "diagnosis_categories": lambda: sheets.compute_category_totals(
                distribution_df
            ),
        }
    )


def _write_other_sheets(
    kpis: KpiResults, statistics_dir: str | None, output: TableFolder
) -> dict[str, DataFrame]:
    def build_findings() -> DataFrame:
        return _findings_sheet(
            load_or_compute_results(kpis.tables, kpis.cleaned, statistics_dir)
        )

    def build_specialty_volume() -> DataFrame:
        return specialties.pivot_month_grid(
            materialize(kpis.specialty_pivot()), PIVOT_MONTHS
        )

    return output.write_all(
        {
            "executive_summary": lambda: sheets.build_executive_summary(kpis.monthly()),
            "executive_cards": lambda: sheets.build_kpi_cards(kpis.overall()),
            "provider_performance": lambda: sheets.build_provider_table(
                kpis.provider_scorecard()
            ),
            "scribe_productivity": lambda: sheets.build_scribe_table(
                kpis.scribe_leaderboard()
            ),
            "specialty_volume": build_specialty_volume,
            "findings": build_findings,
            "recent_days": lambda: sheets.get_recent_days(kpis.daily_trends()),
        }
    )
