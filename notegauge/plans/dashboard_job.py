"""Build the tables for the web dashboard's five tabs from KPI results and statistical findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notegauge.dashboard import cards, sheets, slices, tabs
from notegauge.dashboard.slices import Slice
from notegauge.kpis import scorecards
from notegauge.plans.kpi_job import KpiResults
from notegauge.plans.statistics_job import load_or_compute_results
from notegauge.sources.tables import TableFolder
from notegauge.stats import experience, findings


def publish_dashboard_tabs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chosen: Slice = tabs.INITIAL_SLICE,
    cleaned_dir: str | None = None,
    kpi_dir: str | None = None,
    statistics_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the dashboard tables and return all chart points, keyed by series and label.

    Only the cards and the two distributions are filtered by the ``chosen`` slice. ``cleaned_dir``,
    ``kpi_dir`` and ``statistics_dir`` point to saved outputs of upstream jobs to reuse.
    """
    kpis = KpiResults(spark, data_dir, cleaned_dir, kpi_dir)
    tables, cleaned_df = kpis.tables, kpis.cleaned
    providers_df = tables["providers"]
    scribe_dfs = (tables["scribe_activity"], tables["scribes"])

    def build_distributions() -> DataFrame:
        filtered_df = slices.filter_by_slices(cleaned_df, providers_df, [chosen])
        return slices.compute_distributions(filtered_df, tables["diagnoses"])

    output = TableFolder.for_output(spark, output_dir, file_format)
    written_tables = output.write_all(
        {
            "findings": lambda: findings.build_summary(
                load_or_compute_results(tables, cleaned_df, statistics_dir)
            ),
            "provider_scorecard": lambda: sheets.with_provider_bands(
                kpis.provider_scorecard()
            ),
            "scribe_leaderboard": kpis.scribe_leaderboard,
            "overview_months": lambda: tabs.get_recent_months(kpis.monthly()),
            "overview_distributions": build_distributions,
            "trend_days": lambda: tabs.get_recent_days(kpis.daily_trends()),
            "filter_choices": lambda: slices.filter_choices(cleaned_df, providers_df),
            "cards": lambda: cards.compute_for_slices(
                cleaned_df, providers_df, [chosen]
            ).drop("slice_no"),
        }
    )
    output.write_all(
        {
            "specialty_summary": lambda: scorecards.aggregate_by_specialty(
                written_tables["provider_scorecard"]
            ),
            "trend_anomalies": lambda: tabs.count_anomalies(
                written_tables["trend_days"]
            ),
            "experience_points": lambda: tabs.experience_points(
                written_tables["scribe_leaderboard"]
            ),
            "experience_line": lambda: experience.trend_line(*scribe_dfs),
        }
    )
    return tabs.build_chart_points(written_tables)
