"""Compute the statistical findings table from cleaned encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notegauge.kpis import monthly
from notegauge.quality.cleaned_tables import CleanedTables
from notegauge.sources.tables import TableFolder
from notegauge.stats import findings

_RESULTS_TABLE = "analysis_results"


def statistical_findings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaned_dir: str | None = None,
    kpi_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Run the four standard analyses on the cleaned data, then write and return the findings.

    ``cleaned_dir`` and ``kpi_dir`` point to saved outputs of the cleaning and KPI jobs to reuse.
    The full ``analysis_results`` table is also written, for use by the report and the dashboard.
    """
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    cleaned_df = tables.visits_with_scores("encounter_type")
    monthly_df = TableFolder(spark, kpi_dir)["kpi_monthly"] if kpi_dir else None
    output = TableFolder.for_output(spark, output_dir, file_format)
    results_df = output.write(
        _RESULTS_TABLE, load_or_compute_results(tables, cleaned_df, months=monthly_df)
    )
    return output.write(
        "statistical_findings", findings.build_summary(results_df).coalesce(1)
    )


def load_or_compute_results(
    tables: TableFolder,
    cleaned_df: DataFrame,
    statistics_dir: str | None = None,
    months: DataFrame | None = None,
) -> DataFrame:
    """Read the saved analysis results from ``statistics_dir`` if given; otherwise compute them."""
    if statistics_dir:
        return TableFolder(tables.spark, statistics_dir)[_RESULTS_TABLE]
    related_dfs = (tables[name] for name in ("providers", "scribe_activity", "scribes"))
    return findings.run_analyses(
        cleaned_df,
        monthly.compute_means(cleaned_df) if months is None else months,
        *related_dfs,
    )
