"""Queries that build star schema tables and BI views from a directory of tables.

The views use cleaned visits, read from ``cleaned_dir`` if provided and otherwise cleaned on demand.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from notegauge.kpis.figures import RATE_COLUMNS
from notegauge.operators.dimensions import with_specialty
from notegauge.quality.cleaned_tables import CleanedTables
from notegauge.sources.scratch import materialize
from notegauge.sources.tables import TableFolder, run_concurrently
from notegauge.star import adhoc, schema, views


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per day in the encounter date range."""
    return schema.build_date_dimension(TableFolder(spark, data_dir)["encounters"])


def dim_patients(
    spark: SparkSession, data_dir: str, as_of: date = schema.DEFAULT_AS_OF
) -> DataFrame:
    """Build the patient dimension, with age and age group on the ``as_of`` date."""
    return schema.build_patient_dimension(
        TableFolder(spark, data_dir)["patients"], as_of
    )


def dim_scribes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scribe dimension, with an experience tier."""
    return schema.build_scribe_dimension(TableFolder(spark, data_dir)["scribes"])


def fact_scribe_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scribe activity fact table, with date key and duration."""
    return schema.build_activity_fact(TableFolder(spark, data_dir)["scribe_activity"])


def specialty_month_measures(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute the core measures by specialty and month name, with subtotals and a grand total."""
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    visits_df = tables.visits_with_scores(*RATE_COLUMNS, specialty=True)
    return views.specialty_month_matrix(visits_df, tables["providers"])


def prior_month_comparison(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compare each calendar month's volume and quality with the previous calendar month.

    Unlike ``monthly_trend_alerts``, this includes empty months in the output and the comparisons.
    """
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    return views.month_over_month(tables.visits_with_quality())


def year_to_date_encounters(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute the year-to-date count of cleaned visits for each day."""
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    return views.year_to_date(tables.visits())


def rolling_week_quality(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute the rolling average of daily mean quality over the last seven calendar days.

    Days without visits count toward the window length but are excluded from the average.
    """
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    return views.rolling_weekly_quality(tables.visits_with_quality())


def provider_quality_rank(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Rank all providers by mean note quality and flag the top five ranks.

    Uses a dense rank, so ties can result in more than five flagged providers.
    """
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    return views.provider_ranks(tables.visits_with_quality(), tables["providers"])


def scribe_output_by_specialty(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute notes per active day by scribe and specialty."""
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    visits_df = with_specialty(
        tables.visits(), tables["providers"], skewed_like=tables["encounters"]
    )
    return views.scribe_productivity(
        tables["scribe_activity"], visits_df, tables["scribes"]
    )


def chronic_share_by_segment(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute the share of visits with a chronic diagnosis by age group and insurance type."""
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    visits_df = tables.visits("diagnosis_code")
    return views.chronic_share(
        visits_df, dim_patients(spark, data_dir), tables["diagnoses"]
    )


def adhoc_measure_query(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = adhoc.MEASURES,
    by: Sequence[str] = ("providers.specialty", "dates.year", "dates.month_num"),
    where: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Evaluate measures with arbitrary grouping and filters; see ``adhoc.evaluate_measures``.

    ``data_dir`` may contain an exported star schema or the source tables to build one from.
    """
    tables = CleanedTables(spark, data_dir)
    star = (
        schema.Star.read(tables) if "fact_encounters" in tables else _build_star(tables)
    )
    return adhoc.evaluate_measures(star, measures, by, where)


def _build_star(tables: CleanedTables) -> schema.Star:
    """Build a star schema, materializing the two expensive tables that measures read repeatedly."""
    visits_df = tables.visits_with_scores(*schema.FACT_TEXT_COLUMNS, specialty=True)
    star = schema.Star.build(visits_df, tables)
    actions = {
        "fact_encounters": lambda: materialize(star.fact_encounters),
        "dim_dates": lambda: materialize(star.dim_dates),
    }
    return star._replace(**run_concurrently(tables.spark, actions))
