"""KPI queries over a directory of tables.

The first ten queries read the raw tables and are run by the warehouse load. Queries that take a
``cleaned_dir`` use cleaned encounters, either read from that directory or cleaned on the fly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notegauge.kpis import (
    audits,
    daily,
    diagnoses,
    figures,
    gaps,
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


def monthly_executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume, turnaround, quality, completion, telehealth share and reach.

    Includes dated notes with a quality score and a positive turnaround. The data is not cleaned,
    so duplicate encounters are counted and misspelled encounter types do not count as telehealth.
    """
    summary = monthly.compute_summary(TableFolder(spark, data_dir)["encounters"])
    return summary.withColumnRenamed("completion_rate", "completion_rate_pct")


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score providers on quality, speed and completion, and rank them within their specialty.

    The composite score is 40% mean quality, 30% speed (zero at 120 minutes or more) and 30%
    completion rate, computed over notes with a quality score and a positive turnaround.
    """
    tables = TableFolder(spark, data_dir)
    return scorecards.build_scorecard(tables["encounters"], tables["providers"])


def monthly_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month changes and alert when quality falls or turnaround rises.

    A quality drop of more than 5% from the previous recorded month takes precedence over a
    turnaround increase of more than 10%.
    """
    return monthly.compute_trend_alerts(TableFolder(spark, data_dir)["encounters"])


def scribe_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign productivity quintiles and quality tiers to all scribes, including inactive ones.

    Quintile 1 has the most notes per active day. The bottom quality quintile is marked as needing
    training, with unscored scribes ranked lowest. Ties are broken by ascending scribe_id.
    """
    tables = TableFolder(spark, data_dir)
    leaderboard = scribes.build_leaderboard(
        tables["scribe_activity"], tables["scribes"]
    )
    return leaderboard.withColumnRenamed("name", "scribe_name")


def specialty_calendar_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters by specialty and calendar month across all years.

    Shows seasonality for capacity planning. Undated encounters count toward the total only.
    """
    tables = TableFolder(spark, data_dir)
    return specialties.pivot_by_calendar_month(
        tables["encounters"], tables["providers"]
    )


def provider_sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's turnaround SLA compliance and compare it with the department mean.

    Providers more than ten percentage points below the department mean are flagged. Specialties
    without a specific target are excluded.
    """
    tables = TableFolder(spark, data_dir)
    return sla.compute_compliance(
        tables["encounters"], sla.filter_with_specialty_target(tables["providers"])
    )


def longest_visit_gaps(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return the longest gaps between a patient's completed visits, with a risk level.

    Only gaps of at least 61 days are included. Gaps over 90 days are medium risk, or high risk if
    the preceding visit had a chronic diagnosis. Each row describes that preceding visit.
    """
    tables = TableFolder(spark, data_dir)
    return gaps.find_longest_gaps(
        tables["encounters"], tables["patients"], tables["diagnoses"], count
    )


def daily_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose quality or turnaround deviates from the mean of the last seven recorded days.

    Flags start on the seventh day. Quality more than 15% below its rolling mean takes precedence
    over turnaround more than 20% above its rolling mean.
    """
    return daily.with_monitor_flags(
        daily.compute_scored_means(TableFolder(spark, data_dir)["encounters"])
    )


def telehealth_adoption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly telehealth share by specialty, with a moving average and an uptrend signal.

    The average covers three recorded months; the signal requires two consecutive increases.
    """
    tables = TableFolder(spark, data_dir)
    return specialties.telehealth_trend(tables["encounters"], tables["providers"])


def audit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality impact of each audit finding and the most affected specialty.

    Findings with fewer than three occurrences are excluded.
    """
    tables = TableFolder(spark, data_dir)
    return audits.compute_impact(
        tables["quality_audit_log"], tables["encounters"], tables["providers"]
    )


def provider_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month alerts per provider, which network-wide aggregates would mask.

    Returns only rows with an alert, and only where both months have at least five notes.
    """
    tables = TableFolder(spark, data_dir)
    return monthly.compute_provider_alerts(tables["encounters"], tables["providers"])


def patient_gap_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a recall list that rates every patient by the gaps between their completed visits.

    Gaps are rated as in ``longest_visit_gaps``; each patient gets their highest gap risk level.
    """
    tables = TableFolder(spark, data_dir)
    return gaps.compute_patient_risk(
        tables["encounters"], tables["patients"], tables["diagnoses"]
    )


def scribe_audit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize audit results for the notes each scribe worked on, to identify training needs.

    An audit counts once for each scribe on the note. Duplicate log rows do not affect the result.
    """
    tables = TableFolder(spark, data_dir)
    return audits.compute_scribe_outcomes(
        tables["quality_audit_log"], tables["scribe_activity"], tables["scribes"]
    )


def active_scribe_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign productivity quintiles (5 is best) and quality percentile tiers to active scribes."""
    tables = TableFolder(spark, data_dir)
    return scribes.compute_active_tiers(tables["scribe_activity"], tables["scribes"])


def overall_kpis(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute summary KPIs over all cleaned encounters.

    Imputed scores are treated like recorded ones; notes with a turnaround of 0 are excluded.
    """
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    encounters = tables.visits_with_scores(*figures.RATE_COLUMNS)
    return figures.overall(encounters)


def sla_compliance_default_target(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute SLA compliance on cleaned encounters, with a default target for unlisted specialties.

    Providers with a missing name, specialty or department are excluded.
    """
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    encounters = tables.visits_with_scores()
    return sla.compute_compliance(
        encounters,
        filter_complete_providers(tables["providers"]),
        against_rounded_mean=True,
    )


def daily_trends(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute daily metrics from cleaned encounters, with rolling averages and anomaly flags.

    Uses the same thresholds as ``daily_anomaly_flags``, but turnaround anomalies take precedence.
    """
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    return daily.compute_trends(tables.visits_with_scores())


def cleaned_telehealth_trend(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute the telehealth trend for known specialties, after fixing types and deduplicating."""
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    encounters = tables.visits("encounter_type")
    return specialties.telehealth_trend(
        encounters, filter_known_specialty(tables["providers"])
    )


def diagnosis_distribution(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compute cleaned encounter counts and shares by diagnosis, with category totals and a top ten.

    Encounters with an unknown or uncategorized code are excluded from both the rows and the total.
    """
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    encounters = tables.visits("diagnosis_code")
    return diagnoses.compute_distribution(encounters, tables["diagnoses"])


def specialty_month_pivot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaned_dir: str | None = None,
) -> DataFrame:
    """Count cleaned encounters by specialty and month, and write them in long and wide format."""
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    output = TableFolder.for_output(spark, output_dir)
    grid = specialties.build_month_grid(tables.visits(), tables["providers"])
    grid = output.write("specialty_month_grid", grid)
    output.write("specialty_month_pivot", specialties.pivot_month_grid(grid))
    return grid
