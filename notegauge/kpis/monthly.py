"""Monthly metrics and month-over-month alerts, relative to the previous month with data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from notegauge.functions import dates, exact, notes
from notegauge.kpis import figures

QUALITY_ALERT = "ALERT: Quality dropped >5%"
TURNAROUND_ALERT = "ALERT: TAT increased >10%"

# A provider-month with fewer notes than this is too noisy to trigger an alert or be its baseline.
MIN_NOTES_FOR_ALERT = 5


def group_by_month(encounters: DataFrame, *group_cols: str) -> GroupedData:
    """Group notes by ``group_cols`` and month start date.

    Only notes with a date, a quality score and a positive turnaround time are included.
    """
    return _get_scored_notes_with_month(encounters).groupBy(*group_cols, "month")


def _get_scored_notes_with_month(encounters: DataFrame) -> DataFrame:
    scored_notes = encounters.where(
        notes.has_encounter_date() & notes.has_quality_and_turnaround()
    )
    return scored_notes.withColumn("month", dates.truncate_to_month("encounter_date"))


def with_month_label(monthly_metrics: DataFrame) -> DataFrame:
    """Replace the start date in the ``month`` column with its 'yyyy-MM' label."""
    return monthly_metrics.withColumn("month", dates.month_label("month"))


def compute_means(encounters: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``encounters``, ``avg_quality`` and ``avg_tat`` per group and month."""
    return with_month_label(
        group_by_month(encounters, *group_cols).agg(
            *figures.volume_and_means("encounters")
        )
    )


def compute_summary(encounters: DataFrame) -> DataFrame:
    """Compute the headline metrics for each month."""
    return with_month_label(
        figures.compute_headline_metrics(
            _get_scored_notes_with_month(encounters), "month"
        )
    ).select(
        "month",
        "total_encounters",
        "avg_tat",
        "avg_quality",
        "completion_rate",
        "telehealth_pct",
        "unique_patients",
        "unique_providers",
    )


def with_growth(
    monthly_metrics: DataFrame, volume_col: str = "total_encounters"
) -> DataFrame:
    """Add the percent change in volume and quality from the previous month with data."""
    window = Window.orderBy("month")
    return monthly_metrics.withColumns(
        {
            "encounter_growth_pct": exact.percent_change(
                volume_col, F.lag(volume_col).over(window), 1
            ),
            "quality_change_pct": exact.percent_change(
                "avg_quality", F.lag("avg_quality").over(window), 2
            ),
        }
    )


def compute_trend_alerts(encounters: DataFrame) -> DataFrame:
    """Compare each month to the previous one with data, flagging quality drops and turnaround spikes."""
    monthly_metrics = with_growth(
        _with_previous_month(compute_means(encounters)), "encounters"
    )
    flagged_months = monthly_metrics.withColumn(
        "status_flag", F.coalesce(_alert_label(), F.lit("OK"))
    )
    return flagged_months.drop("prev_month", "prev_tat")


def compute_provider_alerts(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the months in which a known provider had a quality drop or turnaround spike."""
    provider_months = _with_previous_month(
        compute_means(encounters, "provider_id"), "provider_id"
    )
    alerts = (
        provider_months.where(
            F.least("encounters", "prev_encounters") >= MIN_NOTES_FOR_ALERT
        )
        .withColumn("status_flag", _alert_label())
        .where(F.col("status_flag").isNotNull())
    )
    return alerts.join(providers.select("provider_id"), "provider_id").drop(
        "prev_encounters"
    )


def _with_previous_month(monthly_metrics: DataFrame, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("month")
    lag_cols = {
        "prev_month": "month",
        "prev_encounters": "encounters",
        "prev_quality": "avg_quality",
        "prev_tat": "avg_tat",
    }
    return monthly_metrics.withColumns(
        {name: F.lag(source).over(window) for name, source in lag_cols.items()}
    )


def _alert_label() -> Column:
    is_quality_drop = exact.is_below("avg_quality", 95, "prev_quality")
    is_turnaround_spike = exact.is_above("avg_tat", 110, "prev_tat")
    return F.when(is_quality_drop, QUALITY_ALERT).when(
        is_turnaround_spike, TURNAROUND_ALERT
    )
