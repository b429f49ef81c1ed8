"""Daily metrics and anomaly detection against a rolling average of the last seven days with data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.functions import dates, exact, labels, notes
from notegauge.kpis import figures
from notegauge.operators import series

ROLLING_DAYS = 7
NORMAL = "Normal"

FLAGGED_COLUMNS = (
    "day",
    "encounter_count",
    "avg_quality",
    "rolling_7d_quality",
    "avg_tat",
    "rolling_7d_tat",
    "anomaly_flag",
)


def compute_means(encounters: DataFrame) -> DataFrame:
    """Compute daily ``encounter_count``, ``avg_quality`` and ``avg_tat``, in batch or streaming."""
    by_day = encounters.where(notes.has_encounter_date()).groupBy(
        dates.truncate_to_day("encounter_date").alias("day")
    )
    return by_day.agg(*figures.volume_and_means("encounter_count"))


def compute_scored_means(encounters: DataFrame) -> DataFrame:
    """Compute daily means over notes with a quality score and a positive turnaround time."""
    return compute_means(encounters.where(notes.has_quality_and_turnaround()))


def with_monitor_flags(daily_means: DataFrame) -> DataFrame:
    """Add the quality monitor's anomaly flags to daily means; quality drops take precedence."""
    cases = [
        (_is_quality_drop(), "ANOMALY: Quality 15%+ below rolling avg"),
        (_is_turnaround_spike(), "ANOMALY: TAT 20%+ above rolling avg"),
    ]
    return _with_anomaly_flag(daily_means, cases).select(*FLAGGED_COLUMNS)


def compute_trends(cleaned_encounters: DataFrame) -> DataFrame:
    """Compute the dashboard's daily series over all encounters; turnaround spikes take precedence."""
    cases = [
        (_is_turnaround_spike(), "TAT Anomaly"),
        (_is_quality_drop(), "Quality Anomaly"),
    ]
    return _with_anomaly_flag(compute_means(cleaned_encounters), cases)


def get_recent_anomalies(flagged_days: DataFrame, num_days: int = 90) -> DataFrame:
    """Return anomalies in the last ``num_days`` days with data, with the total count on each row."""
    recent_days = series.last_n_periods(flagged_days, "day", num_days)
    anomalies = recent_days.where(F.col("anomaly_flag") != NORMAL)
    anomaly_count = F.count("*").over(series.unbounded_window()).alias("anomaly_count")
    return anomalies.select(*FLAGGED_COLUMNS, anomaly_count).drop("encounter_count")


def _with_anomaly_flag(
    daily_means: DataFrame, cases: list[tuple[Column, str]]
) -> DataFrame:
    window = series.trailing_window("day", ROLLING_DAYS)
    rolling_means = daily_means.withColumns(
        {
            "rolling_7d_quality": exact.mean("avg_quality", 3, over=window),
            "rolling_7d_tat": exact.mean("avg_tat", 1, over=window),
            "_week_is_full": F.count("*").over(window) == ROLLING_DAYS,
        }
    )
    flag = labels.case_when([(~F.col("_week_is_full"), NORMAL), *cases], NORMAL)
    return rolling_means.withColumn("anomaly_flag", flag).drop("_week_is_full")


def _is_quality_drop() -> Column:
    return exact.is_below("avg_quality", 85, "rolling_7d_quality")


def _is_turnaround_spike() -> Column:
    return exact.is_above("avg_tat", 120, "rolling_7d_tat")
