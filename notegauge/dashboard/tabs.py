"""Prepare KPI results for the web dashboard's tabs and charts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.dashboard.slices import Slice
from notegauge.functions import exact
from notegauge.kpis import daily
from notegauge.operators import series

# Includes every encounter with a non-null date.
INITIAL_SLICE = Slice(start=date.min, end=date.max)

# Table name -> (label column, marker column, {series name: value column}).
_CHARTS = {
    "overview_months": (
        "month",
        None,
        {
            "monthly_encounters": "total_encounters",
            "monthly_quality_pct": "quality_pct",
            "monthly_tat": "avg_tat",
        },
    ),
    "trend_days": (
        "day",
        "anomaly_flag",
        {
            "daily_quality": "avg_quality",
            "daily_tat": "avg_tat",
            "rolling_7d_quality": "rolling_7d_quality",
            "rolling_7d_tat": "rolling_7d_tat",
        },
    ),
    "provider_scorecard": (
        "provider_id",
        "specialty",
        {"provider_score": "composite_score"},
    ),
    "scribe_leaderboard": (
        "scribe_id",
        "performance_tier",
        {"scribe_quality": "avg_quality"},
    ),
    "findings": ("test", None, {"p_value": "p_value"}),
}


def get_recent_months(monthly_kpis: DataFrame, months: int = 12) -> DataFrame:
    """Return the most recent months, adding average quality as a percentage."""
    quality_pct = exact.from_fixed_point(exact.to_fixed_point("avg_quality") * 100)
    return series.last_n_periods(monthly_kpis, "month", months).withColumn(
        "quality_pct", quality_pct
    )


def get_recent_days(daily_trends: DataFrame, days: int = 90) -> DataFrame:
    """Return the most recent days that have data."""
    return series.last_n_periods(daily_trends, "day", days)


def count_anomalies(daily_trends: DataFrame) -> DataFrame:
    """Return a single row with the number of days flagged as anomalous."""
    return daily_trends.agg(
        F.count_if(F.col("anomaly_flag") != daily.NORMAL).alias("anomaly_days")
    )


def experience_points(leaderboard: DataFrame) -> DataFrame:
    """Return experience vs. quality data points for scribes where both are non-null."""
    points = leaderboard.select("scribe_id", "name", "experience_months", "avg_quality")
    return points.dropna(subset=["experience_months", "avg_quality"])


def build_chart_points(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all chart data into long format: ``series``, ``label``, ``value`` and ``marker``."""
    null_marker = F.lit(None).cast("string")
    counts = tables["overview_distributions"]
    series_dfs = [
        counts.select(
            "dimension", "label", counts.encounter_count.cast("double"), null_marker
        )
    ]
    for table_name, (label, marker, series_columns) in _CHARTS.items():
        label, marker = F.col(label).cast("string"), (
            F.col(marker) if marker else null_marker
        )
        series_dfs += [
            tables[table_name].select(
                F.lit(series_name), label, F.col(value_col).cast("double"), marker
            )
            for series_name, value_col in series_columns.items()
        ]
    return reduce(DataFrame.union, series_dfs).toDF(
        "series", "label", "value", "marker"
    )
