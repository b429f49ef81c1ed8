"""Management report tables, derived from KPI results and sorted for display.

A ``*_band`` column drives conditional formatting of a cell or row: 'good', 'bad', or null for none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.functions import exact, labels
from notegauge.kpis import daily, scribes
from notegauge.operators import series

GOOD = "good"
BAD = "bad"

# Mean quality is good at or above the month or provider threshold, and bad below the shared one.
GOOD_MONTH_QUALITY_THRESHOLD = 0.88
GOOD_PROVIDER_QUALITY_THRESHOLD = 0.90
BAD_QUALITY_THRESHOLD = 0.85

# Mean turnaround time, in minutes, above which a provider is banded as bad.
BAD_TURNAROUND_THRESHOLD = 50


def build_executive_summary(monthly_kpis: DataFrame, months: int = 12) -> DataFrame:
    """Return the latest months, with a quality band and volume min-max scaled to [0, 1]."""
    volume = F.col("total_encounters")
    min_volume, max_volume = (
        agg(volume).over(series.unbounded_window()) for agg in (F.min, F.max)
    )
    return series.last_n_periods(monthly_kpis, "month", months).select(
        "month",
        volume,
        "avg_quality",
        "avg_tat",
        "completion_rate",
        "telehealth_pct",
        "encounter_growth_pct",
        _quality_band(GOOD_MONTH_QUALITY_THRESHOLD).alias("quality_band"),
        F.try_divide(volume - min_volume, max_volume - min_volume).alias(
            "volume_position"
        ),
    )


def build_kpi_cards(overall_kpis: DataFrame) -> DataFrame:
    """Build the six overall KPI cards, with the two rates as fractions for percent formatting."""
    fractions = {
        name: exact.from_fixed_point(exact.to_fixed_point(name) / 100)
        for name in ("completion_rate", "telehealth_pct")
    }
    cards = overall_kpis.withColumns(fractions).drop("unique_providers")
    return cards.withColumnRenamed("telehealth_pct", "telehealth_rate")


def with_provider_bands(scorecard: DataFrame) -> DataFrame:
    """Add bands for quality, turnaround and top rank in specialty to the scorecard."""
    return scorecard.drop("unique_patients").withColumns(
        {
            "quality_band": _quality_band(GOOD_PROVIDER_QUALITY_THRESHOLD),
            "tat_band": F.when(F.col("avg_tat") > BAD_TURNAROUND_THRESHOLD, BAD),
            "rank_band": F.when(F.col("rank_in_specialty") == 1, GOOD),
        }
    )


def build_provider_table(scorecard: DataFrame) -> DataFrame:
    """Return the banded provider scorecard, sorted by specialty and rank."""
    return with_provider_bands(scorecard).orderBy(
        "specialty", "rank_in_specialty", "provider_id"
    )


def build_scribe_table(tiers: DataFrame) -> DataFrame:
    """Return the active scribes with a tier band, sorted by descending quality."""
    bands = {scribes.TOP_PERFORMER: GOOD, scribes.NEEDS_TRAINING: BAD}
    projected = tiers.drop("active_days", "productivity_quintile")
    banded = projected.withColumn(
        "tier_band", labels.map_by_value("performance_tier", bands)
    )
    return banded.orderBy(F.desc_nulls_last("avg_quality"), "scribe_id")


def get_top_diagnoses(distribution: DataFrame) -> DataFrame:
    """Return the ten most frequent diagnoses."""
    top = distribution.where("is_top_10").drop("category_count", "is_top_10")
    return top.orderBy(F.desc("encounter_count"), "diagnosis_code")


def compute_category_totals(distribution: DataFrame) -> DataFrame:
    """Sum the visit counts per diagnosis category."""
    totals = distribution.groupBy("category").agg(
        F.sum("encounter_count").alias("encounter_count")
    )
    return totals.orderBy("category")


def get_recent_days(daily_trends: DataFrame, days: int = 60) -> DataFrame:
    """Return the most recent days with data, banding anomalous days as bad."""
    band = F.when(F.col("anomaly_flag") != daily.NORMAL, BAD).alias("anomaly_band")
    return series.last_n_periods(daily_trends, "day", days).select(
        *daily.FLAGGED_COLUMNS, band
    )


def _quality_band(good_threshold: float) -> Column:
    quality = F.col("avg_quality")
    return F.when(quality >= good_threshold, GOOD).when(
        quality < BAD_QUALITY_THRESHOLD, BAD
    )
