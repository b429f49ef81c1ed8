"""Headline metrics for any grouping of encounters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.functions import exact, notes
from notegauge.operators import bitmaps

# String columns required by the rate metrics, in addition to IDs, date and scores.
RATE_COLUMNS = ("encounter_type", "notes_status")


def volume_and_means(count_alias: str = "total_encounters") -> list[Column]:
    """Return aggregates for the row count (as ``count_alias``), ``avg_quality`` and ``avg_tat``."""
    return [
        F.count("*").alias(count_alias),
        exact.mean(notes.QUALITY_COLUMN, 3).alias("avg_quality"),
        exact.mean(notes.TURNAROUND_COLUMN, 1).alias("avg_tat"),
    ]


def completion_rate() -> Column:
    """Return the percentage of rows with a completed note."""
    return exact.percent_of_rows(notes.is_completed()).alias("completion_rate")


def unique_patients() -> Column:
    """Return the exact count of distinct non-null patient IDs."""
    return F.count_distinct("patient_id").alias("unique_patients")


def additive_metrics() -> list[Column]:
    """Return the metrics derived from additive counts and sums: volume, means and rates."""
    telehealth_pct = exact.percent_of_rows(notes.is_telehealth()).alias(
        "telehealth_pct"
    )
    return [*volume_and_means(), completion_rate(), telehealth_pct]


def partial_aggregates() -> list[Column]:
    """Return the counts and sums underlying ``additive_metrics``, for merging across groups."""
    return [
        F.count("*").alias("visits"),
        F.count_if(notes.is_completed()).alias("completed"),
        F.count_if(notes.is_telehealth()).alias("remote"),
        *(
            F.count(score_col).alias(f"{score_col}_count")
            for score_col in notes.SCORE_COLUMNS
        ),
        *(
            F.sum(exact.to_fixed_point(score_col)).alias(f"{score_col}_units")
            for score_col in notes.SCORE_COLUMNS
        ),
    ]


def merge_partial_aggregates() -> list[Column]:
    """Return expressions that merge ``partial_aggregates`` into ``additive_metrics``."""

    def merged_mean(score_col: str, places: int) -> Column:
        total_units = F.sum(f"{score_col}_units")
        count = F.sum(f"{score_col}_count")
        return exact.from_fixed_point(F.try_divide(total_units, count), places)

    return [
        F.sum("visits").alias("total_encounters"),
        merged_mean(notes.QUALITY_COLUMN, 3).alias("avg_quality"),
        merged_mean(notes.TURNAROUND_COLUMN, 1).alias("avg_tat"),
        exact.percent(F.sum("completed"), F.sum("visits")).alias("completion_rate"),
        exact.percent(F.sum("remote"), F.sum("visits")).alias("telehealth_pct"),
    ]


def card_metrics() -> list[Column]:
    """Return the six metrics shown on a dashboard's KPI cards."""
    return [*additive_metrics(), unique_patients()]


def compute_headline_metrics(encounters: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the card metrics and the distinct provider count for each group."""
    distinct_cols = {"unique_patients": "patient_id", "unique_providers": "provider_id"}
    return bitmaps.with_distinct_counts(
        encounters, group_cols, additive_metrics(), **distinct_cols
    )


def overall(encounters: DataFrame) -> DataFrame:
    """Compute one row of headline metrics over notes with a quality score and positive turnaround."""
    return compute_headline_metrics(
        encounters.where(notes.has_quality_and_turnaround())
    )
