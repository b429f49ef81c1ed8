"""Scribe productivity quintiles and quality tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.functions import dates, exact, labels
from notegauge.operators import histograms
from notegauge.operators.ordering import number_rows, ntile_from_position

NEEDS_TRAINING = "Needs Training"
ON_TRACK = "On Track"
TOP_PERFORMER = "Top Performer"

_PRODUCTIVITY_BINS = 5
_COLUMNS = (
    "scribe_id",
    "name",
    "experience_months",
    "shift",
    "notes_completed",
    "active_days",
    "notes_per_day",
    "avg_quality",
    "avg_edits",
    "avg_duration_min",
)


def compute_workload(activity: DataFrame) -> DataFrame:
    """Compute counts and rounded means per scribe_id, without deduplicating activity rows."""
    duration_micros = dates.micros_between("start_time", "end_time")
    avg_minutes = exact.ratio(
        F.sum(duration_micros), F.count(duration_micros) * dates.MICROS_PER_MINUTE, 1
    )
    by_scribe = activity.where(F.col("scribe_id").isNotNull()).groupBy("scribe_id")
    return by_scribe.agg(
        F.count("*").alias("notes_completed"),
        F.count_distinct(dates.truncate_to_day("start_time")).alias("active_days"),
        exact.mean("quality_score", 3).alias("avg_quality"),
        exact.mean("edits_count", 1).alias("avg_edits"),
        avg_minutes.alias("avg_duration_min"),
    )


def build_leaderboard(activity: DataFrame, scribes: DataFrame) -> DataFrame:
    """Assign a productivity quintile (1 is best) and quality tier to every scribe, active or not.

    The bottom quality quintile needs training, with unscored scribes ranked lowest; the top
    quintile are top performers. The three rankings are stacked and numbered in a single sort.
    """
    metrics = scribes.join(compute_workload(activity), "scribe_id", "left")
    notes_per_day = exact.ratio(
        "notes_completed", F.greatest("active_days", F.lit(1)), 1
    )
    metrics = metrics.fillna(0, ["notes_completed", "active_days"]).withColumn(
        "notes_per_day", notes_per_day
    )

    quality = F.coalesce("avg_quality", F.lit(float("-inf")))
    sort_keys = {
        "fastest": -F.col("notes_per_day"),
        "weakest": quality,
        "strongest": -quality,
    }
    exploded = metrics.select(
        *_COLUMNS,
        F.posexplode(F.array(*sort_keys.values())).alias("order_no", "sort_value"),
    )
    numbered = number_rows(
        exploded, ["order_no", "sort_value", "scribe_id"], "position"
    )
    num_scribes = numbered.total // len(sort_keys)
    position = F.col("position") - F.col("order_no").cast("bigint") * num_scribes
    quintile = ntile_from_position(position, num_scribes, _PRODUCTIVITY_BINS)
    quintiles = {
        ranking: F.max(F.when(F.col("order_no") == index, quintile))
        for index, ranking in enumerate(sort_keys)
    }
    tiers = [
        (quintiles["weakest"] == 1, NEEDS_TRAINING),
        (quintiles["strongest"] == 1, TOP_PERFORMER),
    ]
    return numbered.rows.groupBy(*_COLUMNS).agg(
        quintiles["fastest"].alias("productivity_quintile"),
        labels.case_when(tiers, ON_TRACK).alias("performance_tier"),
    )


def compute_active_tiers(activity: DataFrame, scribes: DataFrame) -> DataFrame:
    """Assign equal-frequency productivity bins (5 is best) and quality tiers to active scribes.

    Scribes at or above the 80th quality percentile are top performers; those at or below the 20th
    need training.
    """
    metrics = compute_workload(activity).join(scribes, "scribe_id", "left")
    metrics = metrics.withColumn(
        "notes_per_day", exact.ratio("notes_completed", "active_days", 1)
    )
    sort_order = [F.asc_nulls_last("notes_per_day"), F.col("scribe_id")]
    metrics = number_rows(metrics.select(*_COLUMNS), sort_order, "slower", first=0).rows

    max_rank = metrics.agg(F.count("notes_per_day") - 1).scalar()
    quintile = F.greatest(
        F.ceil(F.try_divide(F.col("slower") * _PRODUCTIVITY_BINS, max_rank)), F.lit(1)
    )

    # Interpolating in steps of 0.2 between two three-decimal means gives an integer in fixed point,
    # so rounding the percentiles only removes floating-point error.
    histogram = histograms.build_histogram(metrics, "avg_quality")
    metrics = metrics.withColumn(
        "cuts", histogram.agg(histograms.quantile([0.2, 0.8])).scalar()
    )
    quality = exact.to_fixed_point("avg_quality")
    p20 = F.col("cuts")[0]
    p80 = F.col("cuts")[1]
    tiers = [
        (quality >= F.rint(p80), TOP_PERFORMER),
        (quality <= F.rint(p20), NEEDS_TRAINING),
    ]
    has_notes_per_day = F.col("notes_per_day").isNotNull()
    return metrics.select(
        *_COLUMNS,
        F.when(has_notes_per_day, quintile).cast("int").alias("productivity_quintile"),
        labels.case_when(tiers, ON_TRACK).alias("performance_tier"),
    )
