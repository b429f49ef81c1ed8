"""Encounter cleaning: normalize values, deduplicate visits and impute null scores with medians."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.functions import dates, exact, notes
from notegauge.functions.notes import QUALITY_COLUMN, SCORE_COLUMNS, TURNAROUND_COLUMN
from notegauge.operators import bitmaps, histograms
from notegauge.operators.dimensions import with_specialty
from notegauge.operators.grouping import deduplicate_by_min
from notegauge.operators.joins import lookup
from notegauge.sources.scratch import (
    is_broadcastable,
    materialize,
    materialize_if_large,
)

# Deduplication key: encounters that match on these columns (null-safe) are the same visit.
VISIT_KEY = ("visit_day", "patient_id", "provider_id")

_IDENTITY_COLUMNS = ("encounter_id", "patient_id", "provider_id", "encounter_date")


def with_visit_day(encounters: DataFrame) -> DataFrame:
    """Add ``visit_day``, the derived column in ``VISIT_KEY``."""
    return encounters.withColumn("visit_day", dates.truncate_to_day("encounter_date"))


def normalize_encounters(encounters: DataFrame) -> DataFrame:
    """Normalize the encounter type and set invalid turnarounds to null."""
    return encounters.withColumns(
        {
            "encounter_type": notes.normalize_encounter_type(),
            TURNAROUND_COLUMN: F.when(
                notes.has_valid_turnaround(), F.col(TURNAROUND_COLUMN)
            ),
        }
    )


def drop_repeats(encounters: DataFrame) -> DataFrame:
    """Deduplicate encounters on ``VISIT_KEY``, keeping the row with the lowest encounter_id."""
    return deduplicate_by_min(
        with_visit_day(encounters), VISIT_KEY, "encounter_id"
    ).drop("visit_day")


class DeduplicationResult(NamedTuple):
    """Result of ``resolve_duplicates``.

    Attributes:
        given: All input encounters, with ``is_single`` set on rows known to be unique.
        survivors: The rows not flagged ``is_single``, after deduplication.
    """

    given: DataFrame
    survivors: DataFrame

    def kept(self) -> DataFrame:
        """Return the deduplicated encounters, equivalent to ``drop_repeats``."""
        unique_df = self.given.where("is_single").select(*self.survivors.columns)
        return unique_df.union(self.survivors)


def resolve_duplicates(encounters: DataFrame) -> DeduplicationResult:
    """Eagerly deduplicate a stored table, like ``drop_repeats``, so that later reads are cheap.

    For a large table, only the candidate duplicates are shuffled and materialized.
    """
    if is_broadcastable(encounters):
        flagged = encounters.withColumn("is_single", F.lit(False))
    else:
        flagged = bitmaps.flag_unique_rows(with_visit_day(encounters), VISIT_KEY)
    candidates = flagged.where(~F.col("is_single")).select(*encounters.columns)
    return DeduplicationResult(flagged, materialize(drop_repeats(candidates)))


def select_deduplicated_visits(encounters: DataFrame, *columns: str) -> DataFrame:
    """Return the ids, date and ``columns`` of the deduplicated encounters, with values unchanged."""
    return drop_repeats(encounters.select(*_IDENTITY_COLUMNS, *columns))


def quality_fill_values(visits: DataFrame) -> DataFrame:
    """Compute the quality fill value for each provider_id in ``visits``, including null."""
    histogram = histograms.build_histogram(visits, QUALITY_COLUMN, "provider_id")
    fill_values = histograms.median_fill_values(histogram, "provider_id")
    return fill_values.withColumnRenamed("fill", f"{QUALITY_COLUMN}_fill")


def score_fill_values(visits: DataFrame, providers: DataFrame) -> DataFrame:
    """Return ``quality_fill_values`` plus the turnaround fill value for each provider's specialty.

    If ``visits`` has no specialty column and the providers are too large to broadcast, the visits
    are pre-aggregated into a histogram so that the join does not shuffle individual visits.
    """
    specialties = providers.select("provider_id", "specialty")
    if "specialty" in visits.columns or is_broadcastable(specialties):
        enriched_visits = with_specialty(visits, specialties)
        turnarounds = histograms.to_entries(
            enriched_visits, TURNAROUND_COLUMN, "specialty"
        )
    else:
        provider_histograms = histograms.build_histogram(
            visits, TURNAROUND_COLUMN, "provider_id"
        )
        turnarounds = provider_histograms.join(specialties, "provider_id", "left")
    fill_values = quality_fill_values(visits).join(specialties, "provider_id", "left")
    return with_turnaround_fill(
        fill_values, histograms.merge_histograms(turnarounds, "specialty"), providers
    )


def with_turnaround_fill(
    df: DataFrame, histogram: DataFrame, skewed_like: DataFrame
) -> DataFrame:
    """Replace ``specialty`` with its turnaround fill value, from a per-specialty ``histogram``."""
    fill_values = materialize_if_large(
        histograms.median_fill_values(histogram, "specialty")
    )
    joined = lookup(
        df, fill_values, "specialty", nulls_equal=True, skewed_like=skewed_like
    )
    return joined.drop("specialty").withColumnRenamed(
        "fill", f"{TURNAROUND_COLUMN}_fill"
    )


def impute_scores(visits: DataFrame, fill_values: DataFrame) -> DataFrame:
    """Impute null scores per provider from ``quality_fill_values`` or ``score_fill_values``.

    If ``fill_values`` is too large to broadcast, only visits with a null score are shuffled.
    """
    score_columns = [
        column for column in SCORE_COLUMNS if f"{column}_fill" in fill_values.columns
    ]

    def fill_nulls(df: DataFrame) -> DataFrame:
        imputed_columns = {
            column: F.coalesce(column, f"{column}_fill") for column in score_columns
        }
        joined = lookup(df, fill_values, "provider_id", nulls_equal=True)
        return joined.withColumns(imputed_columns).select(*visits.columns)

    if is_broadcastable(fill_values):
        return fill_nulls(visits)
    has_null_score = reduce(or_, (F.col(column).isNull() for column in score_columns))
    incomplete_visits = materialize(visits.where(has_null_score))
    return visits.where(~has_null_score).union(
        materialize(fill_nulls(incomplete_visits))
    )


def clean(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the cleaned encounters, one row per visit.

    Encounters are deduplicated by patient, provider and day, keeping the lowest id. The encounter
    type is trimmed and title-cased, and turnarounds below 0 or above 300 minutes are set to null.
    Null quality is then imputed with the provider's median and null turnaround with the
    specialty's, falling back to the overall median of the partially imputed column. Month, weekday
    and hour columns are added.

    The deduplicated rows are materialized so that both medians and all later reads share one
    shuffle.
    """
    return complete(materialize(drop_repeats(encounters)), providers)


def complete(kept: DataFrame, providers: DataFrame) -> DataFrame:
    """Apply the remaining ``clean`` steps to materialized, already deduplicated encounters."""
    return _with_imputed_scores(normalize_encounters(kept), providers).withColumns(
        {
            "month": dates.month_label("encounter_date"),
            "day_of_week": dates.day_name("encounter_date"),
            "is_weekend": dates.is_weekend("encounter_date"),
            "hour": F.hour("encounter_date"),
        }
    )


def clean_scores(
    encounters: DataFrame, providers: DataFrame, *columns: str, specialty: bool = False
) -> DataFrame:
    """Run a cheaper ``clean`` for only the ids, date, scores, ``columns`` and optional specialty."""
    visits = select_deduplicated_visits(
        normalize_encounters(encounters), *columns, *SCORE_COLUMNS
    )
    if specialty:
        visits = with_specialty(visits, providers, skewed_like=encounters)
    return _with_imputed_scores(materialize(visits), providers)


def clean_quality(encounters: DataFrame) -> DataFrame:
    """Run the cheapest variant of ``clean``, returning only the ids, date and quality."""
    visits = materialize(select_deduplicated_visits(encounters, QUALITY_COLUMN))
    return impute_scores(visits, materialize(quality_fill_values(visits)))


def _with_imputed_scores(visits: DataFrame, providers: DataFrame) -> DataFrame:
    return impute_scores(visits, materialize(score_fill_values(visits, providers)))


def build_step_report(
    encounters: DataFrame, kept: DataFrame, also_kept: Column | bool = False
) -> DataFrame:
    """Build a six-row report of how many rows each cleaning step changes or removes.

    ``kept`` holds the raw scores of the encounters that ``drop_repeats`` retains. It must exclude
    rows matching ``also_kept``, which are counted in the single pass over ``encounters``.
    """
    before = encounters.withColumns({"_given": F.lit(True), "_kept": F.lit(also_kept)})
    after = kept.select(*SCORE_COLUMNS, F.lit(True).alias("_kept"))
    is_kept = F.col("_kept")
    is_valid_turnaround = notes.has_valid_turnaround()
    totals = before.unionByName(after, allowMissingColumns=True).agg(
        F.count_if("_given").alias("given_rows"),
        F.count_if(F.col("encounter_type") == notes.normalize_encounter_type()).alias(
            "spelt_right"
        ),
        F.count_if(is_kept).alias("rows"),
        F.count_if(is_kept & F.col(QUALITY_COLUMN).isNotNull()).alias("scored"),
        F.count_if(is_kept & is_valid_turnaround).alias("timed"),
        F.count_if(is_kept & ~is_valid_turnaround).alias("impossible"),
    )

    def count_imputed(count_column: str) -> Column:
        return F.when(
            F.col(count_column) > 0, F.col("rows") - F.col(count_column)
        ).otherwise(0)

    normalized_count = F.col("given_rows") - F.col("spelt_right")
    duplicate_count = F.col("given_rows") - F.col("rows")
    steps = [
        (
            "Fix casing",
            "Visit types that were null or had to be respelt",
            normalized_count,
        ),
        (
            "Remove duplicates",
            "Repeats of a patient, provider and day",
            duplicate_count,
        ),
        ("Remove bad TAT", "Impossible turnarounds set to null", F.col("impossible")),
        ("Fill quality nulls", "Scores filled with a median", count_imputed("scored")),
        ("Fill TAT nulls", "Turnarounds filled with a median", count_imputed("timed")),
        ("Final", "Rows read minus rows kept", duplicate_count),
    ]
    report_rows = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step"),
            F.lit(detail).alias("detail"),
            rows_affected.alias("rows_affected"),
        )
        for step_no, (step, detail, rows_affected) in enumerate(steps, start=1)
    ]
    return totals.select(F.inline(F.array(*report_rows)))


def impact_by_month(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Compare monthly volume, telehealth count and mean scores before and after cleaning."""

    def aggregate_by_month(encounters: DataFrame, prefix: str) -> DataFrame:
        grouped = encounters.where(notes.has_encounter_date()).groupBy(
            dates.truncate_to_month("encounter_date").alias("month")
        )
        return grouped.agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.count_if(notes.is_telehealth()).alias(f"{prefix}_telehealth"),
            exact.mean(QUALITY_COLUMN).alias(f"{prefix}_avg_quality"),
            exact.mean(TURNAROUND_COLUMN).alias(f"{prefix}_avg_tat"),
        )

    metrics = ("rows", "telehealth", "avg_quality", "avg_tat")
    joined = aggregate_by_month(raw, "raw").join(
        aggregate_by_month(cleaned, "clean"), "month"
    )
    return joined.select(
        dates.month_label("month").alias("month"),
        *[f"{prefix}_{metric}" for metric in metrics for prefix in ("raw", "clean")],
    )
