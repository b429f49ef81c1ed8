"""Standard BI views: measures aggregated by their commonly used dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from notegauge.functions import dates, exact, notes
from notegauge.operators import rollups, series
from notegauge.operators.dimensions import with_chronic_flag
from notegauge.operators.joins import lookup
from notegauge.operators.ordering import with_rank
from notegauge.star import measures, schema


def specialty_month_matrix(
    cleaned_encounters: DataFrame, providers: DataFrame
) -> DataFrame:
    """Aggregate the core measures by specialty and month name, with subtotals and a grand total."""
    encounters = schema.with_sla_flag(cleaned_encounters, providers)
    grains = {
        "cell": ["specialty", "month_name"],
        "specialty": ["specialty"],
        "month": ["month_name"],
        "total": [],
    }
    with_month = encounters.withColumn("month_name", dates.month_name("encounter_date"))
    totals = rollups.aggregate_at_grains(
        with_month, grains, *measures.alias_aggregates(measures.additive_measures())
    )
    return rollups.with_distinct_count(
        totals, with_month, grains, "patient_id", "unique_patients"
    )


def month_over_month(cleaned_encounters: DataFrame) -> DataFrame:
    """Compare each calendar month with the previous one, including months with no encounters."""
    by_month = cleaned_encounters.where(notes.has_encounter_date()).groupBy(
        dates.truncate_to_month("encounter_date").alias("month")
    )
    monthly_metrics = by_month.agg(
        F.count("*").alias("total_encounters"),
        exact.mean(notes.QUALITY_COLUMN).alias("avg_quality"),
    )
    months = series.fill_missing_periods(monthly_metrics, "month", "month").fillna(
        0, "total_encounters"
    )
    month_window = Window.orderBy("month")
    prior_total, prior_quality = (
        F.lag(name).over(month_window) for name in ("total_encounters", "avg_quality")
    )
    return months.select(
        dates.month_label("month").alias("month"),
        "total_encounters",
        "avg_quality",
        measures.growth_rate("total_encounters", prior_total).alias("mom_growth"),
        measures.difference("avg_quality", prior_quality).alias("quality_vs_prior"),
    )


def year_to_date(encounters: DataFrame) -> DataFrame:
    """Return the encounter count and year-to-date running total for each calendar day."""
    daily_counts = _group_by_day(encounters).agg(F.count("*").alias("encounters"))
    days = series.fill_missing_periods(daily_counts, "full_date", "day").fillna(
        0, "encounters"
    )
    ytd_window = Window.partitionBy(F.year("full_date")).orderBy("full_date")
    return days.withColumn("ytd_encounters", F.sum("encounters").over(ytd_window))


def rolling_weekly_quality(cleaned_encounters: DataFrame) -> DataFrame:
    """Return the 7-day rolling average of daily mean quality for each calendar day."""
    daily_means = _group_by_day(cleaned_encounters).agg(
        exact.mean(notes.QUALITY_COLUMN).alias("avg_quality")
    )
    rolling_avg = F.avg("avg_quality").over(series.trailing_window("full_date", 7))
    days = series.fill_missing_periods(daily_means, "full_date", "day")
    return days.withColumn("rolling_7d_quality", rolling_avg)


def provider_ranks(cleaned_encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Dense-rank all providers by mean quality. Providers without scores rank last."""
    means = cleaned_encounters.groupBy("provider_id").agg(
        exact.mean(notes.QUALITY_COLUMN).alias("avg_quality")
    )
    provider_details = providers.select("provider_id", "name", "specialty")
    all_providers = provider_details.join(means, "provider_id", "left")
    ranked = with_rank(all_providers, measures.rank_score(), "quality_rank", dense=True)
    return ranked.withColumn("is_top_5", measures.is_top_rank())


def scribe_productivity(
    activity: DataFrame, encounters: DataFrame, scribes: DataFrame
) -> DataFrame:
    """Return throughput and quality per scribe and ``specialty`` (null if no encounter matches)."""
    activity_fact = schema.build_activity_fact(activity)
    enriched = lookup(
        activity_fact, encounters.select("encounter_id", "specialty"), "encounter_id"
    )
    by_specialty = enriched.groupBy("scribe_id", "specialty")
    metrics = by_specialty.agg(
        F.count("*").alias("notes"),
        measures.count_distinct_with_null("date_key").alias("active_days"),
        measures.notes_per_day().alias("notes_per_day"),
        exact.mean("quality_score").alias("avg_quality"),
    )
    joined = metrics.join(scribes, "scribe_id")
    return joined.select("scribe_id", "specialty", "name", *metrics.columns[2:])


def chronic_share(
    encounters: DataFrame, patients: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Return the share of encounters with a chronic diagnosis, by age group and insurance type.

    ``patients`` is the patient dimension. Encounters are pre-aggregated per patient before the join.
    """
    per_patient = (
        with_chronic_flag(encounters, diagnoses)
        .groupBy("patient_id")
        .agg(F.count("*").alias("visits"), F.count_if("is_chronic").alias("chronic"))
    )
    enriched = per_patient.join(patients, "patient_id", "left")
    return enriched.groupBy("age_group", "insurance_type").agg(
        F.sum("visits").alias("total_encounters"),
        F.sum("chronic").alias("chronic_encounters"),
        measures.safe_divide(F.sum("chronic"), F.sum("visits")).alias("chronic_ratio"),
    )


def _group_by_day(df: DataFrame) -> GroupedData:
    return df.where(notes.has_encounter_date()).groupBy(
        dates.truncate_to_day("encounter_date").alias("full_date")
    )
