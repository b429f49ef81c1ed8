"""Encounter volume and telehealth share by specialty and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notegauge.functions import dates, exact, notes
from notegauge.operators import series
from notegauge.operators.dimensions import totals_by_specialty, filter_known_specialty

# 'dec' is a reserved word in many SQL tools.
MONTH_COLUMNS = "jan feb mar apr may jun jul aug sep oct nov dec_".split()

UPTREND = "Uptrend (3 consecutive months)"


def pivot_by_calendar_month(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Count encounters by specialty and calendar month across years; totals include null dates."""
    month_counts = {
        name: F.count_if(F.month("encounter_date") == number)
        for number, name in enumerate(MONTH_COLUMNS, start=1)
    }
    return totals_by_specialty(
        encounters, providers, **month_counts, total=F.count("*")
    )


def build_month_grid(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Count encounters for every pair of observed month and known specialty, filling in zeros."""
    monthly_counts = _aggregate_by_month(
        encounters, filter_known_specialty(providers), count=F.count("*")
    )
    specialty_counts = monthly_counts.groupBy("specialty").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
            "by_month"
        ),
        F.sum("count").alias("specialty_total"),
    )
    # Derive the months from the per-specialty aggregate so that Spark can reuse its shuffle.
    observed_months = specialty_counts.select(
        F.explode(F.map_keys("by_month")).alias("month")
    )
    all_months = observed_months.agg(F.collect_set("month")).scalar()
    grid = specialty_counts.withColumn("months", all_months).withColumn(
        "month", F.explode("months")
    )
    return grid.select(
        "specialty",
        dates.month_label("month").alias("month"),
        F.coalesce(F.try_element_at("by_month", "month"), F.lit(0)).alias("encounters"),
        "specialty_total",
    )


def pivot_month_grid(grid: DataFrame, last_months: int | None = None) -> DataFrame:
    """Pivot ``build_month_grid`` output to a column per (recent) month, plus the all-time total."""
    months = sorted(grid.agg(F.collect_set("month")).first()[0])
    pivot_months = months[-last_months:] if last_months else months
    grouped = grid.groupBy("specialty", F.col("specialty_total").alias("total"))
    pivoted = (
        grouped.pivot("month", pivot_months).sum("encounters")
        if pivot_months
        else grouped.count()
    )
    return pivoted.select("specialty", *pivot_months, "total").orderBy(
        F.desc("total"), "specialty"
    )


def telehealth_trend(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute monthly telehealth share by specialty, with a moving average and uptrend signal."""
    telehealth_count = F.count_if(notes.is_telehealth())
    shares = _aggregate_by_month(
        encounters, providers, total=F.count("*"), telehealth_count=telehealth_count
    )
    shares = shares.withColumn("month", dates.month_label("month"))
    shares = shares.withColumn(
        "telehealth_pct", exact.percent("telehealth_count", "total")
    )

    window = Window.partitionBy("specialty").orderBy("month")
    share = F.col("telehealth_pct")
    lag_1 = F.lag(share).over(window)
    lag_2 = F.lag(share, 2).over(window)
    return shares.withColumns(
        {
            "moving_avg_3m": exact.mean(
                share, 1, over=series.trailing_window("month", 3, "specialty")
            ),
            "pct_change": exact.from_fixed_point(
                exact.to_fixed_point(share) - exact.to_fixed_point(lag_1)
            ),
            "trend_signal": F.when((share > lag_1) & (lag_1 > lag_2), UPTREND),
        }
    )


def _aggregate_by_month(
    encounters: DataFrame, providers: DataFrame, **aggregates: Column
) -> DataFrame:
    dated = encounters.where(notes.has_encounter_date()).withColumn(
        "month", dates.truncate_to_month("encounter_date")
    )
    return totals_by_specialty(dated, providers, "month", **aggregates)
