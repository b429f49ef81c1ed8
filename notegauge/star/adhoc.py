"""Ad hoc evaluation of the fifteen BI measures with arbitrary grouping and filters."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notegauge.functions import dates, exact, notes
from notegauge.operators.joins import lookup
from notegauge.operators.ordering import with_rank
from notegauge.sources.scratch import materialize, materialize_if_large
from notegauge.star import measures
from notegauge.star.schema import Star
from notegauge.star.selection import Selection

MEASURES = (
    "total_encounters",
    "avg_quality",
    "avg_tat",
    "sla_ratio",
    "telehealth_ratio",
    "completion_ratio",
    "unique_patients",
    "mom_growth",
    "quality_vs_prior",
    "ytd_encounters",
    "rolling_7d_quality",
    "quality_rank",
    "is_top_5",
    "notes_per_day",
    "chronic_ratio",
)

_ZERO_DEFAULT_MEASURES = (
    "total_encounters",
    "sla_ratio",
    "telehealth_ratio",
    "completion_ratio",
    "unique_patients",
    "ytd_encounters",
    "notes_per_day",
    "chronic_ratio",
)


def evaluate_measures(
    star: Star,
    wanted: Sequence[str] = MEASURES,
    by: Sequence[str] = (),
    where: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Compute the ``wanted`` measures, grouped by the ``by`` fields.

    A field such as ``providers.specialty`` (see ``star.selection``) is returned as the column
    ``providers_specialty``. ``where`` maps fields to a value (None for null), a list of values or
    a ``Between``.

    Time intelligence measures override a group's date range, so they can read outside a date
    filter: the prior month (the corresponding days, for a partial month), the year up to the
    group's last day, or the seven days ending on that day. A group is returned if any requested
    measure has underlying rows. ``quality_rank`` ranks a group's mean quality against the means of
    all providers under the same non-provider fields and filters. When grouping only by provider
    fields, it also includes groups with no visits, ranked last.
    """
    unknown = sorted(set(wanted) - set(MEASURES))
    if unknown:
        raise ValueError(f"Unknown measures {unknown}; choose from {MEASURES}.")
    selection = Selection(star, tuple(dict.fromkeys(by)), dict(where or {}))
    selection.check_fields()

    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        _compute_aggregates(selection, set(wanted)),
    )
    aggregates = {
        name: F.max(name) for name in unioned_df.drop(*selection.columns()).columns
    }
    metrics_df = unioned_df.groupBy(*selection.columns()).agg(
        *measures.alias_aggregates(aggregates)
    )
    if {"quality_rank", "is_top_5"} & set(wanted):
        metrics_df = _with_quality_rank(materialize(metrics_df), selection)

    derived_cols = {
        "mom_growth": measures.growth_rate("total_encounters", "prior_encounters"),
        "quality_vs_prior": measures.difference("avg_quality", "prior_quality"),
        "is_top_5": measures.is_top_rank(),
        **{name: F.zeroifnull(name) for name in _ZERO_DEFAULT_MEASURES},
    }
    output_cols = {name: derived_cols.get(name, F.col(name)) for name in wanted}
    return metrics_df.select(
        *selection.columns(), *measures.alias_aggregates(output_cols)
    )


def _compute_aggregates(selection: Selection, wanted: set[str]) -> Iterator[DataFrame]:
    """Yield the aggregate DataFrames the requested measures need, each with one row per group."""
    aggregates = measures.additive_measures()
    if "unique_patients" in wanted:
        aggregates["unique_patients"] = measures.count_distinct_with_null("patient_id")
    extra_fields = []
    if "chronic_ratio" in wanted:
        extra_fields.append("diagnoses.category")
        aggregates["chronic_ratio"] = measures.share(
            notes.is_chronic("diagnoses_category")
        )
    group_cols = selection.columns()
    yield selection.encounters(*extra_fields).groupBy(*group_cols).agg(
        *measures.alias_aggregates(aggregates)
    )

    if "notes_per_day" in wanted:
        notes_per_day = measures.notes_per_day().alias("notes_per_day")
        yield selection.activity().groupBy(*group_cols).agg(notes_per_day)
    if (
        wanted & {"quality_rank", "is_top_5"}
        and selection.only("providers").by == selection.by
    ):
        yield selection.providers()
    yield from _compute_time_measures(selection, wanted)


def _compute_time_measures(
    selection: Selection, wanted: set[str]
) -> Iterator[DataFrame]:
    """Yield the time intelligence aggregates, all derived from one table of daily totals."""
    if not wanted & {
        "mom_growth",
        "quality_vs_prior",
        "ytd_encounters",
        "rolling_7d_quality",
    }:
        return
    lookback = selection.looking_back()
    grouped_by_day = lookback.encounters().groupBy(*lookback.columns(), "date_key")
    daily_df = grouped_by_day.agg(
        F.count("*").alias("encounters"),
        F.count(notes.QUALITY_COLUMN).alias("scored"),
        F.sum(exact.to_fixed_point(notes.QUALITY_COLUMN)).alias("quality_units"),
    )
    daily_df = materialize_if_large(daily_df)
    day = F.col("full_date")
    date_cols = selection.only("dates").columns()
    end_dates_df = (
        selection.days().groupBy(*date_cols).agg(F.max(day).alias("full_date"))
    )

    def aggregate_over_ranges(ranges_df: DataFrame, **aggregates: Column) -> DataFrame:
        """Aggregate the daily totals over each group's date ranges, each at most a month long."""
        days_df = ranges_df.select(
            *date_cols, F.explode(F.sequence("first", "last")).alias("day")
        )
        days_df = days_df.select(
            *date_cols, dates.date_key("day").alias("date_key")
        ).distinct()
        joined_df = lookup(daily_df, materialize(days_df), "date_key", "inner")
        return joined_df.groupBy(*selection.columns()).agg(
            *measures.alias_aggregates(aggregates)
        )

    if wanted & {"mom_growth", "quality_vs_prior"}:
        quality = exact.from_fixed_point(
            F.try_divide(F.sum("quality_units"), F.sum("scored"))
        )
        ranges_df = _prior_month_ranges(selection)
        yield aggregate_over_ranges(
            ranges_df, prior_encounters=F.sum("encounters"), prior_quality=quality
        )
    if "ytd_encounters" in wanted:
        yield _year_to_date(selection, daily_df, end_dates_df)
    if "rolling_7d_quality" in wanted:
        rolling_avg = exact.from_fixed_point(
            F.avg(F.try_divide("quality_units", "scored"))
        )
        week_ranges_df = end_dates_df.withColumns({"first": day - 6, "last": day})
        yield aggregate_over_ranges(week_ranges_df, rolling_7d_quality=rolling_avg)


def _prior_month_ranges(selection: Selection) -> DataFrame:
    """Map each selected day to the corresponding date range in the prior month.

    The data may start or end mid-month. A group containing every available day of such a month is
    treated as covering the full month, so its first and last days extend to the month boundaries.
    """
    day = F.col("full_date")
    month = dates.truncate_to_month("full_date")
    months_df = selection.star.dim_dates.groupBy(month.alias("month")).agg(
        F.min(day).alias("opens"),
        F.max(day).alias("closes"),
        F.count("*").alias("known"),
    )
    day_count = F.count("*").over(
        Window.partitionBy("month", *selection.only("dates").columns())
    )
    is_full_month = day_count == F.col("known")
    prior_date = F.add_months(day, -1)
    extend_to_start = is_full_month & (day == F.col("opens"))
    extend_to_end = is_full_month & (day == F.col("closes")) | (day == F.last_day(day))
    bounds = {
        "first": F.when(extend_to_start, dates.truncate_to_month(prior_date)).otherwise(
            prior_date
        ),
        "last": F.when(extend_to_end, F.last_day(prior_date)).otherwise(prior_date),
    }
    return (
        selection.days()
        .withColumn("month", month)
        .join(months_df, "month")
        .withColumns(bounds)
    )


def _year_to_date(
    selection: Selection, daily_df: DataFrame, end_dates_df: DataFrame
) -> DataFrame:
    """Compute the year-to-date encounter count as of each group's end date.

    The ``stop`` column numbers the distinct end dates within each year.
    """
    day = F.col("full_date")
    non_date_cols = selection.without("dates").columns()
    end_flags_df = end_dates_df.select(day, F.lit(True).alias("is_stop")).distinct()
    year_window = Window.partitionBy(F.year(day))
    preceding_window = year_window.orderBy(day).rowsBetween(
        Window.unboundedPreceding, -1
    )
    calendar_df = selection.star.dim_dates.join(
        end_flags_df, "full_date", "left"
    ).select(
        "date_key",
        day,
        "year",
        (F.count("is_stop").over(preceding_window) + 1).alias("stop"),
        F.count("is_stop").over(year_window).alias("stops"),
    )
    calendar_df = materialize(calendar_df.where("stop <= stops"))

    intervals = lookup(daily_df, calendar_df, "date_key", "inner").groupBy(
        *non_date_cols, "year", "stop", "stops"
    )
    running_window = Window.partitionBy(*non_date_cols, "year").orderBy("stop")
    fill_until = F.coalesce(F.lead("stop").over(running_window) - 1, "stops")
    totals_df = intervals.agg(F.sum("encounters").alias("encounters")).withColumns(
        {
            "ytd_encounters": F.sum("encounters").over(running_window),
            "until": fill_until,
        }
    )
    totals_df = totals_df.withColumn("stop", F.explode(F.sequence("stop", "until")))
    ytd_df = totals_df.join(
        end_dates_df.join(calendar_df, "full_date"), ["year", "stop"]
    )
    return ytd_df.select(*selection.columns(), "ytd_encounters")


def _with_quality_rank(metrics_df: DataFrame, selection: Selection) -> DataFrame:
    all_providers = selection.without("providers")
    partition_cols = all_providers.columns()
    grouped_by_provider = all_providers.encounters().groupBy(
        *partition_cols, "provider_id"
    )
    means_df = materialize_if_large(
        grouped_by_provider.agg(exact.mean(notes.QUALITY_COLUMN).alias("avg_quality"))
    )
    provider_ids_df = selection.star.dim_providers.select("provider_id")
    matched_df = lookup(means_df, provider_ids_df, "provider_id", "inner")
    return with_rank(
        metrics_df,
        measures.rank_score(),
        "quality_rank",
        partition_cols,
        dense=True,
        among=matched_df,
    )
