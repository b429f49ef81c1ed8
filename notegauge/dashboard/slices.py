"""Dashboard filters: the available options and the predicates that apply them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.functions import dates
from notegauge.operators.dimensions import with_diagnosis, with_specialty

ALL = "All"


@dataclass(frozen=True)
class Slice:
    """A filter on specialty, visit type and an inclusive date range.

    The date range applies only if both ``start`` and ``end`` are set.
    """

    specialty: str = ALL
    encounter_type: str = ALL
    start: date | None = None
    end: date | None = None

    def condition(self, visits: DataFrame) -> Column:
        """Build this slice's filter predicate for visits that have a ``specialty`` column.

        If the visits have a ``month`` column, the date range is also applied to it, which enables
        partition pruning on the saved cleaned encounters.
        """
        predicate = F.lit(True)
        if self.specialty != ALL:
            predicate &= F.col("specialty") == self.specialty
        if self.encounter_type != ALL:
            predicate &= F.col("encounter_type") == self.encounter_type
        if self.start and self.end:
            bounds = self.start.isoformat(), self.end.isoformat()
            predicate &= dates.truncate_to_day("encounter_date").between(*bounds)
            if "month" in visits.columns:
                predicate &= F.col("month").between(*(bound[:7] for bound in bounds))
        return predicate


def filter_by_slices(
    visits: DataFrame, providers: DataFrame, slices: Sequence[Slice]
) -> DataFrame:
    """Return the visits that match any slice, adding ``specialty`` if a slice filters on it.

    Date and type filters are applied before the join to providers.
    """

    def matches_any(filters: Iterable[Slice]) -> Column:
        return reduce(or_, (slice_.condition(visits) for slice_ in filters))

    candidates = visits.where(
        matches_any(replace(slice_, specialty=ALL) for slice_ in slices)
    )
    if all(slice_.specialty == ALL for slice_ in slices):
        return candidates
    return with_specialty(candidates, providers).where(matches_any(slices))


def filter_choices(visits: DataFrame, providers: DataFrame) -> DataFrame:
    """Return one row with the options for the three filters and the total visit count."""

    def collect_options(column: str) -> Column:
        return F.array_prepend(F.sort_array(F.collect_set(column)), ALL)

    day = dates.truncate_to_day("encounter_date")
    per_provider = visits.groupBy("provider_id", "encounter_type").agg(
        F.min(day).alias("first"), F.max(day).alias("last"), F.count("*").alias("rows")
    )
    joined = per_provider.join(
        providers.select("provider_id", "specialty"), "provider_id", "left"
    )
    return joined.agg(
        collect_options("specialty").alias("specialties"),
        collect_options("encounter_type").alias("encounter_types"),
        F.min("first").alias("min_date"),
        F.max("last").alias("max_date"),
        F.zeroifnull(F.sum("rows")).alias("record_count"),
    )


def compute_distributions(visits: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Count visits by visit type and by diagnosis category."""
    counts = with_diagnosis(
        visits.groupBy("encounter_type", "diagnosis_code").count(), diagnoses
    )
    unpivoted = counts.withColumnRenamed("category", "diagnosis_category").unpivot(
        "count", ["encounter_type", "diagnosis_category"], "dimension", "label"
    )
    by_label = unpivoted.dropna().groupBy("dimension", "label")
    return by_label.agg(F.sum("count").alias("encounter_count"))
