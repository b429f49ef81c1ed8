"""The dashboard's six KPI cards, computed for selected slices or precomputed as a cube."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.dashboard.slices import ALL, Slice, filter_by_slices
from notegauge.functions import dates
from notegauge.kpis import figures
from notegauge.operators import rollups
from notegauge.operators.dimensions import with_specialty

_ZERO_FILL_COLUMNS = [
    "total_encounters",
    "completion_rate",
    "telehealth_pct",
    "unique_patients",
]
_FILTERS = ("specialty", "encounter_type", "month")


def compute_for_slices(
    cleaned: DataFrame, providers: DataFrame, slices: Sequence[Slice]
) -> DataFrame:
    """Compute the KPI cards for each slice, numbered from 1, in a single pass over the visits."""
    if not slices:
        raise ValueError("At least one slice is needed.")
    visits = filter_by_slices(cleaned, providers, slices)
    tags = [
        F.when(slice_.condition(visits), i) for i, slice_ in enumerate(slices, start=1)
    ]
    exploded = visits.withColumn("slice_no", F.explode(F.array(*tags))).dropna(
        subset="slice_no"
    )
    cards = exploded.groupBy("slice_no").agg(*figures.card_metrics())
    slice_numbers = cleaned.sparkSession.range(1, len(slices) + 1, numPartitions=1)
    all_slices = slice_numbers.select(F.col("id").cast("int").alias("slice_no"))
    return all_slices.join(cards, "slice_no", "left").fillna(0, _ZERO_FILL_COLUMNS)


def build_cube(cleaned: DataFrame, providers: DataFrame) -> DataFrame:
    """Build a cube of KPI cards by specialty, visit type and month, with 'All' rollups.

    Only combinations that have visits are included. Nulls and literal 'All' values are not
    selectable and count only toward the 'All' rollup.
    """
    visits = with_specialty(cleaned, providers).withColumns(
        {
            "specialty": F.nullif("specialty", F.lit(ALL)),
            "encounter_type": F.nullif("encounter_type", F.lit(ALL)),
            "month": dates.month_label("encounter_date"),
        }
    )
    subsets = (combinations(_FILTERS, size) for size in range(len(_FILTERS) + 1))
    grains = {" ".join(columns): columns for columns in chain.from_iterable(subsets)}
    partials = visits.groupBy(*_FILTERS).agg(*figures.partial_aggregates())
    totals = rollups.aggregate_at_grains(
        partials, grains, *figures.merge_partial_aggregates()
    )
    with_patient = visits.dropna(subset="patient_id")
    cards = rollups.with_distinct_count(
        totals, with_patient, grains, "patient_id", "unique_patients"
    )
    # Drop null grouping keys, so any remaining null marks a rolled-up column and means 'All'.
    for name in _FILTERS:
        cards = cards.where(F.col(name).isNotNull() | ~F.col("grain").contains(name))
    return cards.fillna(ALL, list(_FILTERS)).drop("grain")
