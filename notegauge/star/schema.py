"""Star schema with five dimension tables and two fact tables."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.functions import dates, exact, labels, notes
from notegauge.operators import series
from notegauge.operators.dimensions import with_specialty
from notegauge.sources.tables import TableFolder

FACTS = ("fact_encounters", "fact_scribe_activity")

# Partition column of the stored fact tables.
MONTH_KEY = "month_key"

# Cleaned encounter columns required by the encounter fact, besides IDs, date and scores.
FACT_TEXT_COLUMNS = ("diagnosis_code", "encounter_type", "notes_status")

# Default reference date for computing patient ages.
DEFAULT_AS_OF = date(2025, 6, 30)

# Inclusive ranges in whole years and whole months, respectively. A value of 0 matches no bucket.
AGE_GROUPS = {"0-17": (1, 17), "18-40": (18, 40), "41-65": (41, 65), "65+": (66, 120)}
EXPERIENCE_TIERS = {"Junior": (1, 6), "Mid": (7, 18), "Senior": (19, 100)}


class Star(NamedTuple):
    """The seven star schema tables. Field names match the stored table names."""

    dim_dates: DataFrame
    dim_providers: DataFrame
    dim_patients: DataFrame
    dim_diagnoses: DataFrame
    dim_scribes: DataFrame
    fact_encounters: DataFrame
    fact_scribe_activity: DataFrame

    @classmethod
    def build(
        cls,
        cleaned_encounters: DataFrame,
        tables: TableFolder,
        as_of: date = DEFAULT_AS_OF,
    ) -> Star:
        """Build the star schema from cleaned encounters and the other source tables."""
        return cls(
            dim_dates=build_date_dimension(cleaned_encounters),
            dim_providers=build_provider_dimension(tables["providers"]),
            dim_patients=build_patient_dimension(tables["patients"], as_of),
            dim_diagnoses=tables["diagnoses"].select(
                "icd_code", "description", "category"
            ),
            dim_scribes=build_scribe_dimension(tables["scribes"]),
            fact_encounters=build_encounter_fact(
                cleaned_encounters, tables["providers"]
            ),
            fact_scribe_activity=build_activity_fact(tables["scribe_activity"]),
        )

    @classmethod
    def read(cls, exported_tables: TableFolder) -> Star:
        """Read a star schema written by the export job."""
        return cls(*(exported_tables[name] for name in cls._fields))


def build_date_dimension(encounters: DataFrame) -> DataFrame:
    """Return one row of calendar attributes per day, from the first encounter to the last."""
    encounter_dates = encounters.select(
        dates.truncate_to_day("encounter_date").alias("full_date")
    )
    day = F.col("full_date")
    return series.build_date_spine(encounter_dates, "full_date").select(
        dates.date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month_num"),
        dates.month_name(day).alias("month_name"),
        F.weekofyear(day).alias("week_of_year"),
        F.weekday(day).alias("day_of_week"),
        dates.day_name(day).alias("day_name"),
        dates.is_weekend(day).alias("is_weekend"),
        (F.dayofmonth(day) == 1).alias("is_month_start"),
        (day == F.last_day(day)).alias("is_month_end"),
    )


def build_provider_dimension(providers: DataFrame) -> DataFrame:
    """Select the provider attributes that reports group and filter by."""
    return providers.select("provider_id", "name", "specialty", "department")


def build_patient_dimension(
    patients: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return patients with their age (in 365.25-day years) and age group on the ``as_of`` date."""
    age = (F.datediff(F.lit(as_of), "date_of_birth") / 365.25).cast("int")
    return patients.withColumn("age", age).select(
        "patient_id",
        "name",
        "gender",
        "insurance_type",
        "age",
        labels.map_by_range("age", AGE_GROUPS).alias("age_group"),
        "city",
        "state",
    )


def build_scribe_dimension(scribes: DataFrame) -> DataFrame:
    """Return scribes with their experience tier."""
    tier = labels.map_by_range("experience_months", EXPERIENCE_TIERS).alias(
        "experience_tier"
    )
    return scribes.select("scribe_id", "name", "experience_months", "shift", tier)


def with_sla_flag(cleaned_encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Add ``specialty`` and ``sla_met``, which is false if turnaround is over target or unknown."""
    within_target = F.col(notes.TURNAROUND_COLUMN) <= notes.turnaround_target()
    return with_specialty(cleaned_encounters, providers).withColumn(
        "sla_met", within_target.eqNullSafe(True)
    )


def build_encounter_fact(
    cleaned_encounters: DataFrame, providers: DataFrame
) -> DataFrame:
    """Return one row per cleaned encounter, with its date key and SLA flag."""
    return with_sla_flag(cleaned_encounters, providers).select(
        "encounter_id",
        dates.date_key("encounter_date").alias("date_key"),
        "patient_id",
        "provider_id",
        *FACT_TEXT_COLUMNS,
        notes.TURNAROUND_COLUMN,
        notes.QUALITY_COLUMN,
        "sla_met",
    )


def build_activity_fact(activity: DataFrame) -> DataFrame:
    """Return every activity row, including duplicates, with its date key and duration."""
    duration_micros = dates.micros_between("start_time", "end_time")
    return activity.select(
        "activity_id",
        "encounter_id",
        "scribe_id",
        dates.date_key("start_time").alias("date_key"),
        exact.ratio(duration_micros, F.lit(dates.MICROS_PER_MINUTE), 1).alias(
            "duration_minutes"
        ),
        "edits_count",
        "quality_score",
    )


def with_month_key(fact: DataFrame) -> DataFrame:
    """Add the month partition key, a yyyymm integer derived from ``date_key``."""
    return fact.withColumn(MONTH_KEY, _to_month_key(F.col("date_key")))


def prune_by_date_range(
    fact: DataFrame, start_key: int | None, end_key: int | None
) -> DataFrame:
    """Keep rows with a null or in-range date key, using filters that allow file skipping."""
    start = F.lit(start_key).cast("int")
    end = F.lit(end_key).cast("int")
    ranges = {
        "date_key": (start, end),
        MONTH_KEY: (_to_month_key(start), _to_month_key(end)),
    }
    for name in ranges.keys() & fact.columns:
        fact = fact.where(F.col(name).between(*ranges[name]) | F.col(name).isNull())
    return fact


def _to_month_key(date_key: Column) -> Column:
    return (date_key / 100).cast("int")
