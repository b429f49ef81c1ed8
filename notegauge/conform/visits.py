"""Join source visits and medications to the conformed patients and providers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.conform import people, vocabulary
from notegauge.functions import dates, labels, notes
from notegauge.operators.joins import lookup
from notegauge.operators.ordering import number_rows, top_n_rows

FIRST_ENCOUNTER_ID = 1001

# Maximum length of the prescription table's name column, in code points.
MEDICATION_NAME_WIDTH = 80


def with_utc_start(source_encounters: DataFrame) -> DataFrame:
    """Add ``started_at``, the visit's start time in UTC, or null if it cannot be parsed."""
    other_columns = source_encounters.drop("encounter_uid", "start_text").columns
    started_at = dates.parse_utc("start_text").alias("started_at")
    return source_encounters.select(
        "encounter_uid", "start_text", started_at, *other_columns
    )


def encounters(
    source_encounters: DataFrame, patients: DataFrame, providers: DataFrame
) -> DataFrame:
    """Deduplicate visits of conformed patients and providers; number from 1001, latest first."""
    is_telehealth = F.lower("encounter_class").isin(*vocabulary.TELEHEALTH_CLASSES)
    procedure_code = labels.map_by_value(
        "encounter_class", vocabulary.PROCEDURE_CODES, vocabulary.DEFAULT_PROCEDURE_CODE
    )
    visits = source_encounters.select(
        *_visit_key_columns(),
        F.when(is_telehealth, notes.TELEHEALTH)
        .otherwise(notes.IN_PERSON)
        .alias("encounter_type"),
        procedure_code.alias("procedure_code"),
    )
    for entity, dimension in (("patient", patients), ("provider", providers)):
        ids = dimension.select(f"{entity}_uid", f"{entity}_id")
        visits = lookup(
            visits, ids, f"{entity}_uid", "inner", skewed_like=source_encounters
        )

    deduplicated = visits.select(
        "encounter_uid",
        "patient_id",
        "provider_id",
        "encounter_date",
        "encounter_type",
        "procedure_code",
    ).distinct()
    numbered = number_rows(
        deduplicated, _order_by_date_desc(), "encounter_id", FIRST_ENCOUNTER_ID
    )
    return numbered.rows.select("encounter_id", *deduplicated.columns)


def build_prescriptions(
    source_medications: DataFrame, encounters: DataFrame, patients: DataFrame
) -> DataFrame:
    """Build prescriptions from the medications of conformed encounters, numbered in source order.

    Rows with no matching patient are dropped after numbering, so they leave gaps in the ids.
    """
    medications = source_medications.select(
        "line_no",
        "encounter_uid",
        "patient_uid",
        F.substring("description", 1, MEDICATION_NAME_WIDTH).alias("medication_name"),
        dates.truncate_to_day(dates.parse_utc("start_text")).alias("prescribed_date"),
    )
    encounter_ids = encounters.select("encounter_uid", "encounter_id")
    patient_ids = patients.select("patient_uid", "patient_id")
    joined = lookup(medications, encounter_ids, "encounter_uid", "inner").drop(
        "encounter_uid"
    )
    joined = lookup(joined, patient_ids, "patient_uid", skewed_like=medications).drop(
        "patient_uid"
    )
    numbered = number_rows(joined, ["line_no"], "prescription_id")
    return numbered.rows.where(F.col("patient_id").isNotNull()).select(
        "prescription_id",
        "encounter_id",
        "patient_id",
        "medication_name",
        F.lit(vocabulary.DEFAULT_DOSAGE).alias("dosage"),
        "prescribed_date",
    )


def extract_recent_visits(
    source_encounters: DataFrame,
    source_patients: DataFrame,
    source_providers: DataFrame,
    provider_count: int,
    visit_count: int,
) -> DataFrame:
    """Return the latest ``visit_count`` visits to the highest-volume providers.

    Visits with no date or no matching patient are excluded.
    """
    top_providers = people.get_top_providers_by_volume(source_providers, provider_count)
    visits = lookup(source_encounters, top_providers, "provider_uid", "inner")
    dated = (
        visits.select(*_visit_key_columns(), "provider_rank")
        .distinct()
        .where(notes.has_encounter_date())
    )
    patient_uids = source_patients.select("patient_uid")
    matched = lookup(dated, patient_uids, "patient_uid", "inner", skewed_like=visits)
    return top_n_rows(
        matched.select(*dated.columns),
        _order_by_date_desc(),
        visit_count,
        "recency_rank",
    )


def _visit_key_columns() -> list[Column]:
    uids = [F.col(name) for name in ("encounter_uid", "patient_uid", "provider_uid")]
    return [*uids, dates.parse_utc("start_text").alias("encounter_date")]


def _order_by_date_desc() -> list[Column]:
    return [F.desc_nulls_last("encounter_date"), F.asc("encounter_uid")]
