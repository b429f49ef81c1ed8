"""Conform source patients and providers to tables with dense surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.conform.vocabulary import OTHER_SPECIALTY, SPECIALTIES
from notegauge.functions import dates, labels, text
from notegauge.operators.ordering import number_rows, top_n_rows

FIRST_PROVIDER_ID = 101


def build_patients(source_patients: DataFrame) -> DataFrame:
    """Number patients from 1 by uid, with a full name, parsed birth date and normalized gender."""
    normalized = source_patients.select(
        "patient_uid",
        F.concat(text.strip("first_name"), F.lit(" "), text.strip("last_name")).alias(
            "name"
        ),
        dates.parse_date("birthdate").alias("date_of_birth"),
        text.capitalize("gender").alias("gender"),
        F.col("zip").alias("zip_code"),
        "city",
        "state",
    )
    numbered = number_rows(normalized, ["patient_uid"], "patient_id")
    return numbered.rows.select("patient_id", *normalized.columns)


def providers(source_providers: DataFrame) -> DataFrame:
    """Number providers from 101, busiest first; derive specialty and department from free text."""
    rules = [(keyword, spec.name) for spec in SPECIALTIES for keyword in spec.keywords]
    departments = {
        spec.name: spec.department for spec in (*SPECIALTIES, OTHER_SPECIALTY)
    }
    specialty = labels.map_by_keyword(
        F.lower("specialty_text"), rules, OTHER_SPECIALTY.name
    )
    normalized = (
        _with_encounter_count(source_providers)
        .withColumn("specialty", specialty)
        .select(
            "provider_uid",
            F.concat(F.lit("Dr. "), text.strip("name")).alias("name"),
            "specialty",
            labels.map_by_value("specialty", departments).alias("department"),
            "encounter_count",
        )
    )
    numbered = number_rows(
        normalized, _order_by_volume_desc(), "provider_id", FIRST_PROVIDER_ID
    )
    return numbered.rows.select("provider_id", *normalized.columns)


def get_top_providers_by_volume(source_providers: DataFrame, n: int) -> DataFrame:
    """Return the uid and rank of the top ``n`` providers by reported encounter count."""
    ranked = top_n_rows(
        _with_encounter_count(source_providers),
        _order_by_volume_desc(),
        n,
        "provider_rank",
    )
    return ranked.select("provider_uid", "provider_rank")


def _with_encounter_count(source_providers: DataFrame) -> DataFrame:
    reported_count = F.coalesce(text.to_number("stated_encounters"), F.lit(0.0))
    return source_providers.withColumn("encounter_count", reported_count)


def _order_by_volume_desc() -> list[Column]:
    return [F.desc("encounter_count"), F.asc("provider_uid")]
