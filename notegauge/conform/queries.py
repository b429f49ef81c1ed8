"""Conforming queries over a directory that contains the export's ``source_*`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notegauge.conform import coding, people, visits, workflow
from notegauge.sources.tables import TableFolder, run_concurrently


def read_source_encounters(
    spark: SparkSession, data_dir: str, single_line: bool = False
) -> DataFrame:
    """Read source visits from CSV or Parquet, preserving their text and adding a UTC start time.

    Set ``single_line`` if no field contains a line break, so files can be split across tasks.
    """
    export = TableFolder(spark, data_dir, single_line=single_line)
    return visits.with_utc_start(export["source_encounters"])


def conform_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform source patients with dense surrogate keys, full names and parsed birth dates."""
    return people.build_patients(TableFolder(spark, data_dir)["source_patients"])


def conform_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform source providers, keyed in order of reported volume, with specialty and department."""
    return people.providers(TableFolder(spark, data_dir)["source_providers"])


def conform_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform source visits with surrogate keys, UTC times, visit type and procedure code.

    Visits with no matching patient or provider are dropped.
    """
    source_encounters = TableFolder(spark, data_dir)["source_encounters"]
    return visits.encounters(
        source_encounters, **_conform_patients_and_providers(spark, data_dir)
    )


def conform_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build prescriptions by joining source medications to conformed encounters and patients."""
    tables = TableFolder(spark, data_dir)
    conformed = _conform_patients_and_providers(spark, data_dir)
    encounters = visits.encounters(tables["source_encounters"], **conformed)
    return visits.build_prescriptions(
        tables["source_medications"], encounters, conformed["patients"]
    )


def code_encounter_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a diagnosis code to each source visit by keyword matching.

    The text searched is the visit's last condition, falling back to its reason, then its
    description. The first matching diagnosis in the code list is used; the default is Z00.
    """
    tables = TableFolder(spark, data_dir)
    return coding.assign_diagnosis_codes(
        tables["source_encounters"], tables["source_conditions"], tables["diagnoses"]
    )


def condition_code_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered list of the export's condition codes, each with its first description."""
    return coding.extract_condition_codes(
        TableFolder(spark, data_dir)["source_conditions"]
    )


def recent_encounter_extract(
    spark: SparkSession,
    data_dir: str,
    provider_count: int = 20,
    visit_count: int = 1500,
) -> DataFrame:
    """Extract the latest visits of the highest-volume providers."""
    tables = TableFolder(spark, data_dir)
    sources = (
        tables[f"source_{name}"] for name in ("encounters", "patients", "providers")
    )
    return visits.extract_recent_visits(*sources, provider_count, visit_count)


def assign_scribes_round_robin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign finished encounters to scribes round-robin to balance their workload."""
    tables = TableFolder(spark, data_dir)
    return workflow.assign_round_robin(tables["encounters"], tables["scribes"])


def draw_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 150, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample of finished notes for a quality audit.

    Sampling is uniform, and the same seed selects the same notes regardless of the table's row
    order or file layout.
    """
    return workflow.sample_notes_for_audit(
        TableFolder(spark, data_dir)["encounters"], size, seed
    )


def _conform_patients_and_providers(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return run_concurrently(
        spark,
        {
            "patients": lambda: conform_patients(spark, data_dir),
            "providers": lambda: conform_providers(spark, data_dir),
        },
    )
