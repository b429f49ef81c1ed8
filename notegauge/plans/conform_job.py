"""Conform the five-file health-record export into typed tables with integer keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notegauge.conform import coding, people, raw_export, visits
from notegauge.quality.integrity import find_orphan_rows
from notegauge.sources.tables import TableFolder

# Maps each output table to its source table in the export.
_SOURCE_TABLES = {
    "patients": "source_patients",
    "providers": "source_providers",
    "encounters": "source_encounters",
    "prescriptions": "source_medications",
}


def stage_raw_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Stage a raw export, mapping its file and column names to the ``source_*`` tables.

    Set ``single_line`` if no field contains a line break, so that files can be split across tasks.
    """
    source = TableFolder(spark, data_dir, "csv", single_line)
    output = TableFolder.for_output(spark, output_dir)
    output.write_all(
        {name: partial(raw_export.read, source, name) for name in raw_export.HEADERS}
    )
    return reduce(DataFrame.union, map(output.row_count, raw_export.HEADERS))


def conform_source_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write patients, providers, encounters and prescriptions; return a row count reconciliation.

    All foreign keys in these tables resolve. Encounters with an unknown patient or provider go to
    ``rejected_encounters``, and medication rows with an unknown encounter or patient go to
    ``rejected_prescriptions``, each with the rejection reasons. Diagnosis codes come from the
    ``diagnoses`` table in the input folder; if it is missing, the standard code list is used and
    written to the output. In CSV output, the four table names are prefixed with ``raw_`` because
    their schemas differ from those of the warehouse files.
    """
    source = TableFolder(spark, data_dir)
    written_tables = write_conformed(
        source, TableFolder.for_output(spark, output_dir, file_format)
    )
    count_dfs = (
        _reconcile_row_counts(name, source[source_name], written_tables)
        for name, source_name in _SOURCE_TABLES.items()
    )
    return reduce(DataFrame.union, count_dfs)


def write_conformed(source: TableFolder, output: TableFolder) -> dict[str, DataFrame]:
    """Write the conformed tables and return them by name, along with the ``diagnoses`` used."""
    output.require_apart_from(source)
    written_tables = _write(
        output,
        patients=lambda: people.build_patients(source["source_patients"]),
        providers=lambda: people.providers(source["source_providers"]),
    )
    return written_tables | _write_visits(source, output, **written_tables)


def _write(
    output: TableFolder, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    tables_to_prefix = _SOURCE_TABLES if output.file_format == "csv" else ()
    builders_by_file = {
        f"raw_{name}" if name in tables_to_prefix else name: builder
        for name, builder in builders.items()
    }
    return dict(zip(builders, output.write_all(builders_by_file).values()))


def _write_visits(
    source: TableFolder, output: TableFolder, patients: DataFrame, providers: DataFrame
) -> dict[str, DataFrame]:
    source_encounters_df = source["source_encounters"]
    medications_df = source["source_medications"]
    encounters_df = visits.encounters(source_encounters_df, patients, providers)
    if "diagnoses" in source:
        diagnoses_df = source["diagnoses"]
    else:
        diagnoses_df = output.write(
            "diagnoses", coding.build_standard_diagnoses(source.spark)
        )

    def build_coded_encounters() -> DataFrame:
        codes_df = coding.assign_diagnosis_codes(
            source_encounters_df, source["source_conditions"], diagnoses_df
        )
        return encounters_df.join(codes_df, "encounter_uid").select(
            *encounters_df.columns, "diagnosis_code"
        )

    encounter_parents = {"patient_uid": patients, "provider_uid": providers}
    medication_parents = {"encounter_uid": encounters_df, "patient_uid": patients}
    written_tables = _write(
        output,
        encounters=build_coded_encounters,
        prescriptions=lambda: visits.build_prescriptions(
            medications_df, encounters_df, patients
        ),
        rejected_encounters=lambda: find_orphan_rows(
            source_encounters_df, encounter_parents
        ),
        rejected_prescriptions=lambda: find_orphan_rows(
            medications_df, medication_parents
        ),
    )
    return written_tables | {"diagnoses": diagnoses_df}


def _reconcile_row_counts(
    table_name: str, source_df: DataFrame, written_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count read, duplicate, rejected and written rows independently, so data loss is visible."""

    def count_rows(name: str) -> Column:
        return (
            written_tables[name].agg(F.count("*")).scalar()
            if name in written_tables
            else F.lit(0)
        )

    distinct_count = (
        F.count_distinct("encounter_uid")
        if table_name == "encounters"
        else F.count("*")
    )
    counts_df = source_df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("rows_read"),
        (F.count("*") - distinct_count).alias("rows_repeated"),
    )
    rejected_count = count_rows(f"rejected_{table_name}").cast("bigint")
    return counts_df.withColumns(
        {"rows_rejected": rejected_count, "rows_written": count_rows(table_name)}
    )
