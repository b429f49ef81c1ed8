"""Data-quality queries over a folder of tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from notegauge.functions.notes import SCORE_COLUMNS
from notegauge.quality import cleaning, defects, integrity, profiling
from notegauge.quality.cleaned_tables import CleanedTables
from notegauge.quality.incremental import CleanedEncounterStore
from notegauge.sources.keyed_table import DEFAULT_BUCKETS
from notegauge.sources.schemas import DOCUMENTATION_TABLES
from notegauge.sources.tables import TableFolder


def audit_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls per column and exact duplicates in each documentation table."""
    tables = TableFolder(spark, data_dir)
    return profiling.profile_tables(
        {name: tables[name] for name in DOCUMENTATION_TABLES}
    )


def declared_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the primary key, not-null, allowed-value and range constraints."""
    tables = TableFolder(spark, data_dir)
    return profiling.count_rule_violations(
        {name: tables[name] for name in DOCUMENTATION_TABLES}
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning step changes or removes."""
    encounters = TableFolder(spark, data_dir)["encounters"]
    return cleaning.build_step_report(
        encounters, cleaning.select_deduplicated_visits(encounters, *SCORE_COLUMNS)
    )


def cleaning_impact_by_month(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Compare monthly volume, telehealth count, quality and turnaround before and after cleaning."""
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    cleaned = tables.visits_with_scores("encounter_type")
    return cleaning.impact_by_month(tables["encounters"], cleaned)


def referential_integrity_report(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Count the encounters and scribe activities with unmatched foreign keys after cleaning.

    Null keys and references to dropped duplicates count as unmatched. Valid data returns no rows.
    """
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    return integrity.count_orphans(
        tables.visits(),
        tables["patients"],
        tables["providers"],
        tables["scribe_activity"],
    )


def duplicate_encounter_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each dropped duplicate to the kept encounter and count its orphaned activities and audits."""
    tables = TableFolder(spark, data_dir)
    return integrity.build_duplicate_map(
        tables["encounters"], tables["scribe_activity"], tables["quality_audit_log"]
    )


def quarantine_orphan_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy rows that violate a foreign key to ``quarantine_<table>`` and return the violations.

    Each violation's reason is 'null' or 'unknown'. The input is not modified, and quarantining does
    not cascade to rows that reference a quarantined row.
    """
    tables = TableFolder(spark, data_dir)

    def find_orphans(table: str) -> DataFrame:
        parents = {
            key: tables[parent] for key, parent in integrity.FOREIGN_KEYS[table].items()
        }
        return integrity.find_orphan_rows(tables[table], parents)

    outputs = TableFolder.for_output(spark, output_dir).write_all(
        {
            f"quarantine_{table}": partial(find_orphans, table)
            for table in integrity.FOREIGN_KEYS
        }
    )
    return integrity.list_foreign_key_violations(
        dict(zip(integrity.FOREIGN_KEYS, outputs.values()))
    )


def inject_test_defects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Write ``damaged_encounters``, with known defects, alongside ``baseline_encounters``.

    Quality is nulled in 3% of rows, turnaround is nulled in 2% and the encounter type is lowercased
    in 1%. Five rows are duplicated and three get invalid turnarounds. The output is used to test
    the cleaning job.
    """
    encounters = TableFolder(spark, data_dir)["encounters"]
    outputs = TableFolder.for_output(spark, output_dir).write_all(
        {
            "damaged_encounters": lambda: defects.inject_defects(encounters, seed),
            "baseline_encounters": lambda: encounters,
        }
    )
    return outputs["damaged_encounters"]


def cleaning_round_trip(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Measure how well cleaning corrects each defect from ``inject_test_defects``.

    No defects should remain. The error measures the accuracy lost to median imputation.
    """
    tables = TableFolder(spark, data_dir)
    return defects.evaluate_recovery(tables["encounters"], tables["providers"], seed)


def apply_delivery(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    static_dir: str | None = None,
    compact: bool = False,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Upsert one batch of encounters into the stored cleaned table and return that table.

    Providers are read from ``static_dir``, which defaults to ``data_dir``.
    """
    store = CleanedEncounterStore(spark, store_dir, buckets)
    providers = TableFolder(spark, static_dir or data_dir)["providers"]
    store.apply(TableFolder(spark, data_dir)["encounters"], providers)
    if compact:
        store.compact()
    return store.read()
