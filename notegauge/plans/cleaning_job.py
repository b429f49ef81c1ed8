"""Clean raw encounters for use by downstream jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notegauge.quality import cleaning, integrity, profiling
from notegauge.quality.cleaned_tables import CLEANED_TABLE
from notegauge.sources import files
from notegauge.sources.schemas import DOCUMENTATION_TABLES
from notegauge.sources.tables import TableFolder, run_concurrently


def clean_encounters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write and return the cleaned encounters, partitioned by month, and write three reports.

    ``data_quality_audit`` profiles the tables before cleaning, ``cleaning_report`` has row counts
    for each step, and ``integrity_report`` counts orphaned foreign keys. Orphan rows are not dropped.
    """
    source = TableFolder(spark, data_dir)
    tables = {name: source[name] for name in DOCUMENTATION_TABLES}
    return write_cleaned(tables, TableFolder.for_output(spark, output_dir, file_format))


def write_cleaned(tables: Mapping[str, DataFrame], output: TableFolder) -> DataFrame:
    """Run the cleaning job on the given documentation tables and, if present, prescriptions."""
    tasks = {
        "audit": lambda: output.write(
            "data_quality_audit", profiling.profile_tables(tables)
        ),
        CLEANED_TABLE: lambda: _clean_and_report(tables, output),
    }
    return run_concurrently(output.spark, tasks)[CLEANED_TABLE]


def _clean_and_report(
    tables: Mapping[str, DataFrame], output: TableFolder
) -> DataFrame:
    dedup_result = cleaning.resolve_duplicates(tables["encounters"])
    deduplicated_df = dedup_result.kept()
    related_dfs = map(
        tables.get, ("patients", "providers", "scribe_activity", "prescriptions")
    )
    builders = {
        CLEANED_TABLE: lambda: cleaning.complete(deduplicated_df, tables["providers"]),
        "cleaning_report": lambda: cleaning.build_step_report(
            *dedup_result, also_kept=F.col("is_single")
        ),
    }
    cleaned_df = output.write_all(builders, partition_by={CLEANED_TABLE: "month"})[
        CLEANED_TABLE
    ]
    # Both DataFrames have the same keys. Avoid reading CSV back, which would require a full parse.
    key_source_df = deduplicated_df if output.file_format == "csv" else cleaned_df
    output.write(
        "integrity_report", integrity.count_orphans(key_source_df, *related_dfs)
    )
    files.mark_finished(output.spark, output.find(CLEANED_TABLE))
    return cleaned_df
