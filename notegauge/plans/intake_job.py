"""Ingest the health-record export end to end into loaded and cleaned warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notegauge.functions import dates, notes
from notegauge.operators.dimensions import with_chronic_flag, with_specialty
from notegauge.plans.cleaning_job import write_cleaned
from notegauge.plans.conform_job import write_conformed
from notegauge.plans.load_job import replace_tables
from notegauge.sources import files
from notegauge.sources.tables import TableFolder


def load_source_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform, load and clean an export, and return encounter counts by month and specialty.

    The three steps write to the subfolders ``conformed``, ``warehouse`` and ``cleaning``. Data the
    export lacks (note scores, scribes and audits) is left null or empty. Prescriptions whose
    encounter is dropped during cleaning are counted as orphaned but remain in their table.
    """
    output_dir = TableFolder.for_output(spark, output_dir).path
    conformed_output, warehouse, cleaning_output = (
        TableFolder(spark, files.join_path(output_dir, step))
        for step in ("conformed", "warehouse", "cleaning")
    )
    source = TableFolder(spark, data_dir)
    warehouse.require_apart_from(source)
    loaded_tables = replace_tables(warehouse, write_conformed(source, conformed_output))
    return _summarize_intake(
        loaded_tables, write_cleaned(loaded_tables, cleaning_output)
    )


def _summarize_intake(
    loaded_tables: Mapping[str, DataFrame], cleaned_df: DataFrame
) -> DataFrame:
    enriched_df = with_chronic_flag(
        loaded_tables["encounters"], loaded_tables["diagnoses"]
    )
    enriched_df = with_specialty(
        enriched_df, loaded_tables["providers"], skewed_like=loaded_tables["encounters"]
    )
    retained_ids_df = cleaned_df.select("encounter_id", F.lit(True).alias("kept"))
    order_counts_df = (
        loaded_tables["prescriptions"]
        .groupBy("encounter_id")
        .agg(F.count("*").alias("orders"))
    )
    encounters_df = enriched_df.join(retained_ids_df, "encounter_id", "left").join(
        order_counts_df, "encounter_id", "left"
    )

    is_retained = F.col("kept")
    month = dates.month_label("encounter_date").alias("month")
    grouped = encounters_df.fillna({"kept": False, "orders": 0}).groupBy(
        month, "specialty"
    )
    return grouped.agg(
        F.count("*").alias("loaded_encounters"),
        F.count_if(is_retained).alias("kept_encounters"),
        F.count_if(is_retained & notes.is_telehealth()).alias("telehealth_encounters"),
        F.count_if(is_retained & F.col("is_chronic")).alias("chronic_encounters"),
        F.count_distinct(F.when(is_retained, F.col("patient_id"))).alias(
            "unique_patients"
        ),
        F.sum("orders").alias("prescriptions"),
        F.sum(F.when(is_retained, 0).otherwise(F.col("orders"))).alias(
            "orphaned_prescriptions"
        ),
    )
