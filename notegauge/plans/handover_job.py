"""Export the outputs of the first four jobs as CSV, with control totals for reconciliation."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notegauge.functions import dates
from notegauge.plans.cleaning_job import clean_encounters
from notegauge.plans.conform_job import conform_source_export
from notegauge.plans.kpi_job import publish_kpi_tables
from notegauge.plans.statistics_job import statistical_findings
from notegauge.quality.cleaned_tables import CLEANED_TABLE
from notegauge.sources import files
from notegauge.sources.scratch import new_intermediate_path, intermediates_discarded
from notegauge.sources.tables import TableFolder, run_concurrently

OUTPUT_TABLES = (
    "raw_patients",
    "raw_providers",
    "raw_encounters",
    "raw_prescriptions",
    "cleaned_encounters",
    "cleaning_report",
    "kpi_monthly",
    "kpi_provider_scorecard",
    "kpi_scribe_leaderboard",
    "kpi_daily_trends",
    "statistical_findings",
)

# Human-readable text, excluded from control totals because its wording may change.
_FREE_TEXT_COLUMNS = ("detail", "interpretation")


def publish_csv_handover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the conformed, cleaned, KPI and statistics tables as CSV; return ``control_totals``.

    Totals are computed by reading the files back. Each column gets a row count, a null count and a
    sum of magnitudes: the absolute value for numbers, the length for strings, 1 for true, and the
    days from the Unix epoch for dates and timestamps. The jobs' auxiliary reports are written to
    the same folder.
    """
    output = TableFolder.for_output(spark, output_dir, "csv")
    output.require_apart_from(TableFolder(spark, data_dir))
    job_args = (spark, data_dir, output.path)

    def run_analysis_jobs() -> DataFrame:
        clean_encounters(*job_args, file_format="csv")
        staging = _read_back_cleaned(output)
        job_kwargs = {"cleaned_dir": staging.path, "file_format": "csv"}
        publish_kpi_tables(*job_args, **job_kwargs)
        statistical_findings(*job_args, **job_kwargs, kpi_dir=output.path)
        return staging[CLEANED_TABLE]

    run_conform_job = partial(conform_source_export, *job_args, file_format="csv")
    with intermediates_discarded(spark):
        cleaned_df = run_concurrently(
            spark, {"conform": run_conform_job, "analyse": run_analysis_jobs}
        )["analyse"]
        written_tables = {
            name: cleaned_df if name == CLEANED_TABLE else output[name]
            for name in OUTPUT_TABLES
        }
        totals_dfs = (
            control_totals(name, df.drop(*_FREE_TEXT_COLUMNS))
            for name, df in written_tables.items()
        )
        return output.write(
            "control_totals", reduce(DataFrame.union, totals_dfs).repartition(1)
        )


def _read_back_cleaned(output: TableFolder) -> TableFolder:
    """Stage the cleaned CSV as Parquet, so it is parsed once and readers can prune columns."""
    staging = TableFolder(output.spark, new_intermediate_path(output.spark))
    staging.write(CLEANED_TABLE, output[CLEANED_TABLE])
    files.mark_finished(output.spark, staging.find(CLEANED_TABLE))
    return staging


def control_totals(output_name: str, df: DataFrame) -> DataFrame:
    """Return one row of control totals per column, computed in a single pass."""
    column_totals = [
        F.struct(
            F.lit(output_name).alias("output_name"),
            F.lit(col_name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(col_name)).alias("null_count"),
            F.zeroifnull(
                F.sum(F.abs(_control_value(col_name, dtype).cast("double")))
            ).alias("control_total"),
        )
        for col_name, dtype in df.dtypes
    ]
    return df.agg(F.array(*column_totals).alias("lines")).select(F.inline("lines"))


def _control_value(col_name: str, dtype: str) -> Column:
    if dtype == "timestamp_ntz":
        return dates.micros_between(dates.epoch(), col_name) / dates.MICROS_PER_DAY
    return {"string": F.length, "date": F.unix_date}.get(dtype, F.col)(col_name)
