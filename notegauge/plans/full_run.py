"""Run all seven jobs in order, with support for resuming an interrupted run."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from notegauge.plans.cleaning_job import clean_encounters
from notegauge.plans.conform_job import conform_source_export
from notegauge.plans.export_job import export_star_schema
from notegauge.plans.kpi_job import publish_kpi_tables
from notegauge.plans.load_job import load_warehouse_tables
from notegauge.plans.report_job import publish_report_sheets
from notegauge.plans.statistics_job import statistical_findings
from notegauge.sources import files, schemas
from notegauge.sources.scratch import intermediates_discarded
from notegauge.sources.tables import TableFolder
from notegauge.star.schema import Star

log = logging.getLogger(__name__)

PROGRESS_FILE = "progress.json"

# Tables published by a run, keyed by the job that writes them.
PUBLISHED_TABLES = {
    "cleaning": ("cleaned_encounters", "cleaning_report"),
    "kpis": (
        "kpi_monthly",
        "kpi_provider_scorecard",
        "kpi_scribe_leaderboard",
        "kpi_daily_trends",
    ),
    "statistics": ("statistical_findings",),
    "star": Star._fields,
}


def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run each job into a subfolder named after it, and return the published tables' row counts.

    ``progress.json`` in the output folder records completed jobs and their durations in seconds.
    If a run is interrupted, the next run resumes from there, provided the input is unchanged. After
    a complete run, the next one starts from the beginning.
    """
    output_dir = TableFolder.for_output(spark, output_dir).path
    jobs = _jobs(output_dir)
    progress_path = files.join_path(output_dir, PROGRESS_FILE)
    inputs = _input_fingerprints(spark, data_dir)
    job_durations = _load_completed_jobs(spark, progress_path, inputs)
    if job_durations.keys() == jobs.keys():
        job_durations = {}

    def record_progress() -> None:
        progress = {
            "inputs": inputs,
            "seconds": job_durations,
            "total_seconds": sum(job_durations.values()),
        }
        files.write_text(spark, progress_path, json.dumps(progress, indent=2))

    record_progress()
    for name, job in jobs.items():
        if name in job_durations:
            log.info("Job %s finished in an earlier run.", name)
            continue
        start_time = time.monotonic()
        with intermediates_discarded(spark):
            job(spark, data_dir, files.join_path(output_dir, name))
        job_durations[name] = round(time.monotonic() - start_time, 1)
        record_progress()
        log.info("Job %s took %.1f s.", name, job_durations[name])
    log.info(
        "All jobs took %.1f s; their output is in %s.",
        sum(job_durations.values()),
        output_dir,
    )
    return _published_sizes(spark, output_dir)


def _jobs(output_dir: str) -> dict[str, Callable[[SparkSession, str, str], DataFrame]]:
    cleaned_dir, kpi_dir = (
        files.join_path(output_dir, name) for name in ("cleaning", "kpis")
    )
    upstream_dirs = {"cleaned_dir": cleaned_dir, "kpi_dir": kpi_dir}
    statistics_dir = files.join_path(output_dir, "statistics")
    return {
        "conformed": conform_source_export,
        "cleaning": clean_encounters,
        "kpis": partial(publish_kpi_tables, cleaned_dir=cleaned_dir),
        "statistics": partial(statistical_findings, **upstream_dirs),
        "report": partial(
            publish_report_sheets, **upstream_dirs, statistics_dir=statistics_dir
        ),
        "star": partial(export_star_schema, **upstream_dirs),
        "warehouse": load_warehouse_tables,
    }


def _input_fingerprints(spark: SparkSession, data_dir: str) -> dict[str, str]:
    paths = map(TableFolder(spark, data_dir).find, schemas.COLUMNS)
    return {path: files.fingerprint(spark, path) for path in paths if path}


def _load_completed_jobs(
    spark: SparkSession, path: str, inputs: dict[str, str]
) -> dict[str, float]:
    """Return durations of jobs already completed on this input. A corrupt file is ignored."""
    try:
        progress = (
            json.loads(files.read_text(spark, path))
            if files.exists(spark, path)
            else {}
        )
    except ValueError:
        return {}
    return progress["seconds"] if progress.get("inputs") == inputs else {}


def _published_sizes(spark: SparkSession, output_dir: str) -> DataFrame:
    count_dfs = []
    for job_name, table_names in PUBLISHED_TABLES.items():
        job_output = TableFolder(spark, files.join_path(output_dir, job_name))
        count_dfs += [job_output.row_count(name) for name in table_names]
    return reduce(DataFrame.union, count_dfs).withColumnRenamed(
        "table_name", "output_name"
    )
