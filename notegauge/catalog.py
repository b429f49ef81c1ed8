"""Registry of jobs and queries. Each takes a session and a directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from itertools import chain
from types import ModuleType

from pyspark.sql import DataFrame

from notegauge.conform import queries as conform
from notegauge.dashboard import queries as dashboard
from notegauge.kpis import queries as kpis
from notegauge.models import queries as models
from notegauge.plans.cleaning_job import clean_encounters
from notegauge.plans.conform_job import conform_source_export, stage_raw_export
from notegauge.plans.dashboard_job import publish_dashboard_tabs
from notegauge.plans.export_job import export_star_schema
from notegauge.plans.full_run import run_all_stages
from notegauge.plans.handover_job import publish_csv_handover
from notegauge.plans.intake_job import load_source_export
from notegauge.plans.kpi_job import publish_kpi_tables
from notegauge.plans.load_job import load_warehouse_tables, run_sql
from notegauge.plans.report_job import publish_report_sheets, report_findings_sheet
from notegauge.plans.statistics_job import statistical_findings
from notegauge.quality import queries as quality
from notegauge.star import queries as star
from notegauge.stats import queries as stats
from notegauge.streaming import queries as streaming

Command = Callable[..., DataFrame]


def public_functions(module: ModuleType) -> list[Command]:
    """Return the public functions defined in the module, excluding imported ones."""
    return [
        member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    ]


_JOBS = (
    stage_raw_export,
    conform_source_export,
    clean_encounters,
    publish_kpi_tables,
    statistical_findings,
    publish_report_sheets,
    export_star_schema,
    load_warehouse_tables,
    run_all_stages,
    load_source_export,
    publish_csv_handover,
    publish_dashboard_tabs,
    report_findings_sheet,
    run_sql,
)
_QUERY_MODULES = (conform, quality, kpis, dashboard, stats, models, star, streaming)

COMMANDS: dict[str, Command] = {
    command.__name__: command
    for command in chain(_JOBS, *map(public_functions, _QUERY_MODULES))
}
