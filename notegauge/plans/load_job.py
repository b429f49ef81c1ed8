"""From a hand-over folder of CSV files to typed warehouse tables and the standing KPI queries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notegauge.kpis import queries as kpis
from notegauge.operators import bitmaps
from notegauge.sources import schemas
from notegauge.sources.schemas import WAREHOUSE_TABLES
from notegauge.sources.tables import TableFolder, run_concurrently

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

STANDING_QUERIES: tuple[Query, ...] = (
    kpis.monthly_executive_kpis,
    kpis.provider_scorecard,
    kpis.monthly_trend_alerts,
    kpis.scribe_leaderboard,
    kpis.specialty_calendar_pivot,
    kpis.provider_sla_compliance,
    kpis.longest_visit_gaps,
    kpis.daily_anomaly_flags,
    kpis.telehealth_adoption_trend,
    kpis.audit_impact,
)


def load_warehouse_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    queries: Sequence[Query] = STANDING_QUERIES,
    single_line: bool = False,
) -> DataFrame:
    """Load the eight declared tables, run the queries on them, and return a line per table.

    Every table replaces its earlier content; keys are not enforced and no row is dropped. A table
    without a file is skipped with a warning, and is then empty. Each query's result is stored under
    the query's name, and ``query_report`` lists its row count or its error. ``single_line``
    declares that no text holds a line break, so that many tasks can share a file.
    """
    handover = TableFolder(spark, data_dir, "csv", single_line)
    warehouse = TableFolder.for_output(spark, output_dir)
    warehouse.require_apart_from(handover)
    delivered = {name: handover[name] for name in WAREHOUSE_TABLES if name in handover}
    for name in WAREHOUSE_TABLES:
        if name not in delivered:
            log.warning("No file for table %s in %s; skipping it.", name, handover.path)
    loaded = replace_tables(warehouse, delivered)

    def load_report() -> DataFrame:
        lines = (
            _load_status_row(name, rows, name in delivered)
            for name, rows in loaded.items()
        )
        return reduce(DataFrame.union, lines)

    def query_report() -> DataFrame:
        outcomes = {
            query.__name__: partial(_run_query, query, warehouse) for query in queries
        }
        no_lines = _query_status_row(spark, "", None, None).limit(0)
        return reduce(
            DataFrame.union, run_concurrently(spark, outcomes).values(), no_lines
        ).coalesce(1)

    reports = warehouse.write_all(
        {"load_report": load_report, "query_report": query_report}
    )
    return reports["load_report"]


def replace_tables(
    warehouse: TableFolder, given: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write all eight tables as declared. Columns not given are null, tables not given empty."""

    def declared(table: str) -> DataFrame:
        rows = (
            given[table]
            if table in given
            else warehouse.spark.range(0, numPartitions=1)
        )
        values = {name: rows[name] for name in rows.columns}
        columns = schemas.COLUMNS[table].items()
        return rows.select(
            [values.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in columns]
        )

    return warehouse.write_all(
        {table: partial(declared, table) for table in WAREHOUSE_TABLES}
    )


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run your own Spark SQL on a folder's tables, which become temporary views of their names."""
    tables = TableFolder(spark, data_dir)
    for name in tables.names():
        tables[name].createOrReplaceTempView(f"`{name}`")
    return spark.sql(statement)


def _run_query(query: Query, warehouse: TableFolder) -> DataFrame:
    """Store the query's result and describe the outcome. One failure must not stop the others."""
    name = query.__name__
    row_count = None
    error = None
    try:
        row_count = warehouse.write(
            name, query(warehouse.spark, warehouse.path)
        ).count()
        log.info("Query %s gave %d rows.", name, row_count)
    except Exception as failure:
        log.exception("Query %s failed.", name)
        error = f"{type(failure).__name__}: {failure}"
        warehouse.retire(name)
    return _query_status_row(warehouse.spark, name, row_count, error)


def _query_status_row(
    spark: SparkSession, name: str, rows: int | None, error: str | None
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.lit(name).alias("query_name"),
        F.lit("failed" if error else "done").alias("status"),
        F.lit(rows).cast("bigint").alias("row_count"),
        F.lit(error).cast("string").alias("error"),
    )


def _load_status_row(table: str, rows: DataFrame, delivered: bool) -> DataFrame:
    blocks = bitmaps.group_by_block(rows, rows.columns[0]).agg(
        F.count("*").alias("row_count"),
        bitmaps.count_distinct_in_block().alias("distinct_keys"),
        sum(F.count("*") - F.count(name) for name in rows.columns).alias("null_cells"),
    )
    return blocks.agg(
        F.lit(table).alias("table_name"),
        F.lit("loaded" if delivered else "skipped").alias("status"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in blocks.columns[1:]),
    )
