"""Export cleaned encounters as a star schema for BI tools."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from notegauge.quality.cleaned_tables import CleanedTables
from notegauge.sources.tables import TableFolder
from notegauge.star import schema


def export_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaned_dir: str | None = None,
    file_format: str = "parquet",
    as_of: date = schema.DEFAULT_AS_OF,
    kpi_dir: str | None = None,
) -> DataFrame:
    """Write five dimension tables and two fact tables, and return the encounter fact table.

    Parquet fact tables are partitioned by ``month_key`` (yyyymm) to allow partition pruning.
    ``cleaned_dir`` points to cleaning job output to reuse. ``kpi_dir`` points to KPI job output for
    the same encounters; its daily series provides the date range without scanning the encounters.
    """
    tables = CleanedTables(spark, data_dir, cleaned_dir)
    cleaned_df = tables.visits_with_scores(*schema.FACT_TEXT_COLUMNS, specialty=True)
    star_schema = schema.Star.build(cleaned_df, tables, as_of)
    if kpi_dir:
        daily_df = TableFolder(spark, kpi_dir)["kpi_daily_trends"]
        encounter_dates_df = daily_df.withColumnRenamed("day", "encounter_date")
        star_schema = star_schema._replace(
            dim_dates=schema.build_date_dimension(encounter_dates_df)
        )
    partition_cols = dict.fromkeys(
        schema.FACTS if file_format == "parquet" else (), schema.MONTH_KEY
    )

    def prepare_table(name: str) -> DataFrame:
        df = getattr(star_schema, name)
        return schema.with_month_key(df) if name in partition_cols else df

    output = TableFolder.for_output(spark, output_dir, file_format)
    builders = {name: partial(prepare_table, name) for name in star_schema._fields}
    return output.write_all(builders, partition_cols)["fact_encounters"].drop(
        schema.MONTH_KEY
    )
