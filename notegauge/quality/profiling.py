"""Table profiling: null counts, duplicate rows and constraint violations."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from notegauge.functions import exact, notes
from notegauge.operators import bitmaps
from notegauge.operators.joins import lookup
from notegauge.sources.scratch import is_broadcastable, materialize

# Column constraints per table. They are not enforced on load, so they are checked here.
REQUIRED_COLUMNS = {"patients": ("name",), "providers": ("name",), "scribes": ("name",)}
VALID_RANGES = {"encounters": {notes.QUALITY_COLUMN: (0, 1)}}
ALLOWED_VALUES = {
    "patients": {
        "gender": ("Male", "Female"),
        "insurance_type": ("Private", "Medicare", "Medicaid", "Uninsured"),
    },
    "scribes": {"shift": ("Morning", "Afternoon", "Evening")},
    "diagnoses": {"category": ("Chronic", "Acute", "Preventive")},
    "encounters": {
        "encounter_type": (notes.IN_PERSON, notes.TELEHEALTH),
        "notes_status": ("Draft", "Completed", "Reviewed", "Pending"),
    },
}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null counts per table and column, along with each table's row and duplicate counts."""
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    group_counts = _group_duplicate_rows(df).agg(
        F.count("*").alias("_rows"),
        *(F.count_if(F.col(name).isNull()).alias(name) for name in df.columns),
    )
    null_counts = {name: F.zeroifnull(F.sum(name)) for name in df.columns}
    column_stats = [
        F.struct(F.lit(name).alias("column_name"), count.alias("null_count"))
        for name, count in null_counts.items()
    ]
    duplicate_count = F.when(F.col("_content").isNotNull(), F.col("_rows") - 1)
    totals = group_counts.agg(
        F.zeroifnull(F.sum("_rows")).alias("total_rows"),
        sum(null_counts.values()).alias("total_nulls"),
        F.zeroifnull(F.sum(duplicate_count)).alias("duplicate_rows"),
        F.array(*column_stats).alias("columns"),
    )
    return totals.select("*", F.inline("columns")).select(
        F.lit(table).alias("table_name"),
        "column_name",
        "total_rows",
        "null_count",
        exact.percent("null_count", "total_rows").alias("null_pct"),
        "total_nulls",
        "duplicate_rows",
    )


def _group_duplicate_rows(df: DataFrame) -> GroupedData:
    """Group identical rows by ``_content``, a struct of all columns.

    For a large table, only rows with a candidate duplicate key are compared. All other rows form
    one group with a null ``_content``, so that they are counted in the same pass.
    """
    row_struct = F.struct(*df.columns)
    if not is_broadcastable(df):
        key = df.columns[0]
        candidate_keys = materialize(bitmaps.find_candidate_duplicate_keys(df, key))
        df = lookup(
            df, candidate_keys.withColumn("_shared", F.lit(True)), key, nulls_equal=True
        )
        row_struct = F.when(F.col("_shared"), row_struct)
    return df.groupBy(row_struct.alias("_content"))


def count_rule_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each declared constraint, in a single pass per table."""
    return reduce(
        DataFrame.union,
        (_count_table_violations(name, df) for name, df in tables.items()),
    )


def _count_table_violations(table: str, df: DataFrame) -> DataFrame:
    primary_key = df.columns[0]
    checks = [
        (primary_key, "primary_key", F.count("*") - F.count_distinct(primary_key))
    ]
    for name in REQUIRED_COLUMNS.get(table, ()):
        checks.append((name, "not_null", F.count_if(F.col(name).isNull())))
    for name, bounds in VALID_RANGES.get(table, {}).items():
        checks.append((name, "range", F.count_if(~F.col(name).between(*bounds))))
    for name, values in ALLOWED_VALUES.get(table, {}).items():
        checks.append((name, "domain", F.count_if(~F.col(name).isin(*values))))
    report_rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(rule).alias("rule"),
            violations.alias("violations"),
        )
        for name, rule, violations in checks
    ]
    return df.agg(F.array(*report_rows).alias("lines")).select(F.inline("lines"))
