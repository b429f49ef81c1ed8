"""Referential integrity checks: orphan rows and references that deduplication would break."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.functions.notes import QUALITY_COLUMN, TURNAROUND_COLUMN
from notegauge.operators.grouping import unpivot_keys
from notegauge.operators.joins import lookup
from notegauge.quality.cleaning import VISIT_KEY, with_visit_day
from notegauge.sources.scratch import materialize_if_large

# Child table -> {foreign key: parent table}. The key column has the same name in both tables.
FOREIGN_KEYS = {
    "encounters": {"patient_id": "patients", "provider_id": "providers"},
    "scribe_activity": {"scribe_id": "scribes", "encounter_id": "encounters"},
    "quality_audit_log": {"encounter_id": "encounters"},
}


def find_unmatched_keys(
    df: DataFrame, parent: DataFrame, *key_columns: str
) -> DataFrame:
    """Return each key value with no match in ``parent``, including null, and its row ``count``."""
    # Counting the table's own id column lets all checks on a derived table reuse the same shuffle.
    counts = df.groupBy(*key_columns).agg(F.count(df.columns[0]).alias("count"))
    return counts.join(parent.select(*key_columns), list(key_columns), "left_anti")


def _find_unmatched_ids(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``find_unmatched_keys`` for all ``parents`` in one pass, by ``_id`` and ``_key_no``."""
    if len(parents) == 1:
        ((key, parent),) = parents.items()
        unmatched = find_unmatched_keys(df, parent, key)
        return unmatched.withColumnRenamed(key, "_id").withColumn("_key_no", F.lit(0))
    parent_ids = [
        parent.select(F.col(key).alias("_id"), F.lit(key_index).alias("_key_no"))
        for key_index, (key, parent) in enumerate(parents.items())
    ]
    child_ids = unpivot_keys(df, list(parents))
    return find_unmatched_keys(
        child_ids, reduce(DataFrame.union, parent_ids), "_id", "_key_no"
    )


def count_orphans(
    encounters: DataFrame,
    patients: DataFrame,
    providers: DataFrame,
    activity: DataFrame,
    prescriptions: DataFrame | None = None,
) -> DataFrame:
    """Count rows with no matching patient, provider or encounter, omitting checks that pass."""
    checks = [
        ("encounters", encounters, {"patient_id": patients, "provider_id": providers}),
        ("scribe_activity", activity, {"encounter_id": encounters}),
    ]
    if prescriptions is not None:
        prescription_parents = {"encounter_id": encounters, "patient_id": patients}
        checks.append(("prescriptions", prescriptions, prescription_parents))
    counts = [_count_table_orphans(*check) for check in checks]
    return reduce(DataFrame.union, counts).where(F.col("orphan_count") > 0)


def _count_table_orphans(
    table: str, df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    report_rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("column_name"),
            F.sum(F.when(F.col("_key_no") == key_index, F.col("count"))).alias(
                "orphan_count"
            ),
        )
        for key_index, key in enumerate(parents)
    ]
    totals = _find_unmatched_ids(df, parents).agg(F.array(*report_rows).alias("lines"))
    return totals.select(F.inline("lines"))


def find_orphan_rows(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct rows that violate a foreign key, with all columns and a ``faults`` array.

    ``parents`` maps each foreign key to its parent table; all keys must have the same type. The
    unmatched keys are computed first: there are usually few, so they can be broadcast to avoid
    shuffling the wide rows.
    """
    flagged, violations = df, []
    unmatched = materialize_if_large(_find_unmatched_ids(df, parents).drop("count"))
    for key_index, key in enumerate(parents):
        flag = f"_unknown_{key}"
        unmatched_for_key = unmatched.where(F.col("_key_no") == key_index)
        unknown_ids = unmatched_for_key.select(
            F.col("_id").alias(key), F.lit(True).alias(flag)
        )
        flagged = lookup(
            flagged, materialize_if_large(unknown_ids), key, skewed_like=df
        )
        reason = F.when(F.col(key).isNull(), "null").when(F.col(flag), "unknown")
        violation = F.struct(
            F.lit(key).alias("column_name"),
            F.col(key).alias("missing_id"),
            reason.alias("reason"),
        )
        violations.append(F.when(reason.isNotNull(), violation))
    orphans = flagged.where(F.coalesce(*violations).isNotNull()).distinct()
    return orphans.select(
        *df.columns, F.array_compact(F.array(*violations)).alias("faults")
    )


def list_foreign_key_violations(quarantined: Mapping[str, DataFrame]) -> DataFrame:
    """Explode each table's ``find_orphan_rows`` output into one row per violation."""
    violation_dfs = [
        df.select(
            F.lit(table).alias("table_name"),
            F.col(df.columns[0]).alias("row_id"),
            F.inline("faults"),
        )
        for table, df in quarantined.items()
    ]
    return reduce(DataFrame.union, violation_dfs)


def build_duplicate_map(
    encounters: DataFrame, activity: DataFrame, audits: DataFrame
) -> DataFrame:
    """Map each dropped duplicate to the kept encounter and count its activities and audits."""
    encounters = with_visit_day(encounters)
    visits = encounters.groupBy(*VISIT_KEY).agg(
        F.min("encounter_id").alias("kept_encounter_id"),
        F.count("*").alias("group_size"),
        F.min_by(QUALITY_COLUMN, "encounter_id").alias("kept_quality"),
        F.min_by(TURNAROUND_COLUMN, "encounter_id").alias("kept_turnaround"),
    )
    duplicate_groups = materialize_if_large(visits.where(F.col("group_size") > 1))
    group_members = lookup(
        encounters, duplicate_groups, VISIT_KEY, "inner", nulls_equal=True
    )
    dropped = group_members.where(F.col("encounter_id") != F.col("kept_encounter_id"))

    for child_df, key, count_column in (
        (activity, "activity_id", "activities"),
        (audits, "audit_id", "audits"),
    ):
        reference_counts = child_df.groupBy("encounter_id").agg(
            F.count_distinct(key).alias(count_column)
        )
        dropped = dropped.join(reference_counts, "encounter_id", "left")

    same_quality = F.col(QUALITY_COLUMN).eqNullSafe(F.col("kept_quality"))
    same_turnaround = F.col(TURNAROUND_COLUMN).eqNullSafe(F.col("kept_turnaround"))
    return dropped.fillna(0, ["activities", "audits"]).select(
        "encounter_id",
        "kept_encounter_id",
        "group_size",
        (~(same_quality & same_turnaround)).alias("scores_differ"),
        "activities",
        "audits",
    )
