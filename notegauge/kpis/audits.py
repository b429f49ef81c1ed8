"""Quality audit metrics by finding category and by the scribes who wrote the audited notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.functions import exact, notes
from notegauge.operators.dimensions import with_specialty
from notegauge.operators.grouping import most_frequent
from notegauge.operators.joins import lookup
from notegauge.sources.scratch import materialize_if_large

# Finding categories with fewer audits than this are treated as one-off remarks and excluded.
MIN_AUDITS_PER_FINDING = 3


def compute_impact(
    audits: DataFrame, encounters: DataFrame, providers: DataFrame
) -> DataFrame:
    """Compute score changes and the most frequently affected specialty per finding category."""
    is_downgrade = notes.is_downgrade()
    findings = audits.groupBy("finding_category").agg(
        F.count("*").alias("audits_count"),
        exact.mean("original_score", 3).alias("avg_original_score"),
        exact.mean("revised_score", 3).alias("avg_revised_score"),
        exact.mean(_score_change(), 3).alias("avg_score_change"),
        exact.mean(F.greatest(-_score_change(), F.lit(0)), 3).alias(
            "avg_downgrade_amount"
        ),
        F.count_if(is_downgrade).alias("downgrades"),
        F.count_if(~is_downgrade).alias("upgrades_or_same"),
        exact.percent_of_rows(is_downgrade).alias("downgrade_rate_pct"),
    )
    frequent_findings = findings.where(F.col("audits_count") >= MIN_AUDITS_PER_FINDING)
    return frequent_findings.join(
        _get_most_affected_specialty(audits, encounters, providers),
        "finding_category",
        "left",
    )


def _get_most_affected_specialty(
    audits: DataFrame, encounters: DataFrame, providers: DataFrame
) -> DataFrame:
    categorized_audits = audits.select("encounter_id", "finding_category").dropna()
    encounter_providers = encounters.select("encounter_id", "provider_id")
    audited_encounters = lookup(
        categorized_audits, encounter_providers, "encounter_id", "inner"
    )
    provider_counts = materialize_if_large(
        audited_encounters.groupBy("finding_category", "provider_id").count()
    )
    specialty_counts = (
        with_specialty(provider_counts, providers, "inner")
        .groupBy("finding_category", "specialty")
        .agg(F.sum("count").alias("hits"))
    )
    most_affected = most_frequent("specialty", F.col("hits")).alias(
        "most_affected_specialty"
    )
    return specialty_counts.groupBy("finding_category").agg(most_affected)


def compute_scribe_outcomes(
    audits: DataFrame, activity: DataFrame, scribes: DataFrame
) -> DataFrame:
    """Compute audit metrics and the most frequent finding for the notes each scribe worked on.

    Both logs are deduplicated. Audits are pre-aggregated by note and finding before the join to
    scribes, which avoids a many-to-many row explosion on heavily audited notes.
    """
    scribe_notes = activity.select("scribe_id", "encounter_id").dropna().distinct()
    score_change = exact.to_fixed_point(_score_change()).alias("change")
    audit_changes = audits.select(
        "audit_id", "encounter_id", "finding_category", score_change
    )
    partial_aggs = {
        "audits": F.count("*"),
        "downgrades": F.count_if(F.col("change") < 0),
        "rescored": F.count("change"),
        "change": F.sum("change"),
    }
    per_note = (
        audit_changes.distinct()
        .groupBy("encounter_id", "finding_category")
        .agg(*[expr.alias(name) for name, expr in partial_aggs.items()])
    )

    merge_aggs = [F.sum(name).alias(name) for name in partial_aggs]
    scribe_notes = materialize_if_large(scribe_notes)
    audited_notes = lookup(
        scribe_notes, materialize_if_large(per_note), "encounter_id", "inner"
    )
    per_finding = audited_notes.groupBy("scribe_id", "finding_category").agg(
        *merge_aggs
    )
    finding_weight = F.when(
        F.col("finding_category").isNotNull(), F.col("audits")
    ).otherwise(0)
    per_scribe = per_finding.groupBy("scribe_id").agg(
        *merge_aggs,
        most_frequent("finding_category", finding_weight).alias("top_finding"),
    )

    note_counts = scribe_notes.groupBy("scribe_id").agg(F.count("*").alias("notes"))
    all_scribes = scribes.join(note_counts, "scribe_id", "left").join(
        per_scribe, "scribe_id", "left"
    )
    return all_scribes.fillna(0, ["notes", "audits", "downgrades"]).select(
        "scribe_id",
        "notes",
        "audits",
        "downgrades",
        F.try_divide("downgrades", "audits").alias("downgrade_ratio"),
        exact.from_fixed_point(F.try_divide("change", "rescored")).alias(
            "avg_score_change"
        ),
        "top_finding",
    )


def _score_change() -> Column:
    return F.col("revised_score") - F.col("original_score")
