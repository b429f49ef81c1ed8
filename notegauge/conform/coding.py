"""Assign diagnosis codes to source visits and extract the export's distinct condition codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notegauge.conform.vocabulary import DEFAULT_DIAGNOSIS_CODE, STANDARD_DIAGNOSES
from notegauge.operators.joins import lookup
from notegauge.operators.keywords import KeywordMatcher
from notegauge.operators.ordering import number_rows
from notegauge.sources import schemas


def build_standard_diagnoses(spark: SparkSession) -> DataFrame:
    """Build the ``diagnoses`` table from the standard code list."""
    entries = [
        F.struct(F.lit(diagnosis_id).cast("bigint"), *map(F.lit, entry))
        for diagnosis_id, entry in enumerate(STANDARD_DIAGNOSES, start=1)
    ]
    diagnoses = spark.range(1, numPartitions=1).select(F.inline(F.array(*entries)))
    return diagnoses.toDF(*schemas.COLUMNS["diagnoses"])


def assign_diagnosis_codes(
    source_encounters: DataFrame, source_conditions: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Code each visit from its last condition, falling back to its reason, then its description.

    The code comes from the first diagnosis whose description occurs in the text. Matching runs
    map-side, so only the match results are shuffled, never the free text.
    """
    matcher = KeywordMatcher(diagnoses, keyword="description", priority="diagnosis_id")

    conditions = source_conditions.where(F.col("encounter_uid").isNotNull()).select(
        "line_no",
        "encounter_uid",
        F.col("description").isNotNull().alias("has_condition"),
        F.col("description").alias("text"),
    )
    last_conditions = (
        matcher.match(conditions, key="line_no")
        .groupBy("encounter_uid")
        .agg(
            F.max_by("has_condition", "line_no").alias("has_condition"),
            F.max_by("priority", "line_no").alias("condition_priority"),
        )
    )

    fallback_source = F.when(F.col("reason_description").isNotNull(), "reason").when(
        F.col("description").isNotNull(), "description"
    )
    fallback_texts = source_encounters.select(
        "encounter_uid",
        fallback_source.alias("own_source"),
        F.coalesce("reason_description", "description").alias("text"),
    )
    visits = matcher.match(fallback_texts, key="encounter_uid").distinct()

    has_condition = F.col("has_condition")
    matches = visits.join(last_conditions, "encounter_uid", "left").select(
        "encounter_uid",
        F.when(has_condition, "condition")
        .otherwise(F.col("own_source"))
        .alias("text_source"),
        F.when(has_condition, F.col("condition_priority"))
        .otherwise(F.col("priority"))
        .alias("diagnosis_id"),
    )
    coded = lookup(
        matches, diagnoses.select("diagnosis_id", "icd_code"), "diagnosis_id"
    )
    code = F.coalesce("icd_code", F.lit(DEFAULT_DIAGNOSIS_CODE))
    return coded.select("encounter_uid", "text_source", code.alias("diagnosis_code"))


def extract_condition_codes(source_conditions: DataFrame) -> DataFrame:
    """Return each condition code with its first non-null description, numbered in source order."""
    described_line_no = F.when(F.col("description").isNotNull(), F.col("line_no"))
    by_code = source_conditions.dropna(subset="condition_code").groupBy(
        "condition_code"
    )
    codes = by_code.agg(
        F.min("line_no").alias("first_line_no"),
        F.min_by("description", described_line_no).alias("description"),
        F.count("*").alias("line_count"),
    )
    numbered = number_rows(codes, ["first_line_no"], "code_id").rows
    return numbered.select("condition_code", "code_id", *codes.columns[1:])
