"""Inject known defects into a copy of the encounters to validate the cleaning job at full scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.functions import exact, labels, notes
from notegauge.functions.notes import QUALITY_COLUMN, TURNAROUND_COLUMN
from notegauge.operators import sampling
from notegauge.quality.cleaning import clean_scores

# Defects to inject: percentages of rows, number of duplicates, and invalid turnarounds in minutes.
DEFECT_PERCENTAGES = {"quality_nulled": 3, "tat_nulled": 2, "type_lowered": 1}
DUPLICATE_COUNT = 5
INVALID_TURNAROUNDS = (-15.0, 350.0, 400.0)


def inject_defects(encounters: DataFrame, seed: int = 42) -> DataFrame:
    """Inject an exact number of each defect and add one flag column per defect.

    Rows are sampled independently for each defect. Sampling depends only on the ids and the seed,
    so the result is deterministic regardless of input order or partitioning.
    """
    row_count, max_id = encounters.agg(F.count("*"), F.max("encounter_id")).first()
    sample_sizes = {
        flag: row_count * percentage // 100
        for flag, percentage in DEFECT_PERCENTAGES.items()
    }
    flagged = encounters.withColumns(
        {
            "source_encounter_id": F.col("encounter_id"),
            "is_copy": F.lit(False),
            **sampling.exact_sample_conditions(
                encounters, "encounter_id", seed, sample_sizes
            ),
        }
    )
    lowercase_type = F.when(F.col("type_lowered"), F.lower("encounter_type"))
    corrupted = flagged.withColumns(
        {
            QUALITY_COLUMN: F.when(~F.col("quality_nulled"), F.col(QUALITY_COLUMN)),
            TURNAROUND_COLUMN: F.when(~F.col("tat_nulled"), F.col(TURNAROUND_COLUMN)),
            "encounter_type": lowercase_type.otherwise(F.col("encounter_type")),
        }
    )

    source_ids = _sample_ids(encounters, seed, "is_copy", DUPLICATE_COUNT)
    id_mapping = {
        source_id: max_id + offset
        for offset, source_id in enumerate(source_ids, start=1)
    }
    new_id = labels.map_by_value("encounter_id", id_mapping).cast("bigint")
    duplicates = corrupted.where(F.col("encounter_id").isin(source_ids))
    corrupted = corrupted.union(
        duplicates.withColumns({"encounter_id": new_id, "is_copy": F.lit(True)})
    )

    invalid_tat_ids = _sample_ids(
        corrupted, seed, "tat_impossible", len(INVALID_TURNAROUNDS)
    )
    invalid_tat = labels.map_by_value(
        "encounter_id", dict(zip(invalid_tat_ids, INVALID_TURNAROUNDS))
    )
    return corrupted.withColumns(
        {
            TURNAROUND_COLUMN: F.coalesce(invalid_tat, TURNAROUND_COLUMN),
            "tat_impossible": invalid_tat.isNotNull(),
        }
    )


def evaluate_recovery(
    encounters: DataFrame, providers: DataFrame, seed: int = 42
) -> DataFrame:
    """Inject defects, clean the result and report how well each defect was corrected.

    ``rows_left`` counts the rows that still have the defect after cleaning. ``mean_abs_error``
    compares imputed scores with the ground truth, which is kept in extra columns to avoid a join.
    """
    ground_truth = {
        "true_quality": F.col(QUALITY_COLUMN),
        "true_tat": F.when(notes.has_valid_turnaround(), F.col(TURNAROUND_COLUMN)),
        "true_type": notes.normalize_encounter_type(),
    }
    quality_error = F.abs(F.col(QUALITY_COLUMN) - F.col("true_quality"))
    tat_error = F.abs(F.col(TURNAROUND_COLUMN) - F.col("true_tat"))
    null_error = F.lit(None).cast("double")
    checks = {
        "quality_nulled": (F.col(QUALITY_COLUMN).isNull(), quality_error),
        "tat_nulled": (F.col(TURNAROUND_COLUMN).isNull(), tat_error),
        "type_lowered": (F.col("encounter_type") != F.col("true_type"), null_error),
        "is_copy": (F.lit(True), null_error),
        "tat_impossible": (~notes.has_valid_turnaround(), tat_error),
    }

    corrupted = inject_defects(encounters.withColumns(ground_truth), seed)
    injected_counts = corrupted.agg(
        F.struct(*[F.count_if(flag).alias(flag) for flag in checks])
    )
    cleaned = clean_scores(
        corrupted, providers, "encounter_type", *ground_truth, *checks
    )
    metrics = [
        F.struct(
            F.count_if(F.col(flag) & has_defect).alias("rows_left"),
            exact.mean(F.when(F.col(flag), error)).alias("mean_abs_error"),
        ).alias(flag)
        for flag, (has_defect, error) in checks.items()
    ]
    totals = cleaned.agg(*metrics).withColumn("made", injected_counts.scalar())
    rows_damaged = labels.map_by_value(
        "defect", {flag: F.col("made")[flag] for flag in checks}
    )
    per_defect = totals.unpivot("made", list(checks), "defect", "outcome")
    return per_defect.select("defect", rows_damaged.alias("rows_damaged"), "outcome.*")


def _sample_ids(
    encounters: DataFrame, seed: int, salt: str, sample_size: int
) -> list[int]:
    ordered_ids = encounters.select("encounter_id").orderBy(
        sampling.sampling_hash("encounter_id", seed, salt)
    )
    return [row.encounter_id for row in ordered_ids.take(sample_size)]
