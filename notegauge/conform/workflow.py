"""Round-robin scribe assignment and random audit sampling of finished notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.functions import notes
from notegauge.operators import sampling
from notegauge.operators.joins import lookup
from notegauge.operators.ordering import number_rows, top_n_rows


def assign_round_robin(encounters: DataFrame, scribes: DataFrame) -> DataFrame:
    """Assign finished encounters to scribes in id order; workloads differ by at most one."""
    finished = encounters.where(notes.is_finished()).select(
        "encounter_id", "encounter_date"
    )
    activities = number_rows(finished, ["encounter_id"], "activity_id").rows
    slots, num_scribes = number_rows(
        scribes.select("scribe_id"), ["scribe_id"], "seat", first=0
    )
    assigned = activities.withColumn(
        "seat", F.try_mod(F.col("activity_id") - 1, F.lit(num_scribes))
    )
    return lookup(assigned, slots, "seat", "inner").select(
        "encounter_id",
        "activity_id",
        "scribe_id",
        F.col("encounter_date").alias("start_time"),
    )


def sample_notes_for_audit(encounters: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` finished notes uniformly without replacement, deterministically per seed."""
    eligible = encounters.where(notes.is_finished())
    sampled = top_n_rows(
        eligible,
        [sampling.sampling_hash("encounter_id", seed, "audit")],
        size,
        "sample_no",
    )
    return sampled.select(
        "sample_no",
        eligible.agg(F.count("*")).scalar().alias("eligible_count"),
        "encounter_id",
        "provider_id",
        F.col(notes.QUALITY_COLUMN).alias("original_score"),
    )
