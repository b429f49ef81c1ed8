"""Distribution of diagnoses across encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notegauge.functions import exact
from notegauge.operators.dimensions import with_diagnosis


def compute_distribution(encounters: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Compute the count and share of each known, categorized diagnosis and flag the top ten.

    The windows process at most one row per code in the diagnosis lookup table, so their input
    does not grow with encounter volume.
    """
    counts = encounters.groupBy("diagnosis_code").agg(
        F.count("*").alias("encounter_count")
    )
    categorized_counts = with_diagnosis(counts, diagnoses, "inner").where(
        F.col("category").isNotNull()
    )
    total = F.sum("encounter_count")
    rank = F.row_number().over(
        Window.orderBy(F.desc("encounter_count"), "diagnosis_code")
    )
    return categorized_counts.select(
        "diagnosis_code",
        "description",
        "category",
        "encounter_count",
        exact.percent("encounter_count", total.over(Window.partitionBy())).alias("pct"),
        total.over(Window.partitionBy("category")).alias("category_count"),
        (rank <= 10).alias("is_top_10"),
    )
