"""Scribe quality scores adjusted for provider effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.operators.joins import SkewAwareLookup, lookup
from notegauge.sources.scratch import materialize, materialize_if_large


def fit_adjusted_quality(
    activity: DataFrame,
    encounters: DataFrame,
    scribes: DataFrame,
    providers: DataFrame,
    iterations: int = 10,
) -> DataFrame:
    """Fit score = scribe effect + provider effect by alternating mean updates (backfitting).

    Scribe effects are initialized to the overall mean. Iterations run on one pre-aggregated row per
    scribe-provider pair instead of on the activity records.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    pairs = materialize(
        _aggregate_scribe_provider_pairs(activity, encounters, scribes, providers)
    )
    mean_residual = F.sum(F.col("total") - F.col("notes") * F.col("effect")) / F.sum(
        "notes"
    )
    mean_score = F.sum("total") / F.sum("notes")

    provider_lookup = SkewAwareLookup(pairs, "provider_id")
    scribe_lookup = SkewAwareLookup(pairs, "scribe_id")
    with_scribe_effect = pairs.withColumn("effect", pairs.agg(mean_score).scalar())
    for _ in range(iterations):
        provider_effects = with_scribe_effect.groupBy("provider_id").agg(
            mean_residual.alias("effect")
        )
        with_provider_effect = provider_lookup.into(
            materialize_if_large(provider_effects)
        )
        scribe_effects = materialize(
            with_provider_effect.groupBy("scribe_id").agg(
                F.sum("notes").alias("notes"),
                mean_score.alias("raw_quality"),
                mean_residual.alias("effect"),
            )
        )
        with_scribe_effect = scribe_lookup.into(
            scribe_effects.select("scribe_id", "effect")
        )
    return scribe_effects.withColumnRenamed("effect", "adjusted_quality")


def _aggregate_scribe_provider_pairs(
    activity: DataFrame, encounters: DataFrame, scribes: DataFrame, providers: DataFrame
) -> DataFrame:
    scored = activity.select(
        "activity_id", "scribe_id", "encounter_id", "quality_score"
    ).dropna()
    visits = encounters.select("encounter_id", "provider_id")
    with_provider = lookup(
        scored.distinct(), visits, "encounter_id", "inner", skewed_like=scored
    )
    pairs = materialize_if_large(
        with_provider.groupBy("scribe_id", "provider_id").agg(
            F.count("*").alias("notes"), F.sum("quality_score").alias("total")
        )
    )
    matched_pairs = pairs
    for dimension_df, key in ((scribes, "scribe_id"), (providers, "provider_id")):
        matched_pairs = lookup(
            matched_pairs, dimension_df.select(key), key, "inner", skewed_like=pairs
        )
    return matched_pairs
