"""Provider and diagnosis dimension lookups shared by most analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.functions import notes
from notegauge.operators.grouping import deduplicate_by_min
from notegauge.operators.joins import lookup
from notegauge.sources.scratch import is_broadcastable


def with_specialty(
    df: DataFrame,
    providers: DataFrame,
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the provider's ``specialty`` if missing. An 'inner' join drops unknown providers."""
    if "specialty" in df.columns and how == "left":
        return df
    specialties = providers.select("provider_id", "specialty")
    return lookup(
        df.drop("specialty"), specialties, "provider_id", how, skewed_like=skewed_like
    )


def totals_by_specialty(
    df: DataFrame, providers: DataFrame, *group_cols: str, **agg_exprs: Column
) -> DataFrame:
    """Compute counts or sums by specialty and ``group_cols``, for known providers only.

    Pre-aggregating by provider shrinks the join input and removes key skew. With extra grouping
    columns it saves few rows, so the providers are joined first if they can be broadcast.
    """
    specialties = providers.select("provider_id", "specialty")
    aliased_aggs = [expr.alias(name) for name, expr in agg_exprs.items()]
    if group_cols and is_broadcastable(specialties):
        return (
            with_specialty(df, providers, "inner")
            .groupBy(*group_cols, "specialty")
            .agg(*aliased_aggs)
        )
    joined = (
        df.groupBy("provider_id", *group_cols)
        .agg(*aliased_aggs)
        .join(specialties, "provider_id")
    )
    return joined.groupBy(*group_cols, "specialty").agg(
        *(F.sum(name).alias(name) for name in agg_exprs)
    )


def filter_known_specialty(providers: DataFrame) -> DataFrame:
    """Return the providers with a non-null specialty."""
    return providers.where(F.col("specialty").isNotNull())


def filter_complete_providers(providers: DataFrame) -> DataFrame:
    """Return the providers with a non-null name, specialty and department, as reports require."""
    return providers.dropna(subset=["name", "specialty", "department"])


def with_diagnosis(df: DataFrame, diagnoses: DataFrame, how: str = "left") -> DataFrame:
    """Add the ``description`` and ``category`` for each row's diagnosis_code.

    Codes are deduplicated to the lowest ``diagnosis_id`` so that the join cannot duplicate visits.
    """
    codes = deduplicate_by_min(diagnoses, ["icd_code"], "diagnosis_id")
    codes = codes.select(
        F.col("icd_code").alias("diagnosis_code"), "description", "category"
    )
    return lookup(df, codes, "diagnosis_code", how)


def with_chronic_flag(df: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Add a non-null ``is_chronic`` flag, true if the row's diagnosis_code is listed as chronic."""
    chronic_codes = diagnoses.where(notes.is_chronic()).select(
        F.col("icd_code").alias("diagnosis_code"), F.lit(True).alias("is_chronic")
    )
    return lookup(df, chronic_codes.distinct(), "diagnosis_code").fillna(
        False, "is_chronic"
    )
