"""Logistic regression that predicts which notes get downgraded, used to prioritize audits."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.functions import notes
from notegauge.operators.joins import lookup
from notegauge.sources.scratch import materialize, materialize_if_large

log = logging.getLogger(__name__)

FEATURES = ("original_score", notes.TURNAROUND_COLUMN, "telehealth")

# Newton's method converges in about ten iterations, or a few dozen on nearly separable data.
_MAX_ITERATIONS = 200
# The fit has converged when the per-audit log-likelihood gradient is within this tolerance of 0.
_CONVERGENCE_TOLERANCE = 1e-7


def build_labelled_audits(audits: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return deduplicated audits with ``FEATURES`` and the ``downgraded`` label.

    Audits must have a date, both scores, and a note with a valid, positive turnaround.
    """
    complete_audits = audits.dropna(
        subset=["audit_date", "original_score", "revised_score"]
    ).select(
        "audit_id",
        "encounter_id",
        "audit_date",
        "original_score",
        notes.is_downgrade().alias("downgraded"),
    )
    visits = encounters.where(
        notes.has_positive_turnaround() & notes.has_valid_turnaround()
    ).select(
        "encounter_id",
        notes.TURNAROUND_COLUMN,
        notes.is_telehealth().cast("double").alias("telehealth"),
    )
    return lookup(
        complete_audits.distinct(),
        visits,
        "encounter_id",
        "inner",
        skewed_like=complete_audits,
    )


def fit(training_df: DataFrame) -> Column:
    """Return the maximum-likelihood downgrade probability as an expression over ``FEATURES``.

    Audits with identical features are first aggregated into weighted rows. This does not change the
    fit, and makes the cost per iteration depend on feature cardinality instead of the audit count.
    If all features are constant or there is only one class, the overall downgrade rate is returned.

    Convergence is verified, and a fit that did not converge raises an error. Under perfect
    separation no finite solution exists: a warning is logged, and the predicted probabilities are
    close to 0 and 1.
    """
    label = F.col("downgraded").cast("double")
    grouped = training_df.groupBy(*FEATURES)
    weighted_df = materialize(
        grouped.agg(F.count("*").alias("audits"), F.avg(label).alias("share"))
    )
    summary = weighted_df.agg(
        (F.sum(F.col("audits") * F.col("share")) / F.sum("audits")).alias("share"),
        *[(F.min(name) < F.max(name)).alias(name) for name in FEATURES],
    ).first()
    varying_features = [name for name in FEATURES if summary[name]]
    if not varying_features or summary.share in (0, 1):
        return F.lit(summary.share or 0.0)

    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="share",
        weightCol="audits",
        tol=1e-7,
        maxIter=_MAX_ITERATIONS,
    )
    assembler = VectorAssembler(inputCols=varying_features, outputCol="features")
    model = regression.fit(assembler.transform(weighted_df))
    terms = (
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients, varying_features)
    )
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    _check_convergence(weighted_df, probability, varying_features)
    return probability


def _check_convergence(
    weighted_df: DataFrame, probability: Column, features: list[str]
) -> None:
    residual = F.col("share") - probability
    gradients = [
        F.abs(F.sum(F.col("audits") * residual * value))
        / F.sum(F.col("audits") * F.abs(value))
        for value in (F.lit(1), *map(F.col, features))
    ]
    max_gradient, max_residual = weighted_df.agg(
        F.greatest(*gradients), F.max(F.abs(residual))
    ).first()
    if max_residual < _CONVERGENCE_TOLERANCE:
        log.warning(
            "The features separate the audits' outcomes, so there is no finite fit."
        )
    elif not max_gradient < _CONVERGENCE_TOLERANCE:
        raise RuntimeError(
            f"The downgrade model did not converge in {_MAX_ITERATIONS} iterations."
        )


def backtest(audits: DataFrame, encounters: DataFrame, cutoff: date) -> DataFrame:
    """Train on audits before ``cutoff`` and return the label and prediction for the rest."""
    labelled = materialize_if_large(build_labelled_audits(audits, encounters))
    is_before_cutoff = F.col("audit_date") < F.lit(cutoff)
    probability = fit(labelled.where(is_before_cutoff)).alias("downgrade_probability")
    return labelled.where(~is_before_cutoff).select(
        "audit_id", "encounter_id", "downgraded", probability
    )
