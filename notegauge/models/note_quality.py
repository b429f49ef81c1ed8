"""Ordinary least squares regression of note quality on turnaround, telehealth and time."""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.functions import dates, notes

TERMS = ("turnaround", "telehealth", "years")
REFERENCE_DATE = date(2023, 1, 1)

# Terms are treated as collinear if the determinant of their correlation matrix is below this.
_MIN_DETERMINANT = 1e-12

_TERM_INDEXES = range(len(TERMS))


def fit(encounters: DataFrame) -> DataFrame:
    """Return the coefficient and classical standard error for the intercept and each of ``TERMS``.

    Means and covariances are aggregated in one pass, and the fit is solved on that single row. Both
    values are null if there is no unique solution or there are no residual degrees of freedom.
    """
    moments = _compute_moments(encounters)
    n = F.col("training_rows")
    num_params = len(TERMS) + 1
    determinant = sum(_covariance(0, j) * _cofactor(0, j) for j in _TERM_INDEXES)
    variance_product = _covariance(0, 0) * _covariance(1, 1) * _covariance(2, 2)
    is_solvable = (
        (n > num_params)
        & F.col("all_vary")
        & (determinant > _MIN_DETERMINANT * variance_product)
    )
    with_determinant = moments.withColumn(
        "determinant", F.when(is_solvable, determinant)
    )
    with_inverse = with_determinant.withColumns(
        {
            f"inverse_{i}_{j}": _cofactor(i, j) / F.col("determinant")
            for i in _TERM_INDEXES
            for j in _TERM_INDEXES
        }
    )

    def solve(vector: list[Column]) -> list[Column]:
        return [
            sum(F.col(f"inverse_{i}_{j}") * vector[j] for j in _TERM_INDEXES)
            for i in _TERM_INDEXES
        ]

    means = [F.col(f"mean_{term}") for term in TERMS]
    quality_covariances = [F.col(f"cov_{term}_quality") for term in TERMS]
    slopes = solve(quality_covariances)
    residual_variance = F.col("cov_quality_quality") - _dot(slopes, quality_covariances)
    variance_scale = F.greatest(residual_variance, F.lit(0.0)) / F.greatest(
        n - num_params, F.lit(1)
    )

    intercept = F.col("mean_quality") - _dot(slopes, means)
    estimates = [("intercept", intercept, 1 + _dot(solve(means), means))]
    estimates += [
        (TERMS[i], slopes[i], F.col(f"inverse_{i}_{i}")) for i in _TERM_INDEXES
    ]
    term_structs = [
        F.struct(
            F.lit(term).alias("term"),
            coefficient.alias("coefficient"),
            F.sqrt(F.col("noise") * unscaled_variance).alias("std_error"),
        )
        for term, coefficient, unscaled_variance in estimates
    ]
    return with_inverse.withColumn("noise", variance_scale).select(
        F.inline(F.array(*term_structs)), n
    )


def _compute_moments(encounters: DataFrame) -> DataFrame:
    is_valid = (
        notes.has_encounter_date()
        & notes.has_quality_and_turnaround()
        & notes.has_valid_turnaround()
    )
    observations = encounters.where(is_valid).select(
        F.col(notes.TURNAROUND_COLUMN).alias("turnaround"),
        notes.is_telehealth().cast("double").alias("telehealth"),
        (
            F.datediff(dates.truncate_to_day("encounter_date"), F.lit(REFERENCE_DATE))
            / 365.25
        ).alias("years"),
        F.col(notes.QUALITY_COLUMN).alias("quality"),
    )
    column_pairs = combinations_with_replacement(observations.columns, 2)
    return observations.agg(
        F.count("*").alias("training_rows"),
        F.least(*[F.min(term) < F.max(term) for term in TERMS]).alias("all_vary"),
        *[F.avg(name).alias(f"mean_{name}") for name in observations.columns],
        *[F.covar_pop(a, b).alias(f"cov_{a}_{b}") for a, b in column_pairs],
    )


def _covariance(i: int, j: int) -> Column:
    first, second = sorted((i % 3, j % 3))
    return F.col(f"cov_{TERMS[first]}_{TERMS[second]}")


def _cofactor(i: int, j: int) -> Column:
    """Return a cofactor of the 3 x 3 covariance matrix. Cyclic indexing accounts for the sign."""
    diagonal_product = _covariance(i + 1, j + 1) * _covariance(i + 2, j + 2)
    return diagonal_product - _covariance(i + 1, j + 2) * _covariance(i + 2, j + 1)


def _dot(left: list[Column], right: list[Column]) -> Column:
    return sum(a * b for a, b in zip(left, right))
