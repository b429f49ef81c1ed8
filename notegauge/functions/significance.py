"""P-values as column expressions, so per-group significance tests scale to any number of groups."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from notegauge.functions import ColumnOrName, to_column

SIGNIFICANCE_LEVEL = 0.05

# Lower bound on the critical |t| at SIGNIFICANCE_LEVEL, for any degrees of freedom.
_MIN_SIGNIFICANT_T = 1.95

_INTEGRATION_STEP = 0.2
_INTEGRATION_STEPS_PER_SIDE = 130


def t_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of Student's t with ``dof`` degrees of freedom.

    ``dof`` (v below) can be any positive value, including a fractional one. Averaging Craig's
    formula for the normal tail over the chi-square distribution gives

        p = 1/pi * integral over all s of (1 + t^2 (1 + e^(2s)) / v)^(-v/2) / cosh(s)

    which needs no gamma function. The integrand is smooth and decays in both tails, so the
    trapezoidal rule is accurate to about 1e-10.
    """
    t, dof = to_column(t), to_column(dof)
    t_sq_over_dof = F.try_divide(t * t, dof)

    def add_integrand(acc: Column, step: Column) -> Column:
        s = step * _INTEGRATION_STEP
        return acc + F.exp(
            -0.5 * dof * F.log1p(t_sq_over_dof * (1 + F.exp(2 * s)))
        ) / F.cosh(s)

    steps = F.sequence(
        F.lit(-_INTEGRATION_STEPS_PER_SIDE), F.lit(_INTEGRATION_STEPS_PER_SIDE)
    )
    return F.aggregate(steps, F.lit(0.0), add_integrand) * (_INTEGRATION_STEP / math.pi)


def t_from_r_squared(r_squared: ColumnOrName, sample_size: ColumnOrName) -> Column:
    """Return the absolute t-statistic of a regression slope or correlation; null for a perfect fit."""
    r_squared = to_column(r_squared)
    return F.sqrt(F.try_divide(r_squared * (to_column(sample_size) - 2), 1 - r_squared))


def is_significant(p_value: ColumnOrName) -> Column:
    """Check whether the p-value is below the significance level; false for null."""
    return F.coalesce(to_column(p_value) < SIGNIFICANCE_LEVEL, F.lit(False))


def is_significant_t(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Check whether t is significant, skipping the p-value when |t| is too small to qualify."""
    exceeds_min_t = F.abs(t) > _MIN_SIGNIFICANT_T
    return is_significant(F.when(exceeds_min_t, t_p_value(t, dof)))
