"""Fixed-point means, percentages and comparisons that match decimal arithmetic.

Scores and minutes are recorded with two decimal places, and medians add at most two more. A plain
floating-point sum would depend on how the rows are partitioned, and a mean such as 0.8875 could
round either way. Values are therefore scaled to whole ten-thousandths (fixed-point units). Doubles
sum whole numbers exactly, in any order, and several times faster than decimals; above 2**53 they
degrade to ordinary floating-point precision where an integer sum would overflow.

Results are rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from notegauge.functions import ColumnOrName, to_column

FIXED_POINT_SCALE = 10_000.0


def to_fixed_point(value: ColumnOrName) -> Column:
    """Convert a value to fixed-point units (whole ten-thousandths)."""
    return F.rint(to_column(value) * FIXED_POINT_SCALE)


def from_fixed_point(units: ColumnOrName, places: int | None = None) -> Column:
    """Convert from fixed-point units, optionally rounding to ``places`` decimals (at most four)."""
    if places is None:
        return to_column(units) / FIXED_POINT_SCALE
    return F.round(to_column(units) / (FIXED_POINT_SCALE / 10**places)) / 10**places


def mean(
    value: ColumnOrName, places: int | None = None, over: WindowSpec | None = None
) -> Column:
    """Return the mean of the non-null values in a group, or in the window frame ``over``."""
    average = F.avg(to_fixed_point(value))
    return from_fixed_point(average if over is None else average.over(over), places)


def variance(value: ColumnOrName) -> Column:
    """Return the sample variance: exactly 0 for equal values, null for fewer than two values."""
    return F.var_samp(value) * (F.min(value) < F.max(value)).cast("double")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, places: int) -> Column:
    """Return the rounded quotient of two whole numbers, or null if the denominator is 0."""
    scale = 10.0**places
    return F.round(F.try_divide(to_column(numerator) * scale, denominator)) / scale


def percent(part: ColumnOrName, total: ColumnOrName, places: int = 1) -> Column:
    """Return one whole number as a rounded percentage of another, or null if ``total`` is 0."""
    return ratio(to_column(part) * 100.0, total, places)


def percent_of_rows(condition: Column) -> Column:
    """Return the percentage of a group's rows that match the condition, to one decimal place."""
    return percent(F.count_if(condition), F.count("*"))


def percent_change(
    current: ColumnOrName, previous: ColumnOrName, places: int
) -> Column:
    """Return the rounded percent change, or null if ``previous`` is null or 0."""
    return percent(
        to_fixed_point(current) - to_fixed_point(previous),
        to_fixed_point(previous),
        places,
    )


def is_below(value: ColumnOrName, threshold_pct: int, baseline: ColumnOrName) -> Column:
    """Check whether the value is strictly less than ``threshold_pct`` percent of ``baseline``."""
    return to_fixed_point(value) * 100 < to_fixed_point(baseline) * threshold_pct


def is_above(value: ColumnOrName, threshold_pct: int, baseline: ColumnOrName) -> Column:
    """Check whether the value is strictly greater than ``threshold_pct`` percent of ``baseline``."""
    return to_fixed_point(value) * 100 > to_fixed_point(baseline) * threshold_pct
