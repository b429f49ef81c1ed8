"""Column expressions for the BI measures.

These follow BI tool semantics rather than SQL semantics: results are not rounded, rates are
fractions that default to 0 for empty groups, null is treated as 0 in subtraction, and null counts
as a distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notegauge.functions import ColumnOrName, to_column, exact, notes

TOP_RANKS = 5


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def share(condition: ColumnOrName) -> Column:
    """Return the fraction of a group's rows that meet the condition."""
    return safe_divide(F.count_if(condition), F.count("*"))


def count_distinct_with_null(column: ColumnOrName) -> Column:
    """Count the distinct values in a group, including null."""
    return F.count_distinct(column) + (F.count_if(to_column(column).isNull()) > 0).cast(
        "bigint"
    )


def additive_measures() -> dict[str, Column]:
    """Return the six encounter fact aggregates that are derived from simple counts and sums."""
    return {
        "total_encounters": F.count("*"),
        "avg_quality": exact.mean(notes.QUALITY_COLUMN),
        "avg_tat": exact.mean(notes.TURNAROUND_COLUMN),
        "sla_ratio": share("sla_met"),
        "telehealth_ratio": share(notes.is_telehealth()),
        "completion_ratio": share(notes.is_completed()),
    }


def notes_per_day() -> Column:
    """Return the average number of activity rows per active day."""
    return safe_divide(F.count("*"), count_distinct_with_null("date_key"))


def growth_rate(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """Return the change as a fraction of the prior period, or 0 if that period is empty."""
    return safe_divide(F.zeroifnull(current) - to_column(prior), prior)


def difference(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """Return current minus prior, treating null as 0. The result is null if both are null."""
    has_value = F.coalesce(current, prior).isNotNull()
    return F.when(has_value, F.zeroifnull(current) - F.zeroifnull(prior))


def rank_score(quality: ColumnOrName = "avg_quality") -> Column:
    """Return the ranking key: mean quality scaled by 1e9 and rounded, or 0 if null."""
    return F.round(F.zeroifnull(quality) * 1e9)


def is_top_rank(rank: ColumnOrName = "quality_rank") -> Column:
    """Return 1 for the top five ranks and 0 otherwise."""
    return (to_column(rank) <= TOP_RANKS).cast("int")


def alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    """Alias each aggregate expression with its dictionary key."""
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]
