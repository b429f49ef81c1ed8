"""Map values to labels with CASE WHEN expressions built from small lists of literal rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from notegauge.functions import ColumnOrName, to_column


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the result of the first matching condition, or the default if none match."""
    expr = None
    for condition, result in cases:
        expr = (
            F.when(condition, result) if expr is None else expr.when(condition, result)
        )
    return F.lit(default) if expr is None else expr.otherwise(default)


def map_by_value(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map values by exact match; unmapped values and nulls get the default."""
    value = to_column(value)
    return case_when(
        ((value == key, result) for key, result in mapping.items()), default
    )


def map_by_range(
    value: ColumnOrName, ranges: Mapping[str, tuple[float, float]]
) -> Column:
    """Return the label of the first inclusive range that contains the value, or null if none do."""
    value = to_column(value)
    return case_when(
        (value.between(*bounds), label) for label, bounds in ranges.items()
    )


def map_by_keyword(
    text: ColumnOrName, rules: Iterable[tuple[str, Any]], default: Any = None
) -> Column:
    """Return the result of the first rule whose keyword is a literal substring of the text."""
    text = to_column(text)
    return case_when(
        ((text.contains(keyword), result) for keyword, result in rules), default
    )
