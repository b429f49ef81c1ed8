"""Resolve group-by fields and filters to fact rows through the star schema's six relationships.

A field is a column of a dimension or of the encounter fact, such as ``providers.specialty``,
``dates.year`` or ``encounters.notes_status``. Date, provider, patient and diagnosis fields join to
encounters directly, and to scribe activity through its encounter. Scribe fields join to activity
directly, and through it to the encounters those scribes worked on, with each encounter counted once
per group.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.operators.grouping import deduplicate_by_min
from notegauge.operators.joins import lookup
from notegauge.star.schema import Star, prune_by_date_range

# Join key between each dimension and its fact table.
_DIMENSION_KEYS = {
    "dates": "date_key",
    "providers": "provider_id",
    "patients": "patient_id",
    "diagnoses": "diagnosis_code",
    "scribes": "scribe_id",
}


@dataclass(frozen=True)
class Between:
    """An inclusive range filter."""

    low: Any
    high: Any


@dataclass(frozen=True)
class Selection:
    """The group-by fields and filters of a measure, with methods that return the matching rows."""

    star: Star
    by: tuple[str, ...]
    where: Mapping[str, Any]

    def check_fields(self) -> None:
        """Raise ValueError if any field is not in the schema."""
        for field in (*self.by, *self.where):
            table, _, name = field.partition(".")
            if (
                table not in (*_DIMENSION_KEYS, "encounters")
                or name not in self._table(table).columns
            ):
                raise ValueError(
                    f"Unknown field {field!r}; write it like 'providers.specialty'."
                )

    def columns(self) -> list[str]:
        """Return the column names of the ``by`` fields."""
        return [_column_name(field) for field in self.by]

    def only(self, table: str) -> Selection:
        """Return a copy with only the group-by fields and filters on ``table``."""
        return self.without(*({*_DIMENSION_KEYS, "encounters"} - {table}))

    def without(self, *tables: str) -> Selection:
        """Return a copy without the group-by fields and filters on ``tables``."""

        def should_keep(field: str) -> bool:
            return field.partition(".")[0] not in tables

        where = {
            field: value for field, value in self.where.items() if should_keep(field)
        }
        return replace(self, by=tuple(filter(should_keep, self.by)), where=where)

    def looking_back(self) -> Selection:
        """Return a copy with no date grouping and any date filter extended back by a year."""
        without_dates = self.without("dates")
        if not self.only("dates").where:
            return without_dates
        date_range = (
            self.days().agg(F.min("full_date") - 366, F.max("full_date")).first()
        )
        return replace(
            without_dates,
            where={**without_dates.where, "dates.full_date": Between(*date_range)},
        )

    def days(self) -> DataFrame:
        """Return the selected calendar days with the selection's date fields."""
        date_selection = self.only("dates")
        days = self.star.dim_dates.select(
            "date_key", "full_date", *date_selection._fields("dates")
        )
        return date_selection._filtered(days)

    def providers(self) -> DataFrame:
        """Return the provider group-by fields of each selected provider, even without encounters."""
        selection = self.only("providers")
        return selection._filtered(
            self.star.dim_providers.select(selection._fields("providers"))
        ).select(selection.columns())

    def encounters(self, *extra_fields: str) -> DataFrame:
        """Return the selected encounters, with one row per encounter and group."""
        encounter_selection = self.without("scribes")
        scribe_selection = self.only("scribes")
        encounters = replace(
            encounter_selection, by=(*encounter_selection.by, *extra_fields)
        )._joined_encounters()
        if not scribe_selection.by and not scribe_selection.where:
            return encounters
        bridge = (
            scribe_selection.activity()
            .select("encounter_id", *scribe_selection.columns())
            .distinct()
        )
        activity = self.star.fact_scribe_activity
        return lookup(bridge, encounters, "encounter_id", "inner", skewed_like=activity)

    def activity(self) -> DataFrame:
        """Return the selected activity rows. Encounter fields are null where no encounter matches."""
        fact = self.star.fact_scribe_activity
        df = self._with_dimension(fact, fact, "scribes")
        encounter_selection = self.without("scribes")
        fields = tuple(
            dict.fromkeys((*encounter_selection.by, *encounter_selection.where))
        )
        if fields:
            unfiltered = Selection(self.star, fields, {})
            encounters = unfiltered._joined_encounters().select(
                "encounter_id", *unfiltered.columns()
            )
            df = lookup(df, encounters, "encounter_id", skewed_like=fact)
        return self._filtered(df)

    def _joined_encounters(self) -> DataFrame:
        """Join the encounter fact to the required dimensions, filtering as early as possible."""
        fact = self.star.fact_encounters
        df = self.only("encounters")._filtered(
            fact.select("*", *self._fields("encounters"))
        )
        if self.only("dates").where:
            df = prune_by_date_range(
                df, *self.days().agg(F.min("date_key"), F.max("date_key")).first()
            )
        for table in ("dates", "diagnoses", "providers", "patients"):
            df = self.only(table)._filtered(self._with_dimension(df, fact, table))
        return df

    def _with_dimension(self, df: DataFrame, fact: DataFrame, table: str) -> DataFrame:
        fields = self._fields(table)
        if not fields:
            return df
        dimension = self._table(table)
        if table == "diagnoses":
            unique_codes = deduplicate_by_min(dimension, ["icd_code"], "description")
            dimension = unique_codes.withColumn("diagnosis_code", F.col("icd_code"))
        return lookup(
            df,
            dimension.select(_DIMENSION_KEYS[table], *fields),
            _DIMENSION_KEYS[table],
            skewed_like=fact,
        )

    def _table(self, table: str) -> DataFrame:
        return getattr(
            self.star, "fact_encounters" if table == "encounters" else f"dim_{table}"
        )

    def _fields(self, table: str) -> list[Column]:
        table_selection = self.only(table)
        fields = dict.fromkeys((*table_selection.by, *table_selection.where))
        return [
            F.col(field.partition(".")[2]).alias(_column_name(field))
            for field in fields
        ]

    def _filtered(self, df: DataFrame) -> DataFrame:
        for field, filter_value in self.where.items():
            df = df.where(_filter_condition(F.col(_column_name(field)), filter_value))
        return df


def _column_name(field: str) -> str:
    return field.replace(".", "_")


def _filter_condition(column: Column, filter_value: Any) -> Column:
    if isinstance(filter_value, Between):
        return column.between(filter_value.low, filter_value.high)
    if isinstance(filter_value, (list, tuple, set)):
        return column.isin(*filter_value) | (
            column.isNull() & F.lit(None in filter_value)
        )
    return column.eqNullSafe(filter_value)
