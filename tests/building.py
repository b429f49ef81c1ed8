"""Helpers for building small test tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from notegauge.sources import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_INPUT_TABLES = (
    *schemas.DOCUMENTATION_TABLES,
    *(name for name in schemas.COLUMNS if name.startswith("source_")),
)


def arrow_table(
    columns: Mapping[str, str], rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build a typed Arrow table from mappings or positional rows; omitted values are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    assert all(
        row.keys() <= columns.keys() for row in records
    ), "a row names an unknown column"
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def write_file(path: Path, table: str, rows: Iterable[Mapping | Sequence]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schemas.COLUMNS[table], rows), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables to the directory; unspecified tables are written empty."""
    for name in _INPUT_TABLES:
        write_file(data_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """A DataFrame from a schema like 'id bigint, name string' and tuples."""
    columns = dict(field.split() for field in schema.split(","))
    return spark.createDataFrame(arrow_table(columns, rows), schema)


def make_encounter(
    encounter_id: int,
    encounter_date: str | datetime | None = "2024-01-15 09:00",
    *,
    provider: int | None = 1,
    tat: float | None = 30.0,
    quality: float | None = 0.9,
    **overrides,
) -> dict:
    """Build a completed in-person encounter row; patient_id defaults to the encounter_id."""
    return {
        "encounter_id": encounter_id,
        "patient_id": encounter_id,
        "provider_id": provider,
        "encounter_date": (
            datetime.fromisoformat(encounter_date)
            if isinstance(encounter_date, str)
            else encounter_date
        ),
        "encounter_type": "In-Person",
        "notes_status": "Completed",
        "note_turnaround_minutes": tat,
        "note_quality_score": quality,
        **overrides,
    }


def provider(
    provider_id: int, specialty: str | None = "Cardiology", department="North"
) -> tuple:
    """Build a provider row with a placeholder name."""
    return provider_id, f"Provider {provider_id}", specialty, department
