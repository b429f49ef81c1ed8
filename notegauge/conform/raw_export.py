"""Read a raw export that uses the health-record system's own file and column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.operators.ordering import number_rows
from notegauge.sources import files, schemas
from notegauge.sources.csv_files import read_csv
from notegauge.sources.tables import TableFolder

# Raw CSV headers for each source table's string columns, in schema order.
HEADERS = {
    "source_encounters": (
        "Id",
        "START",
        "PATIENT",
        "PROVIDER",
        "ENCOUNTERCLASS",
        "DESCRIPTION",
        "REASONDESCRIPTION",
    ),
    "source_conditions": ("ENCOUNTER", "PATIENT", "CODE", "DESCRIPTION"),
    "source_medications": ("ENCOUNTER", "PATIENT", "START", "DESCRIPTION"),
    "source_patients": (
        "Id",
        "FIRST",
        "LAST",
        "BIRTHDATE",
        "GENDER",
        "ZIP",
        "CITY",
        "STATE",
    ),
    "source_providers": ("Id", "NAME", "SPECIALITY", "ENCOUNTERS"),
}


def read(export: TableFolder, table: str) -> DataFrame:
    """Read ``source_<name>`` from the file or directory ``<name>.csv``, ignoring extra columns.

    If the schema includes ``line_no``, rows are numbered across all files in file name order.
    """
    file_name = table.removeprefix("source_") + ".csv"
    schema_columns = list(schemas.COLUMNS[table])
    data_columns = [name for name in schema_columns if name != "line_no"]
    renamed = [
        F.col(header).alias(name) for header, name in zip(HEADERS[table], data_columns)
    ]
    path = files.join_path(export.path, file_name)
    raw = read_csv(export.spark, path, single_line=export.single_line)
    if "line_no" not in schema_columns:
        return raw.select(*renamed)
    # Each file split is read sequentially by one task, so the ids follow line order within it.
    split_columns = "_metadata.file_path", "_metadata.file_block_start"
    indexed = raw.select(
        *renamed, *split_columns, F.monotonically_increasing_id().alias("place")
    )
    numbered = number_rows(
        indexed, ["file_path", "file_block_start", "place"], "line_no"
    )
    return numbered.rows.select(*schema_columns)
