"""CSV reading and writing that preserves arbitrary text and microsecond timestamps.

The dialect is RFC 4180 with a header. Empty strings and nulls are indistinguishable, and both are
read as null. A file that may contain quoted line breaks is not splittable and must be read by a
single task. Other files are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType, TimestampType

from notegauge.functions import dates

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # With the default value, the parser drops NUL characters in quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, single_line: bool = False
) -> DataFrame:
    """Read a CSV file or folder. Without a schema, every column is read as a string.

    Files are splittable if the schema has no string columns, or if ``single_line`` declares that no
    value contains a line break. Timestamps with an offset are converted to UTC. A header that does
    not match the schema, or a malformed value, fails the read, because substituting nulls would
    silently lose data.
    """
    read_schema = StructType.fromDDL(schema) if schema else None
    has_strings = read_schema is None or any(
        isinstance(field.dataType, StringType) for field in read_schema
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST", timeZone="UTC"
    )
    reader = reader.option("multiLine", has_strings and not single_line)
    if read_schema is None:
        return reader.csv(path)
    timestamp_fields = [
        field for field in read_schema if isinstance(field.dataType, TimestampNTZType)
    ]
    for field in timestamp_fields:
        field.dataType = TimestampType()
    df = reader.csv(path, schema=read_schema)
    return df.withColumns(
        {field.name: dates.to_utc_ntz(field.name) for field in timestamp_fields}
    )


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns, which CSV does not support, as JSON strings."""
    nested_columns = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    return df.withColumns({name: F.to_json(name) for name in nested_columns})


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files, one per partition, overwriting any existing output."""
    writer = df.write.options(
        **_CSV_OPTIONS, lineSep="\n", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(path, mode="overwrite")
