"""Read and write named tables stored in a directory as ``<name>.parquet`` or ``<name>.csv``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from pathlib import PurePosixPath
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from notegauge.sources import files, schemas, scratch
from notegauge.sources.csv_files import serialize_nested_columns, read_csv, write_csv

FORMATS = ("parquet", "csv")

_MAX_CONCURRENT_ACTIONS = 8
_RETIRED_MARKER = "_RETIRED"

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


class TableFolder:
    """Reads and writes the tables in a directory. Each is a file or a directory of part files.

    Tables are written in ``file_format``. Reads prefer that format and fall back to the other.
    Tables declared in ``schemas`` are read with their declared types. Set ``single_line`` if no
    CSV field contains a line break, which lets Spark split a file across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        single_line: bool = False,
    ) -> None:
        if file_format not in FORMATS:
            raise ValueError(
                f"Unknown file format {file_format!r}; choose from {FORMATS}."
            )
        self.spark = spark
        self.path = str(path)
        self.file_format = file_format
        self.single_line = single_line

    @classmethod
    def for_output(
        cls, spark: SparkSession, path: str | None, file_format: str = "parquet"
    ) -> TableFolder:
        """Return the folder at ``path``, or a new scratch folder for a trial run with no path."""
        return cls(
            spark, path or scratch.new_scratch_path(spark, "output"), file_format
        )

    def require_apart_from(self, other: TableFolder) -> None:
        """Raise if ``other`` has the same path, so outputs cannot overwrite same-named inputs."""
        if files.qualify_path(self.spark, self.path) == files.qualify_path(
            self.spark, other.path
        ):
            raise ValueError(
                f"Writing to {self.path} would overwrite the input tables."
            )

    def find(self, name: str) -> str | None:
        """Return the table's path, or None if it is not found."""
        return next(
            self._copies(name, dict.fromkeys((self.file_format, *FORMATS))), None
        )

    def retire(self, name: str, formats: Iterable[str] = FORMATS) -> None:
        """Soft-delete the table in the given formats, hiding it from lookups until rewritten.

        This only adds a ``_RETIRED`` marker; deleting the files is left to the directory's owner.
        """
        for path in self._copies(name, formats):
            if not files.is_folder(self.spark, path):
                raise ValueError(
                    f"{path} would go stale, but no job wrote it; move it away first."
                )
            files.write_text(self.spark, files.join_path(path, _RETIRED_MARKER), "")

    def _copies(self, name: str, formats: Iterable[str]) -> Iterator[str]:
        for file_format in formats:
            path = files.join_path(self.path, f"{name}.{file_format}")
            marker_path = files.join_path(path, _RETIRED_MARKER)
            if files.is_folder(self.spark, path):
                if not files.exists(self.spark, marker_path):
                    yield path
            elif files.exists(self.spark, path):
                yield path

    def names(self) -> list[str]:
        """Return the sorted names of all tables in the directory."""
        paths = files.glob(
            self.spark, files.join_path(self.path, f"*.{{{','.join(FORMATS)}}}")
        )
        return sorted(filter(self.find, {PurePosixPath(path).stem for path in paths}))

    def __contains__(self, name: str) -> bool:
        return self.find(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        path = self.find(name)
        if path is None:
            raise FileNotFoundError(f"No table {name!r} in {self.path}.")
        if path.endswith(".csv"):
            return read_csv(self.spark, path, schemas.get_ddl(name), self.single_line)
        if name not in schemas.COLUMNS:
            return self.spark.read.parquet(path)
        typed_df = self.spark.read.schema(schemas.get_ddl(name)).parquet(path)
        return typed_df.selectExpr(*schemas.COLUMNS[name])

    def row_count(self, name: str) -> DataFrame:
        """Return a single-row DataFrame with a Parquet table's ``table_name`` and ``row_count``."""
        no_columns_df = self.spark.read.schema(StructType()).parquet(self.find(name))
        return no_columns_df.agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table, soft-delete any copy in another format, and return the result.

        ``partition_by`` partitions a Parquet table by that column. The data is rebalanced first to
        split skewed partitions and avoid writing many small files.
        """
        path = files.join_path(self.path, f"{name}.{self.file_format}")
        written_df = self._write(path, df, partition_by)
        self.retire(name, set(FORMATS) - {self.file_format})
        return written_df

    def _write(self, path: str, df: DataFrame, partition_by: str | None) -> DataFrame:
        if self.file_format == "csv":
            df = serialize_nested_columns(df)
            write_csv(df, path)
            return read_csv(self.spark, path, df.schema.toDDL())
        if partition_by is None:
            df.write.parquet(path, mode="overwrite")
        else:
            rebalanced_df = df.hint("rebalance", partition_by)
            rebalanced_df.write.parquet(
                path, mode="overwrite", partitionBy=partition_by
            )
            if not files.glob(self.spark, files.join_path(path, f"{partition_by}=*")):
                # Empty input creates no partitions, so write an empty file to preserve the schema.
                df.limit(0).write.parquet(path, mode="append")
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def write_all(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        partition_by: Mapping[str, str] | None = None,
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, and return the written tables."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name](), (partition_by or {}).get(name))

        return run_concurrently(
            self.spark, {name: partial(build_and_write, name) for name in builders}
        )
