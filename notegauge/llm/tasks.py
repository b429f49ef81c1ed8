"""Shared operator utilities: corpus selection and bounded-memory Python transformations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from notegauge.operators.joins import lookup
from notegauge.sources.scratch import materialize

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_OUTPUT_BATCH = 512


def to_utf8_bytes(text: Column) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, with ``text`` as non-null binary."""
    return docs.select(docs[id_col].cast("long"), to_utf8_bytes(docs[text_col])).toDF(
        "doc_id", "text"
    )


def filter_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``doc_id`` and drop ids that ``decisions`` marks as not ``kept``.

    Only dropped or duplicated ids go into the lookup table. As long as it is small enough to
    broadcast, the remaining documents are not shuffled.
    """
    keyed_docs = docs.select(docs["doc_id"].cast("long"), F.struct("*")).toDF(
        "doc_id", "row"
    )
    keyed_docs = keyed_docs.where("doc_id IS NOT NULL")
    duplicate_ids = (
        keyed_docs.groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id", F.lit(True))
    )
    flagged_ids = (
        decisions.where("NOT kept").select("doc_id", "kept").union(duplicate_ids)
    )
    flagged_ids = materialize_and_free_shuffle(
        flagged_ids.groupBy("doc_id").agg(F.every("kept").alias("keeps_one"))
    )

    joined = lookup(keyed_docs, flagged_ids, "doc_id")
    kept_docs = joined.where("keeps_one IS NULL")
    if not flagged_ids.where("keeps_one").isEmpty():
        kept_docs = kept_docs.union(
            joined.where("keeps_one").dropDuplicates(["doc_id"])
        )
    return kept_docs.select("row.*")


def deterministic_uniform(key: Column, seed: int, salt: str) -> Column:
    """Return a hash-based pseudorandom value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed), F.lit(salt)), 11) / float(
        1 << 53
    )


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared scratch storage and free its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about 2 MB, unless the session already configures a size."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(2 << 20))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches; it yields batches as lists of columns."""
    use_small_batches(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(columns, arrow_schema.types)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], ddl: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing each row's values as positional arguments."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield from _rows_to_batches(
                result for row in _batches_to_rows([batch]) for result in func(*row)
            )

    return map_batches(df, process_partition, ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    ddl: str,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Stream each group's rows, without the key columns, through ``func`` to yield output rows.

    Unlike ``applyInArrow``, this avoids loading whole groups into memory and per-group UDF overhead.
    """
    num_keys = len(keys)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        groups = groupby(_batches_to_rows(batches), key=lambda row: row[:num_keys])
        return _rows_to_batches(
            result
            for _, group in groups
            for result in func(row[num_keys:] for row in group)
        )

    reordered = df.select(*keys, *(name for name in df.columns if name not in keys))
    return map_batches(
        reordered.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_partition,
        ddl,
    )


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _rows_to_batches(rows: Iterator[tuple]) -> Iterator[Sequence]:
    while chunk := list(islice(rows, _ROWS_PER_OUTPUT_BATCH)):
        yield list(zip(*chunk))
