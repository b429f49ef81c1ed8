"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Intermediate results are written as Parquet, so they survive executor loss, support column pruning,
and provide accurate size statistics for join planning.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from notegauge.sources import files

# Paths to delete when the innermost ``intermediates_discarded`` block exits.
_pending_cleanup: ContextVar[list[str]] = ContextVar("to_discard")

# Matches logical plan nodes that can emit any number of output rows per input row.
_ROW_GENERATING_NODE_PATTERN = re.compile(
    r"^[ :+-]*(Generate|MapIn|MapPartitions|FlatMap|\w*UDTF)", re.MULTILINE
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    app_dir = f"notegauge-{spark.sparkContext.applicationId}"
    return files.join_path(
        _get_checkpoint_dir(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}"
    )


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path for named tables, to be cleaned up by ``intermediates_discarded``."""
    path = new_scratch_path(spark, "tables")
    _pending_cleanup.get([]).append(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to scratch storage and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    _pending_cleanup.get([]).append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the rows are known to stay within ``spark.sql.autoBroadcastJoinThreshold``.

    This goes by Spark's estimate, which takes a join for the product of its sides unless one side's
    keys are unique. The estimate overlooks what an explode or a Python step adds, so rows behind
    one of those are never small until they are materialized. No job runs.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        plan.stats().sizeInBytes() <= threshold
        and not _ROW_GENERATING_NODE_PATTERN.search(plan.treeString())
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a reused or joined aggregate, unless it is small enough to recompute cheaply."""
    return df if is_broadcastable(df) else materialize(df)


@contextmanager
def intermediates_discarded(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block when it exits.

    DataFrames built in the block may depend on those tables, so write or collect them inside it.
    """
    paths: list[str] = []
    token = _pending_cleanup.set(paths)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for path in paths:
            file_system, hadoop_path = files.get_filesystem_and_path(spark, path)
            file_system.delete(hadoop_path, True)
