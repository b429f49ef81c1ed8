"""SparkSession setup for the command line and local development.

These settings do not affect results: every function in the package works with any session, in any
time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows plan building down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SINGLE_MACHINE_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xms4g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=768m"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    If ``local_cores`` is set, the session runs in local mode and is tuned for a single machine.
    Otherwise the master and resource settings are left to ``spark-submit``. ``overrides`` take
    precedence over the defaults.
    """
    conf = dict(_SETTINGS)
    if local_cores:
        conf |= _SINGLE_MACHINE_SETTINGS
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
    conf |= overrides or {}
    return SparkSession.builder.appName("notegauge").config(map=conf).getOrCreate()
