"""Entry point for running a live table by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notegauge.sources.keyed_table import DEFAULT_BUCKETS
from notegauge.streaming.aggregates import (
    DailyQualityMonitor,
    DeduplicatedEncounters,
    ProviderSla,
)
from notegauge.streaming.coverage import UnscribedEncounters
from notegauge.streaming.gap_alerts import VisitGapAlerts
from notegauge.streaming.live_table import DEFAULT_COMPACT_EVERY, LiveTable

LIVE_TABLES: dict[str, type[LiveTable]] = {
    "daily_quality": DailyQualityMonitor,
    "encounters": DeduplicatedEncounters,
    "provider_sla": ProviderSla,
    "unscribed": UnscribedEncounters,
    "visit_gaps": VisitGapAlerts,
}


def follow(
    spark: SparkSession,
    data_dir: str,
    table: str,
    store_dir: str,
    static_dir: str | None = None,
    files_per_batch: int | None = None,
    partitions: int | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
    every: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Update a live table from newly landed files and return its contents.

    ``table`` is daily_quality, encounters, provider_sla, unscribed or visit_gaps. If ``every`` is
    set to a trigger interval (e.g. '1 minute'), the query keeps polling until it is stopped.
    """
    if table not in LIVE_TABLES:
        raise ValueError(
            f"Unknown live table {table!r}; choose from {sorted(LIVE_TABLES)}."
        )
    live_table = LIVE_TABLES[table](
        spark,
        data_dir,
        store_dir,
        static_dir,
        files_per_batch=files_per_batch,
        partitions=partitions,
        compact_every=compact_every,
        buckets=buckets,
    )
    live_table.start(every).awaitTermination()
    return live_table.read()
