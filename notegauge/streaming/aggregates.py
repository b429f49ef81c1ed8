"""Live tables that maintain running aggregates with fixed-size state per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.functions import dates, notes
from notegauge.kpis import daily, monthly, sla
from notegauge.quality import cleaning
from notegauge.streaming.live_table import LiveTable


class DailyQualityMonitor(LiveTable):
    """Daily means with anomaly flags, updated as late data arrives.

    A late row also changes the rolling means of the following days, so every batch recomputes the
    flags for the whole series. The series has only one row per day, which bounds its size.
    """

    key = ("day",)
    output_mode = "complete"

    def changes(self) -> DataFrame:
        return daily.compute_scored_means(self.landing("encounters"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, daily.with_monitor_flags(batch_df))


class DeduplicatedEncounters(LiveTable):
    """Normalized encounters, deduplicated by visit key, with a count of copies per visit.

    The row with the lowest encounter_id seen so far is kept. The output table also serves as the
    history table, so the stream needs no additional state.
    """

    key = cleaning.VISIT_KEY
    output_mode = "append"

    def __init__(self, *args, **kwargs) -> None:
        super().__init__(*args, **kwargs)
        self.table = self.history

    def changes(self) -> DataFrame:
        encounters = cleaning.with_visit_day(
            cleaning.normalize_encounters(self.landing("encounters"))
        )
        return encounters.withColumn("copies", F.lit(1).cast("bigint"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Structs compare by their first field, which is the encounter_id.
        min_id_record = F.min(
            F.struct(*batch_df.drop(*self.key, "copies").columns)
        ).alias("survivor")
        by_visit = self.with_history(batch_df, batch_id).groupBy(*self.key)
        deduped_df = by_visit.agg(
            min_id_record, F.sum("copies").alias("copies")
        ).select("*", "survivor.*")
        self.table.upsert(batch_id, deduped_df.select(*batch_df.columns))

    def read(self) -> DataFrame:
        return super().read().drop("visit_day")


class ProviderSla(LiveTable):
    """Monthly note counts and turnaround SLA breaches for each known provider.

    The providers table is joined to the updated monthly aggregates, not to the raw stream.
    """

    key = ("provider_id", "month")

    def changes(self) -> DataFrame:
        encounters = self.landing("encounters")
        month = dates.truncate_to_month("encounter_date").alias("month")
        grouped = encounters.where(
            notes.has_encounter_date() & notes.has_positive_turnaround()
        ).groupBy("provider_id", month)
        return grouped.agg(
            *sla.timeliness_counts(), F.max(notes.TURNAROUND_COLUMN).alias("worst_tat")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        metrics_df = sla.compute_target_metrics(
            batch_df.join(self.static["providers"], "provider_id")
        )
        updates_df = monthly.with_month_label(metrics_df).select(
            *self.key,
            "target_tat",
            "total_notes",
            (F.col("total_notes") - F.col("in_time")).alias("breaches"),
            "worst_tat",
            "sla_compliance_pct",
        )
        self.table.upsert(batch_id, updates_df)
