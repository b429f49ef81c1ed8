"""Live table of finished notes with no scribe activity starting within 24 hours after the visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notegauge.functions import dates, notes
from notegauge.streaming.live_table import LiveTable


class UnscribedEncounters(LiveTable):
    """Matches the encounter stream against the activity stream; either side may arrive first.

    A 24-hour window spans the end of one calendar day and the start of the next, so it contains
    an activity if and only if it contains the first or last activity of some day. The history
    therefore stores only those two timestamps per encounter and day, regardless of the number of
    activities. An encounter is deleted from the output when an activity in its window arrives.
    """

    key = ("encounter_id",)
    output_mode = "append"

    def changes(self) -> DataFrame:
        encounters = self.landing("encounters")
        finished = encounters.where(notes.is_finished() & notes.has_encounter_date())
        activity = self.landing("scribe_activity").dropna(subset="encounter_id")
        activity_starts = activity.select(
            "encounter_id",
            F.lit(True).alias("has_activity"),
            dates.truncate_to_day("start_time").alias("start_day"),
            F.col("start_time").alias("first_start"),
            F.col("start_time").alias("last_start"),
        )
        visits = finished.select("encounter_id", "provider_id", "encounter_date")
        return visits.unionByName(activity_starts, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = _merge_coverage_state(
            self.with_history(_merge_coverage_state(batch_df), batch_id)
        )
        state_df = self.history.upsert(batch_id, state_df)
        self.table.upsert(
            batch_id,
            _filter_uncovered(state_df),
            clear=state_df.where(notes.has_encounter_date()),
        )


def _merge_coverage_state(state_df: DataFrame) -> DataFrame:
    max_columns = ("provider_id", "encounter_date", "has_activity", "last_start")
    return state_df.groupBy("encounter_id", "start_day").agg(
        F.min("first_start").alias("first_start"),
        *[F.max(name).alias(name) for name in max_columns],
    )


def _filter_uncovered(state_df: DataFrame) -> DataFrame:
    """Return the encounters received so far that have no activity in their 24-hour window."""
    window_start = F.col("encounter_date")
    window_bounds = (window_start, window_start + F.expr("interval 24 hours"))
    in_window = F.col("first_start").between(*window_bounds) | F.col(
        "last_start"
    ).between(*window_bounds)
    reason = F.when(F.max("has_activity"), "outside window").otherwise("no activity")
    visit_time = F.max(window_start).over(Window.partitionBy("encounter_id"))
    received_df = state_df.withColumn("encounter_date", visit_time).where(
        notes.has_encounter_date()
    )
    coverage_df = received_df.groupBy("encounter_id").agg(
        F.max("provider_id").alias("provider_id"),
        F.max("encounter_date").alias("encounter_date"),
        reason.alias("reason"),
        F.count_if(in_window).alias("covering"),
    )
    return coverage_df.where(F.col("covering") == 0).drop("covering")
