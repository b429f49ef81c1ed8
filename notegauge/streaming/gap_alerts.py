"""Alerts for patients with a gap of more than 60 days between visits."""

from __future__ import annotations

from pyspark.sql import DataFrame

from notegauge.kpis import gaps
from notegauge.streaming.live_table import LiveTable


class VisitGapAlerts(LiveTable):
    """One alert per long gap, updated or deleted when a late-arriving visit falls within the gap.

    The history stores each patient's visit spans (see ``kpis.gaps``), at most seven per year
    regardless of the number of visits. Each batch recomputes the alerts of the patients it contains.
    """

    key = ("patient_id",)
    output_mode = "append"

    def changes(self) -> DataFrame:
        return self.landing("encounters")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        spans = gaps.merge_spans(self.with_history(gaps.spans(batch_df), batch_id))
        spans = self.history.upsert(batch_id, spans)
        long_gaps = gaps.find_long_gaps(
            spans, self.static["patients"], self.static["diagnoses"]
        )
        alerts = long_gaps.drop("patient_name", "diagnosis_code")
        self.table.upsert(batch_id, alerts, clear=spans.select(*self.key).distinct())
