"""Tests for streaming tables: late-arriving data, corrections, and mid-batch failure recovery."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from notegauge.kpis import queries as kpis
from notegauge.streaming.aggregates import (
    DailyQualityMonitor,
    DeduplicatedEncounters,
    ProviderSla,
)
from notegauge.streaming.coverage import UnscribedEncounters
from notegauge.streaming.gap_alerts import VisitGapAlerts
from notegauge.streaming.queries import LIVE_TABLES, follow
from tests import awkward
from tests.building import make_encounter, provider, write_file
from tests.comparing import assert_same_rows, collect_sorted_rows

START_TIME = datetime(2024, 1, 1, 9)


@pytest.fixture
def land(tmp_path):
    """Return a function that writes rows to a new Parquet file in a table's landing directory."""
    file_ids = count()

    def write_rows(table, *rows):
        write_file(
            tmp_path / f"{table}.parquet" / f"{next(file_ids)}.parquet", table, rows
        )

    return write_rows


def test_late_row_updates_anomaly_flags_for_subsequent_days(spark, tmp_path, land):
    monitor = DailyQualityMonitor(spark, tmp_path, tmp_path / "store")
    land(
        "encounters",
        *[make_encounter(n, START_TIME + timedelta(n)) for n in range(1, 6)],
    )
    land("encounters", make_encounter(6, START_TIME + timedelta(6), quality=0.2))
    assert monitor.catch_up().where("anomaly_flag != 'Normal'").isEmpty()
    land("encounters", make_encounter(0, START_TIME))
    flagged_df = monitor.catch_up().where("anomaly_flag != 'Normal'")
    assert collect_sorted_rows(flagged_df, "day", "rolling_7d_quality") == [
        ((START_TIME + timedelta(6)).date(), 0.8)
    ]


def test_deduplication_keeps_lowest_id_when_it_arrives_late(spark, tmp_path, land):
    dedup_table = DeduplicatedEncounters(
        spark, tmp_path, tmp_path / "store", compact_every=1
    )
    columns = ("encounter_id", "encounter_type", "note_turnaround_minutes", "copies")
    land(
        "encounters",
        make_encounter(9, patient_id=None),
        make_encounter(8, patient_id=None),
    )
    assert collect_sorted_rows(dedup_table.catch_up(), *columns) == [
        (8, "In-Person", 30.0, 2)
    ]
    land(
        "encounters",
        make_encounter(7, patient_id=None, tat=-1.0, encounter_type=" telehealth"),
    )
    assert collect_sorted_rows(dedup_table.catch_up(), *columns) == [
        (7, "Telehealth", None, 3)
    ]
    assert not (tmp_path / "store" / "checkpoint" / "state").exists()


def test_monthly_provider_sla_accumulates_across_batches(
    spark, tmp_path, land, folder_of
):
    static_dir = folder_of(providers=[provider(1)])
    sla_table = ProviderSla(
        spark, tmp_path, tmp_path / "store", static_dir, files_per_batch=1
    )
    land(
        "encounters",
        make_encounter(1, tat=60.0),
        make_encounter(2, provider=2),
        make_encounter(3, tat=0.0),
    )
    land("encounters", make_encounter(4, tat=60.5), make_encounter(5, tat=10.0))
    assert collect_sorted_rows(sla_table.catch_up()) == [
        (1, "2024-01", 60, 3, 1, 60.5, 66.7)
    ]


def test_late_activity_updates_then_retracts_unscribed_encounter(spark, tmp_path, land):
    unscribed_table = UnscribedEncounters(spark, tmp_path, tmp_path / "store")
    window_end = START_TIME + timedelta(hours=24)
    land("scribe_activity", (1, 1, 2, START_TIME), (2, 1, 3, None))
    land("encounters", make_encounter(1, START_TIME))
    assert collect_sorted_rows(
        unscribed_table.catch_up(), "encounter_id", "reason"
    ) == [(1, "no activity")]

    land("encounters", make_encounter(2, START_TIME), make_encounter(3, START_TIME))
    out_of_window_times = [
        START_TIME - timedelta.resolution,
        window_end + timedelta.resolution,
    ]
    land(
        "scribe_activity",
        *[(3 + n, 1, 1, start) for n, start in enumerate(out_of_window_times)],
    )
    reasons = collect_sorted_rows(unscribed_table.catch_up(), "encounter_id", "reason")
    assert reasons == [(1, "outside window"), (3, "outside window")]

    land("scribe_activity", (5, 1, 1, window_end))
    assert collect_sorted_rows(unscribed_table.catch_up(), "encounter_id") == [(3,)]


def test_late_encounters_update_then_retract_gap_alert(
    spark, tmp_path, land, folder_of
):
    static_dir = folder_of(patients=[(1,)])
    alerts_table = VisitGapAlerts(
        spark, tmp_path, tmp_path / "store", static_dir, compact_every=2
    )

    def ingest_and_collect_alerts(*day_offsets):
        land(
            "encounters",
            *[
                make_encounter(n, START_TIME + timedelta(n), patient_id=1)
                for n in day_offsets
            ],
        )
        return collect_sorted_rows(
            alerts_table.catch_up(), "encounter_id", "days_to_next"
        )

    assert ingest_and_collect_alerts(0, 120) == [(0, 120)]
    assert ingest_and_collect_alerts(50) == [(50, 70)]
    assert ingest_and_collect_alerts(60) == []


@pytest.mark.parametrize("kind", LIVE_TABLES.values())
def test_batch_replay_is_idempotent(spark, tmp_path, land, awkward_dir, kind):
    rows_by_table = awkward.tables()
    for offset in (0, 1):
        for table in ("encounters", "scribe_activity"):
            land(table, *rows_by_table[table][offset::2])

    class FailBeforeCommitTable(kind):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            assert batch_id == 0, "stopped before the batch was marked as done"

    dirs = (tmp_path, tmp_path / "store", awkward_dir)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        FailBeforeCommitTable(spark, *dirs, files_per_batch=1).catch_up()
    resumed_df = kind(spark, *dirs, files_per_batch=1).catch_up()
    single_batch_df = kind(spark, awkward_dir, tmp_path / "other store").catch_up()
    assert_same_rows(resumed_df.collect(), single_batch_df.collect())


def test_streaming_result_matches_batch_result(spark, tmp_path, awkward_dir):
    streamed_df = follow(spark, awkward_dir, "daily_quality", tmp_path, partitions=2)
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        kpis.daily_anomaly_flags(spark, awkward_dir)
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
