"""Tests for batch cleaning, incremental cleaning and defect injection."""

from __future__ import annotations

from datetime import datetime, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from notegauge import sql_statements
from notegauge.functions.notes import QUALITY_COLUMN, TURNAROUND_COLUMN
from notegauge.quality import cleaning, defects, queries
from notegauge.quality.incremental import CleanedEncounterStore
from notegauge.sources import schemas
from notegauge.sources.tables import TableFolder
from tests.building import make_encounter, provider
from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows

ENCOUNTER_COLUMNS = list(schemas.COLUMNS["encounters"])


def cleaned(spark, data_dir, column):
    tables = TableFolder(spark, data_dir)
    cleaned_df = cleaning.clean(tables["encounters"], tables["providers"])
    return dict(collect_sorted_rows(cleaned_df, "encounter_id", column))


def test_deduplication_keeps_lowest_id_per_day_and_treats_nulls_as_equal(
    spark, folder_of
):
    encounters = [
        make_encounter(5, "2024-01-15 00:00", patient_id=1),
        make_encounter(
            4, "2024-01-15 23:59", patient_id=1, encounter_type=" in-person "
        ),
        make_encounter(
            6, "2024-01-16 00:00", patient_id=1, encounter_type="TELEHEALTH"
        ),
        make_encounter(8, None, patient_id=None, provider=None),
        make_encounter(7, None, patient_id=None, provider=None, encounter_type=None),
    ]
    types = cleaned(spark, folder_of(encounters=encounters), "encounter_type")
    assert types == {4: "In-Person", 6: "Telehealth", 7: None}


def test_quality_imputation_falls_back_to_median_of_imputed_column(spark, folder_of):
    scores = [(1, 0.5), (1, 0.6), (1, None), (1, None), (2, 0.9)]
    scores += [(None, 1.0), (None, None), (3, None)]
    encounters = [
        make_encounter(n, provider=provider_id, quality=score)
        for n, (provider_id, score) in enumerate(scores)
    ]
    imputed = cleaned(spark, folder_of(encounters=encounters), QUALITY_COLUMN)
    assert [imputed[n] for n in (2, 3, 6, 7)] == [0.55, 0.55, 0.575, 0.575]


def test_out_of_range_turnarounds_are_imputed_with_specialty_median(spark, folder_of):
    turnarounds = [(1, 0.0), (2, 300.0), (1, -1.0), (2, 300.01), (3, None)]
    turnarounds += [(9, 10.0), (9, 20.0), (9, None)]
    encounters = [
        make_encounter(n, provider=provider_id, tat=tat)
        for n, (provider_id, tat) in enumerate(turnarounds)
    ]
    providers = [provider(1), provider(2), provider(3, "Neurology")]
    imputed = cleaned(
        spark, folder_of(encounters=encounters, providers=providers), TURNAROUND_COLUMN
    )
    assert [imputed[n] for n in range(8)] == [0, 300, 150, 150, 85, 10, 20, 85]


@pytest.fixture
def sound_dir(folder_of):
    start = datetime(2024, 1, 1)
    return folder_of(
        encounters=[make_encounter(n, start + timedelta(hours=n)) for n in range(1049)]
    )


def test_injected_defects_have_exact_counts_and_are_detected_by_cleaning(
    spark, sound_dir, tmp_path
):
    dirty_df = queries.inject_test_defects(spark, sound_dir, tmp_path)
    rows = dirty_df.collect()
    baseline_df = TableFolder(spark, tmp_path)["baseline_encounters"]
    baseline_by_id = {row.encounter_id: row for row in baseline_df.collect()}
    expected_counts = {"quality_nulled": 31, "tat_nulled": 20, "type_lowered": 10}
    assert {
        flag: sum(row[flag] for row in rows if not row.is_copy)
        for flag in expected_counts
    } == expected_counts
    assert sorted(row.encounter_id for row in rows if row.is_copy) == list(
        range(1049, 1054)
    )
    assert len({row.source_encounter_id for row in rows if row.is_copy}) == 5
    assert sorted(row[TURNAROUND_COLUMN] for row in rows if row.tat_impossible) == [
        -15,
        350,
        400,
    ]
    for row in rows:
        assert (
            row.encounter_date == baseline_by_id[row.source_encounter_id].encounter_date
        )
        assert row[QUALITY_COLUMN] == (None if row.quality_nulled else 0.9)
        assert row.encounter_type == ("in-person" if row.type_lowered else "In-Person")
        assert row.tat_impossible or row[TURNAROUND_COLUMN] == (
            None if row.tat_nulled else 30
        )

    originals = [row for row in rows if not row.is_copy]
    report_df = cleaning.build_step_report(dirty_df, cleaning.drop_repeats(dirty_df))
    assert dict(collect_sorted_rows(report_df, "step", "rows_affected")) == {
        "Fix casing": sum(row.type_lowered for row in rows),
        "Remove duplicates": 5,
        "Remove bad TAT": sum(row.tat_impossible for row in originals),
        "Fill quality nulls": 31,
        "Fill TAT nulls": sum(
            row.tat_impossible or row.tat_nulled for row in originals
        ),
        "Final": 5,
    }


def test_defect_injection_depends_on_seed_not_row_order(spark, sound_dir):
    encounters_df = TableFolder(spark, sound_dir)["encounters"]
    dirty_rows = collect_sorted_rows(defects.inject_defects(encounters_df))
    assert (
        collect_sorted_rows(defects.inject_defects(encounters_df.repartition(7)))
        == dirty_rows
    )
    assert (
        collect_sorted_rows(defects.inject_defects(encounters_df, seed=43))
        != dirty_rows
    )


def test_round_trip_matches_sql_cleaning_of_dirty_data(spark, awkward_dir, folder_of):
    tables = TableFolder(spark, awkward_dir)
    ground_truth = {row.encounter_id: row for row in tables["encounters"].collect()}
    dirty_rows = defects.inject_defects(tables["encounters"]).collect()
    dirty_dir = folder_of(
        encounters=dirty_rows, providers=tables["providers"].collect()
    )
    statement = sql_statements.load()["clean_encounters"]
    cleaned_by_id = {
        r[0]: dict(zip(ENCOUNTER_COLUMNS, r))
        for r in fetch_sql_rows(dirty_dir, statement)
    }

    def build_expected_row(flag, column=None):
        ids = [row.encounter_id for row in dirty_rows if row[flag]]
        pairs = [
            (cleaned_by_id[n][column], ground_truth[n][column])
            for n in ids
            if column and n in cleaned_by_id
        ]
        errors = [
            abs(imputed - original)
            for imputed, original in pairs
            if original is not None and 0 <= original <= 300
        ]
        return flag, len(ids), 0, fmean(errors) if errors else None

    expected = [
        build_expected_row("quality_nulled", QUALITY_COLUMN),
        build_expected_row("tat_nulled", TURNAROUND_COLUMN),
        build_expected_row("type_lowered"),
        build_expected_row("is_copy"),
        build_expected_row("tat_impossible", TURNAROUND_COLUMN),
    ]
    assert_same_rows(
        queries.cleaning_round_trip(spark, awkward_dir).collect(), expected
    )


def test_cleaning_is_idempotent(spark, awkward_dir):
    tables = TableFolder(spark, awkward_dir)
    cleaned_df = cleaning.clean(tables["encounters"], tables["providers"])
    assert collect_sorted_rows(
        cleaning.clean(cleaned_df, tables["providers"])
    ) == collect_sorted_rows(cleaned_df)


def test_rejects_partially_written_cleaning_output(spark, awkward_dir, tmp_path):
    (tmp_path / "cleaned_encounters.parquet").mkdir()
    with pytest.raises(FileNotFoundError, match="finished"):
        queries.cleaning_impact_by_month(spark, awkward_dir, cleaned_dir=tmp_path)


def test_quarantine_stores_full_rows_with_all_violations(spark, folder_of, tmp_path):
    data_dir = folder_of(
        encounters=[make_encounter(1, provider=None)], quality_audit_log=[(8, 1)]
    )
    queries.quarantine_orphan_rows(spark, data_dir, tmp_path)
    quarantine = TableFolder(spark, tmp_path)
    (row,) = quarantine["quarantine_encounters"].collect()
    assert row[:-1] == TableFolder(spark, data_dir)["encounters"].first()
    assert row.faults == [("patient_id", 1, "unknown"), ("provider_id", None, "null")]
    assert quarantine["quarantine_quality_audit_log"].isEmpty()


def test_incremental_store_matches_full_recompute_after_each_batch(
    spark, awkward_dir, tmp_path
):
    tables = TableFolder(spark, awkward_dir)
    encounters_df = tables["encounters"]
    providers_df = tables["providers"]
    store = CleanedEncounterStore(spark, tmp_path)
    # Load high IDs first so that later batches supersede stored rows. The batches overlap.
    for min_id, max_id in [(1200, 9999), (400, 1300), (-100, 500)]:
        batch_df = encounters_df.where(F.col("encounter_id").between(min_id, max_id))
        assert store.apply(batch_df, providers_df)
        recomputed_df = cleaning.clean(
            encounters_df.where(F.col("encounter_id") >= min_id), providers_df
        )
        expected = collect_sorted_rows(recomputed_df, *ENCOUNTER_COLUMNS)
        assert_same_rows(
            collect_sorted_rows(store.read(), *ENCOUNTER_COLUMNS), expected
        )
    store.compact()
    assert not store.apply(encounters_df, providers_df)
    assert_same_rows(collect_sorted_rows(store.read(), *ENCOUNTER_COLUMNS), expected)


def test_interrupted_batch_can_be_retried(spark, folder_of, tmp_path, monkeypatch):
    first_batch_dir = folder_of(
        encounters=[make_encounter(5, quality=0.5), make_encounter(6, quality=None)]
    )
    second_batch_dir = folder_of(
        encounters=[make_encounter(4, patient_id=5, quality=0.7)]
    )
    columns = ("encounter_id", QUALITY_COLUMN, "quality_filled")
    queries.apply_delivery(spark, first_batch_dir, tmp_path)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(CleanedEncounterStore, "_update_turnarounds", raise_interrupt)
        queries.apply_delivery(spark, second_batch_dir, tmp_path)
    unchanged_df = CleanedEncounterStore(spark, tmp_path).read()
    assert collect_sorted_rows(unchanged_df, *columns) == [
        (5, 0.5, False),
        (6, 0.5, True),
    ]
    retried_df = queries.apply_delivery(spark, second_batch_dir, tmp_path)
    assert collect_sorted_rows(retried_df, *columns) == [
        (4, 0.7, False),
        (6, 0.7, True),
    ]


def test_batch_rewrites_only_affected_providers(
    spark, awkward_dir, folder_of, tmp_path
):
    queries.apply_delivery(spark, awkward_dir, tmp_path)
    batch_dir = folder_of(encounters=[make_encounter(10**6, provider=3)])
    queries.apply_delivery(spark, batch_dir, tmp_path, static_dir=awkward_dir)
    for table in ("visits", "qualities", "profiles"):
        changes_df = spark.read.parquet(f"{tmp_path}/{table}/changes-0000000001")
        assert set(collect_sorted_rows(changes_df, "provider_id")) == {(3,)}


def test_specialty_change_reassigns_historical_turnarounds(spark, folder_of, tmp_path):
    turnarounds = [(1, 10.0), (2, 50.0), (3, 90.0), (1, None), (2, None), (3, None)]
    encounters = [
        make_encounter(n, provider=provider_id, tat=tat)
        for n, (provider_id, tat) in enumerate(turnarounds)
    ]

    def apply_and_collect_imputed(batch, specialty):
        providers = [provider(1), provider(2, specialty), provider(3, "Neurology")]
        data_dir = folder_of(encounters=batch, providers=providers)
        imputed_df = queries.apply_delivery(spark, data_dir, tmp_path).where(
            "tat_filled"
        )
        return collect_sorted_rows(imputed_df, "provider_id", TURNAROUND_COLUMN)

    assert apply_and_collect_imputed(encounters, "Cardiology") == [
        (1, 30.0),
        (2, 30.0),
        (3, 90.0),
    ]
    assert apply_and_collect_imputed([make_encounter(9, tat=20.0)], "Neurology") == [
        (1, 15.0),
        (2, 70.0),
        (3, 70.0),
    ]
