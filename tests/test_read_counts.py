"""Test how often jobs scan their large tables, and that shared scans keep the results exact."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from notegauge import sql_statements
from notegauge.functions.notes import TURNAROUND_COLUMN
from notegauge.kpis import monthly
from notegauge.plans import full_run
from notegauge.plans.cleaning_job import clean_encounters
from notegauge.plans.handover_job import publish_csv_handover
from notegauge.quality import cleaning, integrity, profiling
from notegauge.quality.incremental import CleanedEncounterStore
from notegauge.sources.tables import TableFolder
from tests.building import make_encounter, make_df, provider
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows

STATEMENTS = sql_statements.load()


def count_table_scans(df) -> Counter[str]:
    """Count the scans of each table in the optimised plan, keyed by file or directory name."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    table_names = [
        leaf.relation().location().rootPaths().head().getName()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    return Counter(table_names)


@pytest.fixture
def written(monkeypatch) -> dict[str, Counter[str]]:
    """Record ``count_table_scans`` for every table the test writes, keyed by output path."""
    scans_by_path = {}

    def wrap_write(original_write):
        def recording_write(writer, path, **options):
            scans_by_path[str(path)] = count_table_scans(writer._df)
            original_write(writer, path, **options)

        return recording_write

    for name in ("csv", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
        )
    return scans_by_path


def test_csv_handover_parses_cleaned_visits_once(spark, folder_of, tmp_path, written):
    visits = [
        make_encounter(1, diagnosis_code=""),
        make_encounter(2, provider=None, diagnosis_code="007"),
    ]
    totals_df = publish_csv_handover(spark, folder_of(encounters=visits * 2), tmp_path)
    assert sum(written.values(), Counter())["cleaned_encounters.csv"] == 1

    code_totals_df = totals_df.where(
        "output_name = 'cleaned_encounters' AND column_name = 'diagnosis_code'"
    )
    assert collect_sorted_rows(
        code_totals_df, "row_count", "null_count", "control_total"
    ) == [(2, 1, 3.0)]
    assert collect_sorted_rows(TableFolder(spark, tmp_path)["integrity_report"]) == [
        ("encounters", "patient_id", "2"),
        ("encounters", "provider_id", "2"),
    ]
    assert {path.parent for path in map(Path, written) if path.exists()} == {tmp_path}


def test_cleaning_reports_share_scans(shuffling_spark, awkward_dir, tmp_path, written):
    clean_encounters(shuffling_spark, awkward_dir, tmp_path)
    reports = {
        "cleaning_report": ("cleaning_report", 1),
        "data_quality_audit": ("audit_data_quality", 1),
        "integrity_report": ("referential_integrity_report", 2),
    }
    for table, (query, expected_scans) in reports.items():
        path = f"{tmp_path}/{table}.parquet"
        assert_matches_sql(
            shuffling_spark.read.parquet(path), awkward_dir, STATEMENTS[query]
        )
        scan_counts = written[path]
        assert (
            scan_counts["encounters.parquet"]
            + scan_counts["cleaned_encounters.parquet"]
            == expected_scans
        )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_profile_counts_duplicate_all_null_rows(request, session):
    rows = [(None, None)] * 3 + [(1, "a"), (1, "a"), (1, ""), (200, None), (400, None)]
    df = make_df(request.getfixturevalue(session), "id bigint, name string", rows)
    assert collect_sorted_rows(
        profiling.profile_tables({"full": df, "empty": df.limit(0)})
    ) == [
        ("empty", "id", 0, 0, None, 0, 0),
        ("empty", "name", 0, 0, None, 0, 0),
        ("full", "id", 8, 3, 37.5, 8, 3),
        ("full", "name", 8, 5, 62.5, 8, 3),
    ]


def test_foreign_keys_match_only_their_own_parent_table(shuffling_spark):
    rows = [(1, 7, 8), (2, 8, 7), (2, 8, 7), (3, None, 8)]
    df = make_df(
        shuffling_spark, "id bigint, patient_id bigint, provider_id bigint", rows
    )
    parent_dfs = {
        "patient_id": make_df(
            shuffling_spark, "patient_id bigint", [(7,), (7,), (None,)]
        ),
        "provider_id": make_df(shuffling_spark, "provider_id bigint", [(8,)]),
    }
    expected = [
        (2, [("patient_id", 8, "unknown"), ("provider_id", 7, "unknown")]),
        (3, [("patient_id", None, "null")]),
    ]
    assert_same_rows(
        collect_sorted_rows(integrity.find_orphan_rows(df, parent_dfs), "id", "faults"),
        expected,
    )


def test_distinct_patient_and_provider_counts_share_one_scan(spark, folder_of):
    id_pairs = [(1, 1), (1, 1), (2, 1), (65, None), (None, 2)]
    visits = [
        make_encounter(1, patient_id=patient_id, provider=provider_id)
        for patient_id, provider_id in id_pairs
    ]
    visits.append(make_encounter(2, "2024-02-01 09:00", patient_id=None, provider=None))
    summary_df = monthly.compute_summary(
        TableFolder(spark, folder_of(encounters=visits))["encounters"]
    )
    counts = collect_sorted_rows(
        summary_df, "month", "total_encounters", "unique_patients", "unique_providers"
    )
    assert counts == [("2024-01", 5, 3, 2), ("2024-02", 1, 0, 0)]
    assert count_table_scans(summary_df) == {"encounters.parquet": 2}


@pytest.mark.parametrize(
    ("times", "date_keys"),
    [
        (
            ["2024-02-28 23:59", None, "2024-03-01 00:00"],
            [20240228, 20240229, 20240301],
        ),
        ([None], []),
    ],
)
def test_full_run_builds_date_dimension_from_daily_trends(
    spark, folder_of, tmp_path, written, times, date_keys
):
    visits = [
        make_encounter(n, timestamp, tat=None, quality=None)
        for n, timestamp in enumerate(times)
    ]
    data_dir = folder_of(encounters=visits)
    jobs = full_run._jobs(str(tmp_path))
    for name in ("cleaning", "kpis", "star"):
        jobs[name](spark, data_dir, f"{tmp_path}/{name}")
    path = f"{tmp_path}/star/dim_dates.parquet"
    assert collect_sorted_rows(spark.read.parquet(path), "date_key") == [
        (key,) for key in date_keys
    ]
    assert written[path] == {"kpi_daily_trends.parquet": 1}


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_incremental_batch_scans_stored_histograms_once(
    request, session, folder_of, tmp_path, written
):
    spark = request.getfixturevalue(session)
    first_batch = [
        make_encounter(11, quality=0.2, tat=10.0),
        make_encounter(12, quality=None, tat=None),
        make_encounter(13, None, patient_id=None, provider=None, quality=0.1, tat=90.0),
        make_encounter(14, provider=9, quality=None, tat=301.0),
        make_encounter(15, quality=None, tat=None),
    ]
    second_batch = [
        make_encounter(1, patient_id=11, quality=None, tat=None),
        make_encounter(2, patient_id=12, quality=0.8, tat=50.0),
        make_encounter(3, None, patient_id=None, provider=None, quality=None, tat=-1.0),
    ]
    store = CleanedEncounterStore(spark, tmp_path, buckets=2)
    for batch in (first_batch, second_batch * 2):
        written.clear()
        tables = TableFolder(
            spark, folder_of(encounters=batch, providers=[provider(1)])
        )
        assert store.apply(tables["encounters"], tables["providers"])

    scan_counts = sum(written.values(), Counter())
    # The first version's visits and quality histograms are each scanned once.
    assert scan_counts["changes-0000000000"] == 2
    assert (
        written[f"{tmp_path}/totals/0000000001/{TURNAROUND_COLUMN}.parquet"][
            "changes-0000000001"
        ]
        == 1
    )
    assert not store.apply(tables["encounters"].limit(0), tables["providers"])
    combined_df = TableFolder(spark, folder_of(encounters=first_batch + second_batch))[
        "encounters"
    ]
    expected = collect_sorted_rows(
        cleaning.clean(combined_df, tables["providers"]), *combined_df.columns
    )
    assert_same_rows(collect_sorted_rows(store.read(), *combined_df.columns), expected)
