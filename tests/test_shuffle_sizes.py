"""Test the full-run steps that avoid shuffling large tables, and that their results stay exact."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from notegauge.kpis import gaps, monthly
from notegauge.operators import bitmaps
from notegauge.plans.cleaning_job import clean_encounters
from notegauge.quality import cleaning
from notegauge.sources.tables import TableFolder
from tests.building import make_encounter, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows

EDGE_IDS = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 2**32, 2**63 - 1]


@pytest.mark.parametrize(
    ("kind", "ids"), [("bigint", EDGE_IDS), ("string", [None, "", "a"])]
)
def test_distinct_counts_are_exact_for_edge_case_ids(spark, kind, ids):
    rows = [("all", key) for key in ids * 2] + [("none", None), (None, ids[-1])]
    df = make_df(spark, f"name string, id {kind}", rows)
    counts_df = bitmaps.with_distinct_counts(
        df, ["name"], [F.count("*").alias("rows")], ids="id"
    )
    expected = [("all", 2 * len(ids), len(ids) - 1), ("none", 1, 0), (None, 1, 1)]
    assert_same_rows(counts_df.collect(), expected)


@pytest.mark.parametrize("copies", [2, 3, 4])
def test_candidate_duplicates_include_each_duplicate_key_once(spark, copies):
    same_bitmap_key, other_bitmap_key = 5, 1000
    df = make_df(
        spark,
        "id bigint",
        [(key,) for key in [*EDGE_IDS * copies, same_bitmap_key, other_bitmap_key]],
    )
    candidate_counts = Counter(
        row.id for row in bitmaps.find_candidate_duplicate_keys(df, "id").collect()
    )
    assert candidate_counts == Counter(
        EDGE_IDS if copies == 2 else [*EDGE_IDS, same_bitmap_key]
    )


def test_cleaning_deduplicates_only_candidate_duplicates(
    shuffling_spark, folder_of, monkeypatch
):
    unique_visits = [make_encounter(n) for n in range(10, 60)]
    duplicate_visits = [make_encounter(n, patient_id=None) for n in (3, 2, 2)]
    dedup_input_ids = []
    original_deduplicate = cleaning.drop_repeats

    def recording_deduplicate(df):
        dedup_input_ids.extend(collect_sorted_rows(df, "encounter_id"))
        return original_deduplicate(df)

    monkeypatch.setattr(cleaning, "drop_repeats", recording_deduplicate)
    cleaned_df = clean_encounters(
        shuffling_spark, folder_of(encounters=unique_visits + duplicate_visits)
    )
    assert_same_rows(
        collect_sorted_rows(cleaned_df, "encounter_id"),
        [(n,) for n in (2, *range(10, 60))],
    )
    assert sorted(dedup_input_ids) == [(2,), (2,), (3,)]


def test_monthly_summary_plan_has_no_expand_node(spark, folder_of, capsys):
    visits_df = TableFolder(spark, folder_of(encounters=[make_encounter(1)]))[
        "encounters"
    ]
    monthly.compute_summary(visits_df).explain()
    assert not re.search(r"\bExpand\b", capsys.readouterr().out)


@pytest.mark.parametrize(
    ("count", "expected", "examined"),
    [(1, [(1, 200)], {1, 2}), (9, [(1, 200), (2, 200), (3, 100)], {1, 2, 3})],
)
def test_longest_gaps_processes_only_candidate_patients(
    shuffling_spark, folder_of, monkeypatch, count, expected, examined
):
    # Patients 1 and 2 tie only after rounding, and patient 4 is not in the patients table.
    gap_days = {1: 199.6, 2: 200.4, 3: 100, 4: 400}
    visits = [
        (
            2 * patient_id + visit_index,
            patient_id,
            datetime(2024, 1, 1) + timedelta(days),
            "Completed",
            "Z00",
        )
        for patient_id, gap in gap_days.items()
        for visit_index, days in enumerate((0, gap))
    ]
    schema = """encounter_id bigint, patient_id bigint, encounter_date timestamp_ntz,
        notes_status string, diagnosis_code string"""
    patient_rows = [(patient_id, "") for patient_id in (1, 2, 3)]
    patients_df = make_df(
        shuffling_spark, "patient_id bigint, name string", patient_rows
    )
    diagnoses_df = TableFolder(shuffling_spark, folder_of())["diagnoses"]
    processed_ids, original_spans = set(), gaps.spans

    def recording_spans(df):
        processed_ids.update(row.patient_id for row in df.collect())
        return original_spans(df)

    monkeypatch.setattr(gaps, "spans", recording_spans)
    longest_gaps_df = gaps.find_longest_gaps(
        make_df(shuffling_spark, schema, visits), patients_df, diagnoses_df, count
    )
    assert_same_rows(
        collect_sorted_rows(longest_gaps_df, "patient_id", "days_to_next"), expected
    )
    assert processed_ids == examined
