"""Tests for conforming the source export and sampling notes for audit."""

from __future__ import annotations

from notegauge.conform import queries, workflow
from notegauge.plans.conform_job import conform_source_export, stage_raw_export
from notegauge.sources.tables import TableFolder
from tests.building import make_encounter
from tests.comparing import collect_sorted_rows, fetch_sql_rows

# Synthetic export with the same headers as the EHR system's CSV files.
RAW_EXPORT = {
    "patients.csv": "Id,BIRTHDATE,RACE,FIRST,LAST,GENDER,CITY,STATE,ZIP\n"
    "p1,1980-05-06,,Ada,Example,f,Sampleton,North,00123\n",
    "providers.csv": "Id,NAME,SPECIALITY,ENCOUNTERS\nd1,Bo Sample,GENERAL PRACTICE,12\n",
    "encounters.csv": "Id,START,PATIENT,PROVIDER,ENCOUNTERCLASS,DESCRIPTION,REASONDESCRIPTION\n"
    "e1,2024-01-05T09:00:00Z,p1,d1,virtual,Check up,Asthma\n"
    "e2,2024-02-05T09:00:00Z,p1,d1,wellness,Check up,Asthma\n"
    "e3,2024-03-05T09:00:00Z,p9,d1,wellness,Check up,\n",
    "conditions.csv/b.csv": "PATIENT,ENCOUNTER,CODE,DESCRIPTION\n"
    'p1,e1,2,Stroke\np1,e1,3,"Viral sinusitis, mild"\n',
    "conditions.csv/a.csv": "PATIENT,ENCOUNTER,CODE,DESCRIPTION\np1,e1,1,Hypertension\n",
    "medications.csv": "START,PATIENT,ENCOUNTER,DESCRIPTION\n2024-01-05T09:00:00Z,p1,e1,Drops\n",
}


def test_conforms_raw_export_with_standard_diagnosis_codes(spark, tmp_path):
    for name, content in RAW_EXPORT.items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_text(content)
    stage_raw_export(spark, tmp_path / "raw", tmp_path / "staged")
    conditions_df = TableFolder(spark, tmp_path / "staged")["source_conditions"]
    assert collect_sorted_rows(conditions_df, "line_no", "condition_code") == [
        (1, "1"),
        (2, "2"),
        (3, "3"),
    ]

    reconciliation_df = conform_source_export(
        spark, tmp_path / "staged", tmp_path / "conformed"
    )
    assert ("encounters", 3, 0, 1, 2) in collect_sorted_rows(reconciliation_df)
    conformed = TableFolder(spark, tmp_path / "conformed")
    assert collect_sorted_rows(
        conformed["encounters"], "encounter_id", "encounter_type", "diagnosis_code"
    ) == [
        (1001, "In-Person", "J45"),
        (1002, "Telehealth", "J01"),
    ]
    assert collect_sorted_rows(conformed["patients"], "name", "zip_code") == [
        ("Ada Example", "00123")
    ]
    assert conformed["diagnoses"].count() == 31


def test_diagnosis_coding_uses_last_condition_even_if_null_or_empty(spark, folder_of):
    data_dir = folder_of(
        diagnoses=[(1, "A", "ache"), (2, "B", "burn")],
        source_encounters=[
            {"encounter_uid": uid, "reason_description": "Burn"} for uid in "xy"
        ],
        source_conditions=[
            (1, "x", None, None, "ache"),
            (2, "x", None, None, None),
            (3, "y", None, None, ""),
        ],
    )
    codes_df = queries.code_encounter_diagnoses(spark, data_dir)
    assert collect_sorted_rows(codes_df) == [
        ("x", "reason", "B"),
        ("y", "condition", "Z00"),
    ]


def test_audit_sample_is_deterministic_and_contains_only_completed_notes(
    spark, sample_dir
):
    completed_notes = fetch_sql_rows(
        sample_dir,
        """SELECT encounter_id, provider_id, note_quality_score FROM encounters
        WHERE notes_status IN ('Completed', 'Reviewed')""",
    )
    sample_rows = collect_sorted_rows(queries.draw_audit_sample(spark, sample_dir))
    assert sorted(row[:2] for row in sample_rows) == [
        (n, len(completed_notes)) for n in range(1, 151)
    ]
    assert len({row[2:] for row in sample_rows} & set(completed_notes)) == 150

    repartitioned_df = TableFolder(spark, sample_dir)["encounters"].repartition(5)
    assert (
        collect_sorted_rows(
            workflow.sample_notes_for_audit(repartitioned_df, 150, seed=42)
        )
        == sample_rows
    )
    assert (
        collect_sorted_rows(
            workflow.sample_notes_for_audit(repartitioned_df, 150, seed=1)
        )
        != sample_rows
    )


def test_audit_sample_returns_all_eligible_notes_when_below_sample_size(
    spark, folder_of
):
    encounters = [
        make_encounter(1, provider=None, quality=None),
        make_encounter(2, notes_status="Draft"),
    ]
    sample_df = queries.draw_audit_sample(spark, folder_of(encounters=encounters))
    assert collect_sorted_rows(sample_df) == [(1, 1, 1, None, None)]
