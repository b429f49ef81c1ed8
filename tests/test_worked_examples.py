"""Check query output against hand-calculated results on small synthetic tables."""

from __future__ import annotations

from datetime import date, datetime
from math import sqrt

import pytest

from notegauge.catalog import COMMANDS
from tests.building import make_encounter, provider, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.pooling import prefetch_results

HEART, GENERAL = "Cardiology", "General Practice"
parse_timestamp = datetime.fromisoformat

# Cleaning drops encounter 2 (duplicate), normalizes the type of 3, and imputes 4 (TAT 60, quality 0.9).
CLINIC_TABLES = {
    "encounters": [
        (
            1,
            1,
            1,
            parse_timestamp("2023-12-31 09:00"),
            "In-Person",
            "J45",
            None,
            "Completed",
            60,
            0.8,
        ),
        (
            2,
            1,
            1,
            parse_timestamp("2023-12-31 15:00"),
            "Telehealth",
            "J45",
            None,
            "Completed",
            20,
            0.6,
        ),
        (
            3,
            2,
            1,
            parse_timestamp("2024-01-01 09:00"),
            " telehealth",
            "J45",
            None,
            "Reviewed",
            80,
            1.0,
        ),
        (
            4,
            3,
            1,
            parse_timestamp("2024-01-02 09:00"),
            "Telehealth",
            "S72",
            None,
            "Draft",
            400,
            None,
        ),
        (
            5,
            2,
            2,
            parse_timestamp("2024-01-02 09:00"),
            "Telehealth",
            None,
            None,
            "Completed",
            10,
            0.85,
        ),
        (
            6,
            2,
            3,
            parse_timestamp("2024-01-02 09:00"),
            "",
            "J45",
            None,
            "Completed",
            40,
            0.7,
        ),
        (
            7,
            9,
            3,
            parse_timestamp("2024-03-01 08:00"),
            "In-Person",
            "X99",
            None,
            "done",
            0,
            0.9,
        ),
        (8, None, 4, None, None, "S72", None, "Completed", 50, 1.05),
    ],
    "providers": [
        provider(1),
        provider(2),
        provider(3, GENERAL),
        provider(4, None, "South"),
        provider(5, "Neurology"),
    ],
    "patients": [
        (1, "Ann", date(2025, 1, 1), "Female", "Private"),
        (2, "Bob", date(2007, 6, 30), "Male", "Medicare"),
        (3, None, date(2007, 7, 1), "female", "Private"),
    ],
    "diagnoses": [(1, "J45", "Asthma", "Chronic"), (2, "S72", "Fracture", "Acute")],
    "scribes": [
        (1, "Sam", 6, "Morning"),
        (2, "Tia", 18, "Night"),
        (3, "Uma", 0, "Evening"),
    ],
    "scribe_activity": [
        *[
            (
                1,
                1,
                1,
                parse_timestamp("2024-01-01 09:00"),
                parse_timestamp("2024-01-01 09:10:03"),
                2,
                0.8,
            )
        ]
        * 2,
        (
            2,
            1,
            2,
            parse_timestamp("2024-01-02 09:00"),
            parse_timestamp("2024-01-02 08:59:57"),
            None,
            0.5,
        ),
        (3, 2, 1, None, None, 1, 0.9),
        (4, 2, 6, parse_timestamp("2024-01-02 09:00"), None, 1, 1.0),
    ],
    "quality_audit_log": [
        *[(1, 1, None, 0.8, 0.7, None, "Omission")] * 2,
        (2, 2, None, 0.6, 0.7, None, "Coding"),
        (3, 6, None, 0.7, None, None, None),
    ],
}

# Maps each command to (columns to select, filter condition, expected rows).
EXPECTED_RESULTS = {
    "publish_kpi_tables": (
        "*",
        "true",
        [
            ("2023-12", 1, 60.0, 0.8, 100.0, 0.0, 1, 1, None, None),
            ("2024-01", 4, 47.5, 0.863, 50.0, 75.0, 2, 3, 300.0, 7.88),
        ],
    ),
    "publish_report_sheets": (
        "*",
        "true",
        [
            ("2023-12", 1, 0.8, 60.0, 100.0, 0.0, None, "bad", 0.0),
            ("2024-01", 4, 0.863, 47.5, 50.0, 75.0, 300.0, None, 1.0),
        ],
    ),
    "statistical_findings": (
        "test key_metric significant",
        "true",
        [
            ("Telehealth vs In-Person Quality", 1.0, False),
            ("TAT Anomaly Detection", 0.0, None),
            ("Quality Trend Regression", 0.063, False),
            ("Scribe Experience vs Quality", 1.0, False),
        ],
    ),
    "report_findings_sheet": (
        "sheet_row key_metric outcome flagged_encounters r_squared",
        "true",
        [
            (1, 0.9058, "large", None, None),
            (2, 0.0, None, 0, None),
            (3, 0.063, "upward", None, 1.0),
            (4, 1.0, "strong", None, None),
        ],
    ),
    "publish_dashboard_tabs": (
        "*",
        "series RLIKE 'pct|score|scribe|type|category'",
        [
            ("monthly_quality_pct", "2023-12", 80.0, None),
            ("monthly_quality_pct", "2024-01", 86.3, None),
            ("provider_score", "1", 0.593, HEART),
            ("provider_score", "2", 0.915, HEART),
            ("provider_score", "3", 0.78, GENERAL),
            ("scribe_quality", "1", 0.7, "Needs Training"),
            ("scribe_quality", "2", 0.95, "Top Performer"),
            ("encounter_type", "", 1.0, None),
            ("encounter_type", "In-Person", 2.0, None),
            ("encounter_type", "Telehealth", 3.0, None),
            ("diagnosis_category", "Acute", 1.0, None),
            ("diagnosis_category", "Chronic", 3.0, None),
        ],
    ),
    "assign_scribes_round_robin": (
        "encounter_id activity_id scribe_id",
        "true",
        [
            (1, 1, 1),
            (2, 2, 2),
            (3, 3, 3),
            (5, 4, 1),
            (6, 5, 2),
            (8, 6, 3),
        ],
    ),
    "audit_data_quality": (
        "*",
        "table_name = 'scribe_activity' AND null_count > 0",
        [
            ("scribe_activity", "start_time", 5, 1, 20.0, 4, 1),
            ("scribe_activity", "end_time", 5, 2, 40.0, 4, 1),
            ("scribe_activity", "edits_count", 5, 1, 20.0, 4, 1),
        ],
    ),
    "referential_integrity_report": (
        "*",
        "true",
        [
            ("encounters", "patient_id", 2),
            ("scribe_activity", "encounter_id", 1),
        ],
    ),
    "declared_schema_violations": (
        "*",
        "violations > 0",
        [
            ("encounters", "encounter_type", "domain", 2),
            ("encounters", "note_quality_score", "range", 1),
            ("encounters", "notes_status", "domain", 1),
            ("patients", "gender", "domain", 1),
            ("patients", "name", "not_null", 1),
            ("quality_audit_log", "audit_id", "primary_key", 1),
            ("scribe_activity", "activity_id", "primary_key", 1),
            ("scribes", "shift", "domain", 1),
        ],
    ),
    "duplicate_encounter_map": ("*", "true", [(2, 1, 2, True, 1, 1)]),
    "cleaning_impact_by_month": (
        "*",
        "true",
        [
            ("2023-12", 2, 1, 1, 0, 0.7, 0.8, 40.0, 60.0),
            ("2024-01", 4, 4, 2, 3, 0.85, 0.8625, 132.5, 47.5),
            ("2024-03", 1, 1, 0, 0, 0.9, 0.9, 0.0, 0.0),
        ],
    ),
    "monthly_executive_kpis": (
        "*",
        "true",
        [
            ("2023-12", 2, 40.0, 0.7, 100.0, 50.0, 1, 1),
            ("2024-01", 3, 43.3, 0.85, 66.7, 33.3, 1, 3),
        ],
    ),
    "overall_kpis": ("*", "true", [(6, 0.883, 50.0, 66.7, 50.0, 3, 4)]),
    "specialty_calendar_pivot": (
        "specialty jan feb mar dec_ total",
        "true",
        [
            (HEART, 3, 0, 0, 2, 5),
            (GENERAL, 1, 0, 1, 0, 2),
            (None, 0, 0, 0, 0, 1),
        ],
    ),
    "specialty_month_pivot": (
        "*",
        "true",
        [
            (HEART, "2023-12", 1, 4),
            (HEART, "2024-01", 3, 4),
            (HEART, "2024-03", 0, 4),
            (GENERAL, "2023-12", 0, 2),
            (GENERAL, "2024-01", 1, 2),
            (GENERAL, "2024-03", 1, 2),
        ],
    ),
    "telehealth_adoption_trend": (
        "*",
        "true",
        [
            ("2023-12", HEART, 2, 1, 50.0, 50.0, None, None),
            ("2024-01", HEART, 3, 2, 66.7, 58.4, 16.7, None),
            ("2024-01", GENERAL, 1, 0, 0.0, 0.0, None, None),
            ("2024-03", GENERAL, 1, 0, 0.0, 0.0, 0.0, None),
        ],
    ),
    "cleaned_telehealth_trend": (
        "*",
        "specialty = 'Cardiology'",
        [
            ("2023-12", HEART, 1, 0, 0.0, 0.0, None, None),
            ("2024-01", HEART, 3, 3, 100.0, 50.0, 100.0, None),
        ],
    ),
    "sla_compliance_default_target": (
        "*",
        "true",
        [
            (*provider(1), 3, 66.7, 66.7, 60, 88.9, "Below Dept Avg"),
            (*provider(2), 1, 100.0, 10.0, 60, 88.9, "Meets Standard"),
            (*provider(3, GENERAL), 1, 100.0, 40.0, 40, 88.9, "Meets Standard"),
        ],
    ),
    "scribe_audit_outcomes": (
        "*",
        "true",
        [
            (1, 2, 2, 1, 0.5, 0.0, "Coding"),
            (2, 2, 2, 1, 0.5, -0.1, "Omission"),
            (3, 0, 0, 0, None, None, None),
        ],
    ),
    "experience_trend_line": ("*", "true", [(2, 0.25 / 12, 0.575, 6, 0.7, 18, 0.95)]),
    "dim_dates": (
        "*",
        "date_key IN (20231231, 20240301)",
        [
            (
                20231231,
                date(2023, 12, 31),
                2023,
                4,
                12,
                "December",
                52,
                6,
                "Sunday",
                True,
                False,
                True,
            ),
            (
                20240301,
                date(2024, 3, 1),
                2024,
                1,
                3,
                "March",
                9,
                4,
                "Friday",
                False,
                True,
                False,
            ),
        ],
    ),
    "dim_patients": (
        "patient_id age age_group",
        "true",
        [
            (1, 0, None),
            (2, 18, "18-40"),
            (3, 17, "0-17"),
        ],
    ),
    "fact_scribe_activity": (
        "activity_id date_key duration_minutes",
        "true",
        [
            *[(1, 20240101, 10.1)] * 2,
            (2, 20240102, -0.1),
            (3, None, None),
            (4, 20240102, None),
        ],
    ),
    "specialty_month_measures": (
        "*",
        "grain IN ('specialty', 'total') OR month_name = 'March'",
        [
            ("total", None, None, 7, 6.2 / 7, 300 / 7, 5 / 7, 3 / 7, 4 / 7, 5),
            ("specialty", HEART, None, 4, 0.8875, 52.5, 0.75, 0.75, 0.5, 3),
            ("specialty", GENERAL, None, 2, 0.8, 20.0, 1.0, 0.0, 0.5, 2),
            ("specialty", None, None, 1, 1.05, 50.0, 0.0, 0.0, 1.0, 1),
            ("month", None, "March", 1, 0.9, 0.0, 1.0, 0.0, 0.0, 1),
            ("cell", GENERAL, "March", 1, 0.9, 0.0, 1.0, 0.0, 0.0, 1),
        ],
    ),
    "prior_month_comparison": (
        "*",
        "true",
        [
            ("2023-12", 1, 0.8, 0.0, 0.8),
            ("2024-01", 4, 0.8625, 3.0, 0.0625),
            ("2024-02", 0, None, -1.0, -0.8625),
            ("2024-03", 1, 0.9, 0.0, 0.9),
        ],
    ),
    "year_to_date_encounters": (
        "*",
        "encounters > 0 OR full_date = '2024-02-01'",
        [
            (date(2023, 12, 31), 1, 1),
            (date(2024, 1, 1), 1, 1),
            (date(2024, 1, 2), 3, 4),
            (date(2024, 2, 1), 0, 4),
            (date(2024, 3, 1), 1, 5),
        ],
    ),
    "rolling_week_quality": (
        "*",
        "full_date BETWEEN '2024-01-06' AND '2024-01-09'",
        [
            (date(2024, 1, 6), None, (0.8 + 1 + 2.45 / 3) / 3),
            (date(2024, 1, 7), None, (1 + 2.45 / 3) / 2),
            (date(2024, 1, 8), None, 2.45 / 3),
            (date(2024, 1, 9), None, None),
        ],
    ),
    "provider_quality_rank": (
        "provider_id avg_quality quality_rank is_top_5",
        "true",
        [
            (4, 1.05, 1, 1),
            (1, 0.9, 2, 1),
            (2, 0.85, 3, 1),
            (3, 0.8, 4, 1),
            (5, None, 5, 1),
        ],
    ),
    "scribe_output_by_specialty": (
        "*",
        "true",
        [
            (1, HEART, "Sam", 2, 1, 2.0, 0.8),
            (1, None, "Sam", 1, 1, 1.0, 0.5),
            (2, HEART, "Tia", 1, 1, 1.0, 0.9),
            (2, GENERAL, "Tia", 1, 1, 1.0, 1.0),
        ],
    ),
    "chronic_share_by_segment": (
        "*",
        "true",
        [
            (None, "Private", 1, 1, 1.0),
            ("18-40", "Medicare", 3, 2, 2 / 3),
            ("0-17", "Private", 1, 0, 0.0),
            (None, None, 2, 0, 0.0),
        ],
    ),
    "dashboard_filter_domains": (
        "*",
        "true",
        [
            (
                ["All", HEART, GENERAL],
                ["All", "", "In-Person", "Telehealth"],
                date(2023, 12, 31),
                date(2024, 3, 1),
                7,
            ),
        ],
    ),
    "dashboard_slice_distributions": (
        "*",
        "true",
        [
            ("encounter_type", "", 1),
            ("encounter_type", "In-Person", 1),
            ("diagnosis_category", "Chronic", 1),
        ],
    ),
    "dashboard_card_cube": (
        "*",
        "specialty = 'All' AND month = 'All'",
        [
            ("All", "All", "All", 7, 0.886, 42.9, 57.1, 42.9, 4),
            ("All", "", "All", 1, 0.7, 40.0, 100.0, 0.0, 1),
            ("All", "In-Person", "All", 2, 0.85, 30.0, 50.0, 0.0, 2),
            ("All", "Telehealth", "All", 3, 0.917, 50.0, 33.3, 100.0, 2),
        ],
    ),
    "specialty_summary": (
        "*",
        "true",
        [(HEART, 0.875, 38.35, 2), (GENERAL, 0.7, 40.0, 1)],
    ),
    "provider_sheet_bands": (
        "*",
        "true",
        [
            (*provider(1), 3, 0.9, 66.7, 33.3, 0.593, 2, "good", "bad", None),
            (*provider(2), 1, 0.85, 10.0, 100.0, 0.915, 1, None, None, "good"),
            (*provider(3, GENERAL), 1, 0.7, 40.0, 100.0, 0.78, 1, "bad", None, "good"),
        ],
    ),
}


@pytest.fixture(scope="module")
def clinic_results(request, spark, tmp_path_factory):
    clinic_dir = write_tables(tmp_path_factory.mktemp("clinic"), **CLINIC_TABLES)

    def collect_command_rows(name):
        columns, condition, _ = EXPECTED_RESULTS[name]
        return (
            COMMANDS[name](spark, clinic_dir)
            .where(condition)
            .select(columns.split())
            .collect()
        )

    yield from prefetch_results(request, "name", collect_command_rows)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_command_returns_expected_rows_for_clinic_dataset(clinic_results, name):
    assert_same_rows(clinic_results[name].result(), EXPECTED_RESULTS[name][-1])


def test_experience_tier_bounds_are_inclusive(spark, folder_of):
    tiers = {
        0: None,
        1: "Junior",
        6: "Junior",
        7: "Mid",
        18: "Mid",
        19: "Senior",
        100: "Senior",
    }
    tiers[101] = None
    scribes_df = COMMANDS["dim_scribes"](
        spark, folder_of(scribes=[(n, None, n) for n in tiers])
    )
    assert (
        dict(collect_sorted_rows(scribes_df, "experience_months", "experience_tier"))
        == tiers
    )


def test_outliers_must_exceed_z_score_threshold_or_iqr_fence(spark, folder_of):
    tats_by_provider = {
        1: [70] + [10] * 5,
        2: [70, 30]
        + [50] * 7,  # 70 and 30 are exactly two standard deviations from the mean.
        3: [70, 10, 20, 30, 40],  # 70 is exactly on the upper IQR fence.
        4: [10] + [80] * 6,
    }
    encounters = [
        make_encounter(100 * provider_id + n, provider=provider_id, tat=tat)
        for provider_id, tats in tats_by_provider.items()
        for n, tat in enumerate(tats)
    ]
    providers = [provider(1), provider(2, GENERAL), provider(3, GENERAL), provider(4)]
    data_dir = folder_of(encounters=encounters, providers=providers)

    outliers = COMMANDS["turnaround_outliers"](spark, data_dir).collect()
    assert_same_rows(
        [(row.encounter_id, *row[-4:]) for row in outliers],
        [
            (100, 50 / sqrt(600), 10.0, True, True),
            (200, 2.0, 50.0, False, True),
            (400, -60 / sqrt(700), 80.0, True, False),
        ],
    )
    assert collect_sorted_rows(
        COMMANDS["turnaround_outlier_rates"](spark, data_dir)
    ) == [
        ("overall", None, 27, 2, 2, 7.4),
        ("specialty", HEART, 13, 2, 1, 15.4),
    ]
    top_outlier_df = COMMANDS["extreme_turnaround_outliers"](spark, data_dir, count=1)
    assert collect_sorted_rows(top_outlier_df, "encounter_id") == [(400,)]


def test_ttests_skip_specialties_with_zero_variance(spark, folder_of):
    encounter_types = ["Telehealth", "Telehealth", "In-Person", "In-Person"] * 2
    encounters = [
        make_encounter(
            n, provider=1 + n // 4, quality=score, encounter_type=encounter_types[n]
        )
        for n, score in enumerate([0.9, 0.7, 0.6, 0.4, 0.7, 0.7, 0.1, 0.1])
    ]
    data_dir = folder_of(
        encounters=encounters, providers=[provider(1), provider(2, GENERAL)]
    )
    # With two degrees of freedom, p = 1 - t / sqrt(2 + t * t).
    expected = [(HEART, 2, 2, 2.1213, 0.1679, 2.1213, "large", False)]
    assert (
        collect_sorted_rows(COMMANDS["specialty_telehealth_ttests"](spark, data_dir))
        == expected
    )


def test_slopes_ignore_month_gaps_and_do_not_flag_perfect_fit_as_declining(
    spark, folder_of
):
    scores_by_provider = {1: (0.9, 0.8, 0.72, 0.6), 2: (0.9, 0.8, 0.7), 3: (0.9, 0.1)}
    encounters = [
        make_encounter(
            10 * provider_id + month,
            f"2024-0{month}-01",
            provider=provider_id,
            quality=score,
        )
        for provider_id, scores in scores_by_provider.items()
        for month, score in zip((1, 2, 5, 6), scores)
    ]
    data_dir = folder_of(
        encounters=encounters, providers=list(map(provider, scores_by_provider))
    )
    expected = [
        (1, 4, -0.098, 0.902, 0.04802 / 0.0483, True),
        (2, 3, -0.1, 0.9, 1.0, False),
    ]
    assert_same_rows(
        COMMANDS["provider_quality_slopes"](spark, data_dir).collect(), expected
    )


def test_provider_alerts_require_change_above_threshold_and_at_least_five_notes(
    spark, folder_of
):
    monthly_metrics = [
        (1, 5, 0.8, 50),
        (3, 5, 0.76, 55),
        (4, 5, 0.72, 70),
        (5, 5, 0.72, 77.1),
    ]
    monthly_metrics.append((6, 4, 0.1, 9))
    encounters = [
        make_encounter(10 * month + n, f"2024-0{month}-01", quality=score, tat=tat)
        for month, note_count, score, tat in monthly_metrics
        for n in range(note_count)
    ]
    data_dir = folder_of(encounters=encounters, providers=[provider(1)])
    assert collect_sorted_rows(COMMANDS["provider_trend_alerts"](spark, data_dir)) == [
        (
            1,
            "2024-04",
            5,
            0.72,
            70.0,
            "2024-03",
            0.76,
            55.0,
            "ALERT: Quality dropped >5%",
        ),
        (
            1,
            "2024-05",
            5,
            0.72,
            77.1,
            "2024-04",
            0.72,
            70.0,
            "ALERT: TAT increased >10%",
        ),
    ]


def test_recent_anomaly_rolling_means_include_days_before_cutoff(spark, folder_of):
    daily_metrics = [(0.9, 30)] * 6 + [(0.9, 100), (0.2, 100), (0.2, 30)]
    encounters = [
        make_encounter(n, datetime(2024, 1, 1 + 2 * n), quality=score, tat=tat)
        for n, (score, tat) in enumerate(daily_metrics)
    ]
    anomalies_df = COMMANDS["recent_anomaly_days"](
        spark, folder_of(encounters=encounters), recorded_days=2
    )
    assert collect_sorted_rows(anomalies_df) == [
        (date(2024, 1, 15), 0.2, 0.8, 100.0, 50.0, "TAT Anomaly", 2),
        (date(2024, 1, 17), 0.2, 0.7, 30.0, 50.0, "Quality Anomaly", 2),
    ]


def test_conforms_source_export(spark, folder_of):
    offset_timestamp = "2024-03-01T23:30:00-05:00"
    conditions = [
        (1, None, "x"),
        (3, "B", None),
        (5, "A", "first"),
        (8, "A", "2nd"),
        (9, "B", "worded"),
    ]
    export_dir = folder_of(
        source_patients=[("q",), ("p",)],
        source_providers=[
            ("b", " Lee ", "Heart and family medicine", " 7.0 "),
            ("a", None, "skin", "7"),
            ("c", "Kim", None, "many"),
        ],
        source_encounters=[
            *[("e1", offset_timestamp, "p", "a")] * 2,
            ("e2", "2024-03-02T01:00:00Z", "q", "b"),
            ("e3", "soon", "p", "a"),
            ("e4", offset_timestamp, "stranger", "a"),
            ("e5", "2024-04-01T00:00:00Z", "p", "c"),
        ],
        source_medications=[
            (5, "e2", "q", offset_timestamp, "é" * 81),
            (6, "e4", "p"),
            (7, "e1", None),
            (9, "e3", "q", "never"),
        ],
        source_conditions=[
            (row_number, "e1", "p", code, text) for row_number, code, text in conditions
        ],
    )
    assert collect_sorted_rows(COMMANDS["conform_providers"](spark, export_dir)) == [
        (101, "a", None, "Dermatology", "Skin & Allergy", 7.0),
        (102, "b", "Dr. Lee", GENERAL, "Primary Care", 7.0),
        (103, "c", "Dr. Kim", "Other", "General", 0.0),
    ]
    assert collect_sorted_rows(
        COMMANDS["conform_prescriptions"](spark, export_dir)
    ) == [
        (1, 1003, 2, "é" * 80, "Standard dose", date(2024, 3, 2)),
        (3, 1004, 2, None, "Standard dose", None),
    ]
    assert collect_sorted_rows(
        COMMANDS["recent_encounter_extract"](spark, export_dir, provider_count=2)
    ) == [
        ("e1", "p", "a", parse_timestamp("2024-03-02 04:30"), 1, 1),
        ("e2", "q", "b", parse_timestamp("2024-03-02 01:00"), 2, 2),
    ]
    assert collect_sorted_rows(
        COMMANDS["condition_code_reference"](spark, export_dir)
    ) == [
        ("A", 2, 5, "first", 2),
        ("B", 1, 3, "worded", 2),
    ]
