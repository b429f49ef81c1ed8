"""Test KPI thresholds and tie-breaking rules against hand-calculated results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from notegauge.kpis import queries
from tests.building import make_encounter, provider
from tests.comparing import collect_sorted_rows


def collect_ordered_values(df, order_by, column):
    return [row[column] for row in df.orderBy(order_by).collect()]


def test_tied_composite_scores_share_rank_and_tat_penalty_is_capped(spark, folder_of):
    metrics_by_provider = {
        1: (0.9, 60.0),
        2: (0.9, 60.0),
        3: (0.9, 61.0),
        4: (1.0, 500.0),
    }
    encounters = [
        make_encounter(n, provider=n, quality=q, tat=tat)
        for n, (q, tat) in metrics_by_provider.items()
    ]
    providers = [provider(1), provider(2), provider(3), provider(4, None)]
    scorecard_df = queries.provider_scorecard(
        spark, folder_of(encounters=encounters, providers=providers)
    )
    assert collect_sorted_rows(
        scorecard_df, "provider_id", "composite_score", "rank_in_specialty"
    ) == [
        (1, 0.81, 1),
        (2, 0.81, 1),
        (3, 0.808, 3),
        (4, 0.7, 1),
    ]


def test_monthly_alerts_use_strict_thresholds_and_skip_missing_months(spark, folder_of):
    metrics_by_month = {
        1: (0.8, 30.0),
        2: (0.76, 33.0),
        4: (0.72, 99.0),
        5: (0.72, 109.0),
    }
    encounters = [
        make_encounter(n, datetime(2024, n, 1), quality=q, tat=t)
        for n, (q, t) in metrics_by_month.items()
    ]
    alerts_df = queries.monthly_trend_alerts(spark, folder_of(encounters=encounters))
    assert collect_sorted_rows(
        alerts_df, "month", "quality_change_pct", "status_flag"
    ) == [
        ("2024-01", None, "OK"),
        ("2024-02", -5.0, "OK"),
        ("2024-04", -5.26, "ALERT: Quality dropped >5%"),
        ("2024-05", 0.0, "ALERT: TAT increased >10%"),
    ]


def test_daily_anomaly_flags_require_full_window_and_differ_in_precedence(
    spark, folder_of
):
    encounters = [make_encounter(n, datetime(2024, 1, 2 * n)) for n in range(1, 6)]
    encounters += [
        make_encounter(n, datetime(2024, 1, 2 * n), quality=0.3, tat=200.0)
        for n in (6, 7)
    ]
    data_dir = folder_of(encounters=encounters)
    monitor_flags = collect_ordered_values(
        queries.daily_anomaly_flags(spark, data_dir), "day", "anomaly_flag"
    )
    dashboard_flags = collect_ordered_values(
        queries.daily_trends(spark, data_dir), "day", "anomaly_flag"
    )
    assert monitor_flags == ["Normal"] * 6 + ["ANOMALY: Quality 15%+ below rolling avg"]
    assert dashboard_flags == ["Normal"] * 6 + ["TAT Anomaly"]


def test_leaderboard_and_active_tiers_assign_quintiles_differently(spark, folder_of):
    day = datetime(2024, 1, 1)
    activity = [
        (100 * s + n, s, 1, day, day, 0, s / 100)
        for s in range(1, 13)
        for n in range(s)
    ]
    data_dir = folder_of(scribe_activity=activity, scribes=[(s,) for s in range(12)])

    all_scribes = (
        queries.scribe_leaderboard(spark, data_dir).orderBy("scribe_id").collect()
    )
    assert [row.productivity_quintile for row in all_scribes] == [
        5,
        5,
        4,
        4,
        3,
        3,
        2,
        2,
        2,
        1,
        1,
        1,
    ]
    assert (all_scribes[0].notes_per_day, all_scribes[0].performance_tier) == (
        0,
        "Needs Training",
    )

    active_scribes = (
        queries.active_scribe_tiers(spark, data_dir).orderBy("scribe_id").collect()
    )
    assert [row.productivity_quintile for row in active_scribes] == [
        1,
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        5,
        5,
        5,
    ]
    tier_counts = Counter(row.performance_tier for row in active_scribes)
    assert tier_counts == {"Needs Training": 3, "On Track": 6, "Top Performer": 3}


def test_sla_compliance_exactly_ten_points_below_department_avg_meets_standard(
    spark, folder_of
):
    late_count_by_provider = {1: 0, 2: 2, 3: 0, 4: 3}
    encounters = [
        make_encounter(
            10 * provider_id + n,
            provider=provider_id,
            tat=60.01 if n < late_count else 60.0,
        )
        for provider_id, late_count in late_count_by_provider.items()
        for n in range(10)
    ]
    providers = [
        provider(n, department="North" if n < 3 else None)
        for n in late_count_by_provider
    ]
    data_dir = folder_of(encounters=encounters, providers=providers)
    result_df = queries.provider_sla_compliance(spark, data_dir)
    assert collect_sorted_rows(
        result_df, "provider_id", "dept_avg_compliance", "compliance_flag"
    ) == [
        (1, 90.0, "Meets Standard"),
        (2, 90.0, "Meets Standard"),
        (3, 85.0, "Meets Standard"),
        (4, 85.0, "Below Dept Avg"),
    ]


def test_visit_gaps_are_rounded_before_risk_classification(spark, folder_of):
    code_by_gap_days = {
        0.49: "C",
        0.5: "C",
        60.49: "C",
        60.5: "C",
        90.49: "C",
        90.5: "A",
        91: "C",
    }
    start, encounters = datetime(2024, 1, 1), []
    for patient_id, (gap_days, code) in enumerate(code_by_gap_days.items()):
        encounters.append(make_encounter(patient_id, start, diagnosis_code=code))
        encounters.append(
            make_encounter(
                100 + patient_id, start + timedelta(gap_days), patient_id=patient_id
            )
        )
    encounters.append(
        make_encounter(200, start + timedelta(45), patient_id=6, notes_status="Draft")
    )
    data_dir = folder_of(
        encounters=encounters,
        patients=[(patient_id,) for patient_id in range(len(code_by_gap_days))],
        diagnoses=[(1, "C", "Lasting", "Chronic"), (2, "A", "Passing", "Acute")],
    )
    risk_rows = (
        queries.patient_gap_risk(spark, data_dir).orderBy("patient_id").collect()
    )
    assert [row.longest_gap_days for row in risk_rows] == [0, 1, 60, 61, 90, 91, 91]
    assert [row.worst_risk for row in risk_rows] == [
        *["Normal"] * 3,
        "LOW",
        "LOW",
        "MEDIUM",
        "HIGH",
    ]
    longest_gaps_df = queries.longest_visit_gaps(spark, data_dir, count=3)
    assert [row.patient_id for row in longest_gaps_df.collect()] == [5, 6, 4]


def test_duplicate_diagnosis_code_does_not_double_count_encounters(spark, folder_of):
    data_dir = folder_of(
        encounters=[make_encounter(1, diagnosis_code="C")],
        diagnoses=[(2, "C", "Second", "Acute"), (1, "C", "First", "Chronic")],
    )
    distribution_df = queries.diagnosis_distribution(spark, data_dir)
    assert collect_sorted_rows(distribution_df, "description", "encounter_count") == [
        ("First", 1)
    ]


def test_audit_impact_excludes_rare_findings_and_averages_score_drop_over_all_audits(
    spark, folder_of
):
    audits = [
        (1, 1, None, 0.9, 0.8, None, "Common"),
        (2, 2, None, 0.9, 0.9, None, "Common"),
        (3, 9, None, 0.9, None, None, "Common"),
        *[(4, 1, None, 0.9, 0.1, None, "Rare")] * 2,
    ]
    data_dir = folder_of(
        quality_audit_log=audits,
        encounters=[make_encounter(1, provider=1), make_encounter(2, provider=2)],
        providers=[provider(1, None), provider(2, "Neurology")],
    )
    assert collect_sorted_rows(queries.audit_impact(spark, data_dir)) == [
        ("Common", 3, 0.9, 0.85, -0.05, 0.033, 1, 1, 33.3, "Neurology")
    ]
