"""Statistical tests on degenerate inputs; estimates and baselines against brute-force results."""

from __future__ import annotations

import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime

import pytest

from notegauge.stats import queries
from tests.building import make_encounter, provider
from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows


@pytest.mark.parametrize(
    ("telehealth", "in_person", "expected"),
    [
        ([0.1, 0.3], [0.6, 0.8], (-3.5355, 0.0715, -3.5355, "large", False)),
        ([0.7] * 3, [0.1] * 7, (None, None, 0.0, "negligible", False)),
        ([0.7], [0.6, 0.8], (None, None, None, None, False)),
    ],
)
def test_welch_ttest_on_small_samples(
    spark, folder_of, telehealth, in_person, expected
):
    scores = [("Telehealth", q) for q in telehealth] + [
        ("In-Person", q) for q in in_person
    ]
    encounters = [
        make_encounter(n, encounter_type=enc_type, quality=q)
        for n, (enc_type, q) in enumerate(scores)
    ]
    result = queries.telehealth_quality_ttest(spark, folder_of(encounters=encounters))
    assert result.first()[-5:] == expected


@pytest.mark.parametrize(
    ("qualities", "expected"),
    [
        ([0.8], (1, None, None, None, 1.0, None, False)),
        ([0.8, 0.9], (2, 0.1, 0.8, 1.0, 1.0, "upward", False)),
        ([0.7, 0.7, 0.7], (3, 0.0, 0.7, 0.0, 1.0, "downward", False)),
        ([0.9, 0.8, 0.7], (3, -0.1, 0.9, 1.0, 1.0, "downward", False)),
        ([0.1, 0.3, 0.2, 0.4], (4, 0.08, 0.13, 0.64, 0.2, "upward", False)),
    ],
)
def test_quality_trend_on_short_series(spark, folder_of, qualities, expected):
    monthly_scores = zip((1, 2, 5, 10), qualities)
    encounters = [
        make_encounter(month, datetime(2024, month, 1), quality=q)
        for month, q in monthly_scores
    ]
    trend_df = queries.quality_trend_regression(spark, folder_of(encounters=encounters))
    assert collect_sorted_rows(trend_df) == [expected]


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(1, 0.5), (2, 0.4)], (2, -1.0, 1.0, "strong", "negative", False)),
        ([(1, 0.1), (2, 0.2), (3, 0.3)], (3, 1.0, 0.0, "strong", "positive", True)),
        ([(1, 0.1), (2, 0.7), (3, 0.1)], (3, 0.0, 1.0, "weak", "negative", False)),
        ([(1, 0.1), (2, 0.1), (3, 0.1)], (3, None, None, None, None, False)),
    ],
)
def test_scribe_experience_correlation_on_small_samples(
    spark, folder_of, points, expected
):
    data_dir = folder_of(
        scribes=[(n, None, months) for n, (months, _) in enumerate(points)],
        scribe_activity=[
            (n, n, *[None] * 4, score) for n, (_, score) in enumerate(points)
        ],
    )
    assert collect_sorted_rows(
        queries.scribe_experience_correlation(spark, data_dir)
    ) == [expected]


def brute_force_baselines(data_dir):
    sql = """SELECT provider_id, list(note_turnaround_minutes) FROM encounters
        JOIN providers USING (provider_id) WHERE note_turnaround_minutes > 0 GROUP BY 1"""
    for provider_id, values in fetch_sql_rows(data_dir, sql):
        retained, iterations = values, 0
        while True:
            mean = statistics.mean(retained)
            stddev = statistics.stdev(retained) if len(retained) > 1 else None
            inliers = [
                value
                for value in retained
                if abs(value - mean) - 3 * (stddev or 0) <= 1e-9
            ]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        yield provider_id, len(values), len(retained), iterations, mean, stddev


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_clipped_baselines_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    baselines_df = queries.clipped_turnaround_baselines(spark, data_dir)
    assert_same_rows(baselines_df.collect(), brute_force_baselines(data_dir))


def test_sigma_clipping_iterates_until_convergence(spark, folder_of):
    outlier_counts = {1: 4, 2: 5, 3: 12}
    values = [
        (p, tat)
        for p, n in outlier_counts.items()
        for tat in [0.1] * 40 + [4.0**k for k in range(n)]
    ]
    encounters = [
        make_encounter(n, provider=p, tat=tat)
        for n, (p, tat) in enumerate([*values, (4, 9.0)])
    ]
    data_dir = folder_of(encounters=encounters, providers=map(provider, range(1, 5)))
    assert collect_sorted_rows(
        queries.clipped_turnaround_baselines(spark, data_dir)
    ) == [
        *[(p, 40 + n, 40, n, 0.1, 0.0) for p, n in outlier_counts.items()],
        (4, 1, 1, 0, 9.0, None),
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_patient_counts_are_within_tolerance_at_every_grain(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    groups = defaultdict(list)
    sql = """SELECT specialty, strftime(encounter_date, '%Y-%m'), patient_id FROM encounters
        JOIN providers USING (provider_id) WHERE encounter_date NOTNULL AND specialty NOTNULL"""
    for specialty, month, patient_id in fetch_sql_rows(data_dir, sql):
        groups["cell", specialty, month].append(patient_id)
        groups["specialty", specialty, None].append(patient_id)
        groups["month", None, month].append(patient_id)
        groups["total", None, None].append(patient_id)

    estimates = queries.approx_unique_patients(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in estimates], [(*k, len(v)) for k, v in groups.items()]
    )
    for row in estimates:
        exact_count = len(set(groups[row[:3]]) - {None})
        assert row.approx_patients == pytest.approx(exact_count, rel=0.03, abs=1)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_quartiles_are_within_one_percent_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = defaultdict(list)
    sql = """SELECT specialty, provider_id, note_turnaround_minutes AS tat FROM encounters
        JOIN providers USING (provider_id) WHERE tat BETWEEN 0 AND 300 ORDER BY tat"""
    for specialty, provider_id, tat in fetch_sql_rows(data_dir, sql):
        groups["provider", specialty, provider_id].append(tat)
        groups["specialty", specialty, None].append(tat)
        groups["total", None, None].append(tat)

    estimates = queries.approx_turnaround_quartiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in estimates], [(*k, len(v)) for k, v in groups.items()]
    )
    for row in estimates:
        values = groups[row[:3]]
        assert values[0] <= row.q1_tat <= row.median_tat <= row.q3_tat <= values[-1]
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[4:]):
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values)
