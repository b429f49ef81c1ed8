"""Test the models against NumPy reference fits and held-out outcomes."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from notegauge.functions.notes import (
    QUALITY_COLUMN,
    TURNAROUND_COLUMN,
    TURNAROUND_TARGETS,
)
from notegauge.models import DEFAULT_CUTOFF, breaches, downgrades, queries
from notegauge.sources.tables import TableFolder
from tests.building import make_encounter, provider
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_rows


def run_sql_query(data_dir: str, statement: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).df()


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_note_quality_model_matches_least_squares(spark, data_dir):
    training_pdf = run_sql_query(
        data_dir,
        """SELECT 1 AS intercept, note_turnaround_minutes AS turnaround,
            encounter_type IS NOT DISTINCT FROM 'Telehealth' AS telehealth,
            (encounter_date::DATE - DATE '2023-01-01') / 365.25 AS years, note_quality_score AS y
        FROM encounters WHERE turnaround > 0 AND turnaround <= 300""",
    ).dropna()
    terms = training_pdf.columns[:-1]
    x = training_pdf[terms].to_numpy(float)
    coefficients, (rss,), *_ = np.linalg.lstsq(x, training_pdf.y)
    std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (len(x) - 4))
    expected = [(*row, len(x)) for row in zip(terms, coefficients, std_errors)]
    assert_same_rows(queries.note_quality_model(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    ("minutes", "remote"),
    [
        pytest.param([], [], id="no rows"),
        pytest.param([10, 30, 20, 50], [0, 1], id="four rows"),
        pytest.param([10, 30, 20, 50, 15, 7], [], id="constant term"),
        pytest.param(
            [10.1, 20.2, 30.3, 40.4, 50.5, 60.6], [0, 3], id="collinear terms"
        ),
    ],
)
def test_note_quality_model_returns_nulls_without_unique_fit(
    spark, folder_of, minutes, remote
):
    visits = [
        make_encounter(n, datetime(2024, 1, 1 + n), tat=tat)
        for n, tat in enumerate(minutes)
    ]
    for n in remote:
        visits[n] |= {"encounter_type": "Telehealth", QUALITY_COLUMN: 0.5}
    fit_df = queries.note_quality_model(spark, folder_of(encounters=visits))
    assert [row[1:] for row in fit_df.collect()] == [(None, None, len(visits))] * 4


def test_adjusted_quality_matches_row_level_backfitting(spark, data_dir):
    pdf = run_sql_query(
        data_dir,
        """SELECT scribe_id, provider_id, quality_score AS score
        FROM (SELECT DISTINCT * FROM scribe_activity) JOIN scribes USING (scribe_id)
        JOIN encounters USING (encounter_id) JOIN providers USING (provider_id)
        WHERE score IS NOT NULL""",
    )
    mean, pdf["effect"] = pdf.score.mean(), 0.0
    for _ in range(10):
        provider_effect = (
            (pdf.score - mean - pdf.effect).groupby(pdf.provider_id).transform("mean")
        )
        pdf["effect"] = (
            (pdf.score - mean - provider_effect)
            .groupby(pdf.scribe_id)
            .transform("mean")
        )
    expected = [
        (int(scribe_id), len(group), group.score.mean(), mean + group.effect.iloc[0])
        for scribe_id, group in pdf.groupby("scribe_id")
    ]
    assert_same_rows(
        queries.provider_adjusted_scribe_quality(spark, data_dir).collect(), expected
    )


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive_count = labels.sum()
    return (scores.rank()[labels].mean() - (positive_count + 1) / 2) / (
        len(labels) - positive_count
    )


def test_breach_model_outperforms_provider_breach_rate_baseline(spark, sample_dir):
    notes_pdf = run_sql_query(
        sample_dir,
        """SELECT encounter_id, provider_id, specialty, note_turnaround_minutes AS tat,
            encounter_date >= DATE '2025-01-01' AS held_out
        FROM encounters JOIN providers USING (provider_id) WHERE tat > 0 AND held_out NOTNULL""",
    ).set_index("encounter_id")
    notes_pdf["breached"] = notes_pdf.tat > notes_pdf.specialty.map(
        TURNAROUND_TARGETS
    ).fillna(45)
    train_pdf = notes_pdf[~notes_pdf.held_out]
    test_pdf = notes_pdf[notes_pdf.held_out]
    breach_rates = train_pdf.groupby("provider_id").breached.mean()
    baseline = test_pdf.provider_id.map(breach_rates).fillna(train_pdf.breached.mean())

    result_df = queries.sla_breach_model(spark, sample_dir)
    predictions = pd.DataFrame(
        result_df.collect(), columns=result_df.columns
    ).set_index("encounter_id")
    assert predictions.breached.sort_index().equals(test_pdf.breached.sort_index())
    model_auc = compute_roc_auc(predictions.breached, predictions.breach_probability)
    assert model_auc > compute_roc_auc(test_pdf.breached, baseline) + 0.02
    assert predictions.breach_probability.mean() == pytest.approx(
        test_pdf.breached.mean(), abs=0.06
    )


def test_breach_model_has_no_target_leakage(spark, awkward_dir):
    tables = TableFolder(spark, awkward_dir)
    is_held_out = F.to_date("encounter_date") >= F.lit(DEFAULT_CUTOFF)
    overrides = {
        TURNAROUND_COLUMN: F.col(TURNAROUND_COLUMN) * 9,
        QUALITY_COLUMN: 0.0,
        "notes_status": "Draft",
    }
    altered_df = tables["encounters"].withColumns(
        {
            name: F.when(is_held_out, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    before, after = (
        collect_sorted_rows(
            breaches.backtest(df, tables["providers"], DEFAULT_CUTOFF).drop("breached")
        )
        for df in (tables["encounters"], altered_df)
    )
    assert before and all(0 < probability < 1 for _, probability in before)
    assert_same_rows(after, before)


def test_breach_model_without_training_data(spark, folder_of):
    data_dir = folder_of(
        encounters=[make_encounter(1, "2025-01-01")], providers=[provider(1)]
    )
    assert collect_sorted_rows(queries.sla_breach_model(spark, data_dir)) == [
        (1, False, 0.5)
    ]


def test_downgrade_model_matches_maximum_likelihood_fit(spark, data_dir):
    audits_pdf = run_sql_query(
        data_dir,
        """SELECT audit_id, encounter_id, revised_score < original_score AS downgraded,
            audit_date >= DATE '2025-01-01' AS held_out, 1 AS intercept, original_score,
            note_turnaround_minutes AS tat, encounter_type IS NOT DISTINCT FROM 'Telehealth'
        FROM (SELECT DISTINCT * FROM quality_audit_log) JOIN encounters USING (encounter_id)
        WHERE tat > 0 AND tat <= 300 AND downgraded NOTNULL AND held_out NOTNULL""",
    )
    train_pdf = audits_pdf[~audits_pdf.held_out]
    test_pdf = audits_pdf[audits_pdf.held_out]
    x = train_pdf.iloc[:, 4:].to_numpy(float)
    weights = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            (x.T * p * (1 - p)) @ x, x.T @ (train_pdf.downgraded - p)
        )
    predictions = 1 / (1 + np.exp(-test_pdf.iloc[:, 4:].to_numpy(float) @ weights))
    expected = zip(
        test_pdf.audit_id, test_pdf.encounter_id, test_pdf.downgraded, predictions
    )
    assert_same_rows(queries.audit_downgrade_model(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    "training",
    [
        pytest.param([], id="no audits"),
        pytest.param([(0.5, 10, True), (0.6, 30, True)], id="one outcome"),
        pytest.param([(0.5, 10, True), (0.5, 10, False)], id="equal features"),
        pytest.param([(n / 10, 10 + n * n, n > 4) for n in range(10)], id="separable"),
        pytest.param([(n / 10, 10 + n, n % 3 == 0) for n in range(10)], id="collinear"),
    ],
)
def test_downgrade_model_returns_probability_without_unique_fit(
    spark, folder_of, training
):
    samples = [*training, (0.7, 20, False)]
    audit_dates = [date(2024, 12, 31)] * len(training) + [date(2025, 1, 1)]
    data_dir = folder_of(
        encounters=[
            make_encounter(n, tat=tat) for n, (_, tat, _) in enumerate(samples)
        ],
        quality_audit_log=[
            (n, n, None, score, score - downgraded, audit_dates[n])
            for n, (score, _, downgraded) in enumerate(samples)
        ],
    )
    (row,) = queries.audit_downgrade_model(spark, data_dir).collect()
    assert 0 <= row.downgrade_probability <= 1


def create_threshold_audits_df(spark, flipped_indices):
    rows = [
        (n / 100, 30.0, 0.0, (n < 50) != (n in flipped_indices)) for n in range(100)
    ]
    return spark.createDataFrame(rows, [*downgrades.FEATURES, "downgraded"])


def test_fit_converges_on_nearly_separable_audits(spark, caplog):
    audits_df = create_threshold_audits_df(spark, {49, 50})
    residual = audits_df.downgraded.cast("double") - downgrades.fit(audits_df)
    gradient = (
        audits_df.select(residual, residual * audits_df.original_score).toPandas().sum()
    )
    assert np.abs(gradient).max() < 1e-6 and not caplog.text


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(downgrades, "_MAX_ITERATIONS", 3)
    with pytest.raises(RuntimeError, match="did not converge"):
        downgrades.fit(create_threshold_audits_df(spark, {49, 50}))


def test_fit_logs_perfect_separation(spark, caplog):
    downgrades.fit(create_threshold_audits_df(spark, ()))
    assert "no finite fit" in caplog.text
