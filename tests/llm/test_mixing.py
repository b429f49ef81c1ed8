"""Tests for sampling to target shares, checked against a NumPy raking implementation."""

from __future__ import annotations

import random

import numpy as np
import pytest

from notegauge.llm.mixing import sample_balanced, fit_mixture, compute_tempered_shares
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "doc_id bigint, n_tokens bigint, source string, lang string, topic int"
VALUES = {"source": ["web", "books", "code"], "lang": ["en", None], "topic": [0, 1]}
TARGETS = {
    "source": {"web": 0.4, "books": 0.35, "code": 0.25},
    "lang": {"en": 0.6},
    "topic": {0: 0.5, 1: 0.5},
}


def test_probabilities_match_raking_and_sample_meets_targets(spark, shuffling_spark):
    rng = random.Random(1)
    rows = []
    cells = []
    tokens = np.zeros((3, 2, 2))
    for doc_id in range(20_000):
        source = rng.choices(range(3), (6, 2, 2))[0]
        cells.append(
            (source, int(rng.random() < 0.2 + 0.2 * source), int(rng.random() < 0.4))
        )
        values = [options[index] for options, index in zip(VALUES.values(), cells[-1])]
        rows.append((doc_id, rng.randint(1, 99), *values))
        tokens[cells[-1]] += rows[-1][1]
    weights = tokens.copy()
    for axis, shares in (
        list(enumerate([(0.4, 0.35, 0.25), (0.6, 0.4), (0.5, 0.5)])) * 50
    ):
        by_level = np.moveaxis(weights, axis, -1)
        by_level *= 0.25 * tokens.sum() * np.array(shares) / by_level.sum(axis=(0, 1))

    docs = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    mixture = fit_mixture(docs, TARGETS, 0.25)
    result = (
        mixture.draw(docs)
        .orderBy("doc_id")
        .select(*VALUES, "n_tokens", "probability", "kept")
    )
    result = result.toPandas()
    rates = weights / tokens
    assert mixture.error <= 1e-5
    assert np.allclose(result.probability, [rates[cell] for cell in cells], atol=1e-4)
    sampled = result[result.kept]
    for margin, shares in TARGETS.items():
        actual_shares = sampled.groupby(margin).n_tokens.sum() / sampled.n_tokens.sum()
        assert actual_shares.to_dict() == pytest.approx(shares, abs=0.02)

    repartitioned_df = make_df(shuffling_spark, SCHEMA, rows).repartition(7)
    rerun_df = fit_mixture(repartitioned_df, TARGETS, 0.25).draw(repartitioned_df)
    assert {row.doc_id for row in rerun_df.where("kept").collect()} == set(
        sampled.index
    )


def test_reports_infeasible_targets(spark, caplog):
    rows = [
        (1, 90, "web"),
        (2, 10, "books"),
        (3, None, "code"),
        (4, -5, "code"),
        (5, 20, None),
    ]
    docs = make_df(spark, SCHEMA, rows)
    mixture = fit_mixture(docs, {"source": {"web": 0.5, "books": 0.5}}, 0.5)
    probabilities = [
        p for _, p in collect_sorted_rows(mixture.draw(docs), "doc_id", "probability")
    ]
    assert probabilities == pytest.approx([1 / 3, 1, 0, 0, 0])
    assert mixture.error == pytest.approx(1 / 3)
    assert "target is missed" in caplog.text


def test_sample_balanced_rebalances_given_topics_without_shuffling_text(spark, capsys):
    rows = [
        (n, "two words", "en", "web", "news" if n < 80 else "law") for n in range(100)
    ]
    docs = make_df(
        spark, "doc_id int, text string, lang string, source string, label string", rows
    )
    sampled_df = sample_balanced(docs, topic_col="label")
    probabilities = dict(collect_sorted_rows(sampled_df, "topic", "probability"))
    assert probabilities == pytest.approx({"news": 35 / 80, "law": 15 / 20})
    sampled_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_tempered_shares_upweight_rare_values_up_to_max_lift(spark):
    docs = make_df(
        spark, SCHEMA, [(1, 64, "web"), (2, 16, "books"), (3, 16, None), (4, 4, "code")]
    )
    uncapped = compute_tempered_shares(docs, "source", 0.5, max_lift=9)
    assert uncapped == pytest.approx({"web": 8 / 18, "books": 4 / 18, "code": 2 / 18})
    capped = compute_tempered_shares(docs, "source", 0.5, max_lift=2)
    assert capped == pytest.approx({"web": 0.46, "books": 0.23, "code": 0.08})
    assert compute_tempered_shares(docs, "source", 1, named=1) == pytest.approx(
        {"web": 0.64}
    )


@pytest.mark.parametrize("shares", [{"web": 0.7, "books": 0.7}, {"web": -0.1}])
def test_rejects_invalid_shares(spark, shares):
    with pytest.raises(ValueError, match="shares"):
        fit_mixture(make_df(spark, SCHEMA, []), {"source": shares}, 0.5)


def test_high_cardinality_sources_are_sampled_to_individual_targets(
    spark, shuffling_spark
):
    rows = [(n, "two words", "en", f"small-{n}") for n in range(999)]
    rows.append((999, "word " * 999, "en", "hot"))
    budget = 3 * 999 / 2
    total_weight = 999 * 2**0.5 + 999**0.5
    expected = [budget / total_weight / 2**0.5] * 999 + [
        budget / total_weight / 999**0.5
    ]
    for session in spark, shuffling_spark:
        docs = make_df(
            session, "doc_id int, text string, lang string, source string", rows
        )
        probabilities = [
            row.probability for row in sample_balanced(docs).orderBy("doc_id").collect()
        ]
        assert probabilities[-1] == pytest.approx(expected[-1])
        assert probabilities == pytest.approx(expected)


def test_lift_is_capped_per_value_in_long_tail(spark):
    tokens = 100_000 // np.arange(1, 1001)
    docs = make_df(
        spark, SCHEMA, [(n, int(size), f"site-{n}") for n, size in enumerate(tokens)]
    )
    shares = tokens / tokens.sum()
    expected = {}
    remaining = 1.0
    for n in reversed(range(1000)):
        tempered = remaining * shares[n] ** 0.5 / np.sqrt(shares[: n + 1]).sum()
        expected[f"site-{n}"] = min(tempered, 1.5 * shares[n])
        remaining -= expected[f"site-{n}"]
    assert compute_tempered_shares(docs, "source", 0.5) == pytest.approx(expected)
