"""Tests for language identification: held-out accuracy and calibration."""

from __future__ import annotations

import numpy as np
import pytest

from notegauge.llm.languages import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from notegauge.sources.tables import TableFolder
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_documents


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return TableFolder(spark, sample_dir)["documents"]


@pytest.fixture(scope="module")
def model(docs) -> LanguageModel:
    return fit_language_model(docs.where("doc_id % 3 > 0"))


@pytest.fixture(scope="module")
def unseen(docs) -> list:
    return docs.where("doc_id % 3 = 0").collect()


def test_held_out_documents_are_identified_and_accepted(model, unseen):
    predictions = [(row.lang, *model.predict(row.text.encode())) for row in unseen]
    assert (
        np.mean(
            [
                lang == predicted and not rejected
                for lang, predicted, _, rejected in predictions
            ]
        )
        > 0.98
    )


def extract_labelled_words(rows) -> list[tuple[str, str]]:
    return [
        (word, row.lang)
        for row in rows
        for word in row.text.split()[3:15]
        if word.isalpha()
    ]


def evaluate_predictions(model: LanguageModel, examples) -> tuple[np.ndarray, ...]:
    predictions = [(lang, *model.predict(text.encode())) for text, lang in examples]
    labels, predicted, scores, rejected = map(np.array, zip(*predictions))
    return labels == predicted, scores, rejected


def test_single_word_scores_are_calibrated(model, unseen):
    correct, scores, _ = evaluate_predictions(model, extract_labelled_words(unseen))
    for bin_mask in (scores < 0.9, scores >= 0.9):
        assert abs(scores[bin_mask].mean() - correct[bin_mask].mean()) < 0.06


def test_rejection_achieves_target_precision_on_single_words(spark, docs, unseen):
    words = extract_labelled_words(
        docs.where("doc_id % 3 > 0").orderBy("doc_id").collect()
    )
    train_rows = [(*word, doc_id) for doc_id, word in enumerate(words)]
    train_df = make_df(spark, "text string, lang string, doc_id int", train_rows)
    correct, _, rejected = evaluate_predictions(
        fit_language_model(train_df), extract_labelled_words(unseen)
    )
    assert correct[~rejected].mean() == pytest.approx(0.98, abs=0.012)
    assert correct.mean() < 0.965 and rejected.mean() < 0.2


def test_prediction_uses_full_text(model, unseen):
    english, french = (
        " ".join(r.text for r in unseen if r.lang == lang) for lang in ("en", "fr")
    )
    assert model.predict(f"{french[:30_000]} {english[:300_000]}".encode())[0] == "en"


def test_unknown_script_gets_known_label_but_is_rejected(model):
    predicted, _, rejected = model.predict(
        "Это предложение написано на другом языке".encode()
    )
    assert predicted in model.languages and rejected


def test_texts_without_letters_are_undetermined(spark, model):
    result_df = identify_languages(
        make_documents(spark, [None, "", "12 ²… _😀"]), model
    )
    assert collect_sorted_rows(result_df) == [(n, "und", 0.0, True) for n in range(3)]


def test_tie_resolves_to_first_language():
    uniform_model = LanguageModel(["de", "en"], np.zeros((1 << 18, 2), np.float32))
    assert uniform_model.predict(b"word")[:2] == ("de", 0.5)


def test_fit_is_independent_of_partitioning(docs):
    fit_kwargs = {"max_documents": 60, "updates": 30}
    model_a, model_b = (
        fit_language_model(docs.repartition(num_partitions), **fit_kwargs)
        for num_partitions in (1, 5)
    )
    assert np.array_equal(model_a.bucket_logits, model_b.bucket_logits)
