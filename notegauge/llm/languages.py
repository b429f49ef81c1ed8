"""Language identification using a linear softmax classifier over averaged hashed subword embeddings.

The model is trained with stochastic gradient descent on a bounded sample, then broadcast. Part of
the sample is held out to calibrate the probabilities and choose the rejection threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.llm.tasks import (
    map_rows,
    select_texts,
    deterministic_uniform,
    use_small_batches,
    to_utf8_bytes,
)

UNDETERMINED = "und"

# (subword bucket indices, language index)
Example = tuple[np.ndarray, int]

_LETTER_PATTERN = regex.compile(r"\p{L}")
_LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_MAX_SUBWORD_LENGTH = 5
_BUCKET_BITS = 18
_FEATURE_BATCH_SIZE = 1 << 16
# Train on excerpts of these word counts as well as the full text, so the model handles short texts.
_EXCERPT_WORDS = (1, 2, 4, 10)
_FEATURES_PER_EXAMPLE = 256
_TRAIN_BATCH_SIZE = 64
_HOLDOUT_INTERVAL = 8


class LanguageModel(NamedTuple):
    """A fitted model. It stores logits per bucket, since averaging commutes with the linear layer.

    The mean logits of n subwords are scaled by ``sharpness * n / (n + damping)``, which lowers
    confidence on short texts. Predictions scoring below ``min_score`` are rejected.
    """

    languages: list[str]
    bucket_logits: np.ndarray
    sharpness: float = 1.0
    damping: float = 0.0
    min_score: float = 0.5

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether it is rejected."""
        features = _hash_subwords(_tokenize(text))
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        probs = self.probabilities(self.mean_logits(features), len(features))
        best = probs.argmax()
        return (
            self.languages[best],
            float(probs[best]),
            bool(probs[best] < self.min_score),
        )

    def mean_logits(self, features: np.ndarray) -> np.ndarray:
        """Return the linear layer's output for the mean subword embedding."""
        total = np.zeros(len(self.languages))
        for start in range(0, len(features), _FEATURE_BATCH_SIZE):
            logits = self.bucket_logits.take(
                features[start : start + _FEATURE_BATCH_SIZE], axis=0
            )
            total += np.ones(len(logits), np.float32) @ logits
        return total / len(features)

    def probabilities(self, logits: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        """Return calibrated probabilities given mean logits and subword counts."""
        return _softmax(logits * (self.sharpness * counts / (counts + self.damping)))


def fit_language_model(
    labelled: DataFrame,
    *,
    max_documents: int = 8000,
    precision: float = 0.98,
    dimensions: int = 16,
    updates: int = 1500,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on at most ``max_documents`` rows, sampled evenly across languages.

    Each row sends at most about a thousand subword indices to the driver, sampled from its entire
    text. The rejection threshold is the lowest score at which full holdout texts reach
    ``precision``, and is never below 0.5. Rows with a null language or no letters are ignored. If
    no rows remain, the model has no languages and predicts every text as undetermined.
    """
    rows = labelled.select(
        deterministic_uniform(labelled[id_col], seed, "languages").alias("ticket"),
        labelled[lang_col].cast("string").alias("lang"),
        to_utf8_bytes(labelled[text_col]).alias("text"),
    )
    sample = _sample_examples(rows.where("lang IS NOT NULL"), max_documents)
    languages = sorted(sample)
    if not languages:
        return LanguageModel([], np.zeros((0, 0), np.float32))
    train, holdout = [], []
    for label, language in enumerate(languages):
        for doc_number, examples in enumerate(sample[language], 1):
            split = train if doc_number % _HOLDOUT_INTERVAL else holdout
            split.extend((features, label) for features in examples)
    logits = _run_gradient_descent(
        train, len(languages), dimensions, updates, np.random.default_rng(seed)
    )
    model = LanguageModel(languages, logits)
    if not holdout:
        return model
    full_text_examples = holdout[:: 1 + len(_EXCERPT_WORDS)]
    return _with_min_score(
        _calibrate_model(model, holdout), full_text_examples, precision
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Predict each document's language, using only its full text.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``rejected``. Rejected texts still get their
    most likely language, with ties broken alphabetically. Null texts and texts with no letters get
    ``und`` with score 0 and are rejected. Every input row produces one output row, including
    duplicates and rows with a null id. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_row(doc_id: int, text: bytes) -> Iterator[tuple]:
        yield doc_id, *LanguageModel(*broadcast_model.value).predict(text)

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return map_rows(select_texts(docs, id_col, text_col), predict_row, schema)


def drop_rejected(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``identify_languages`` accepts, unchanged and without a shuffle."""
    use_small_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text_col].cast(pa.binary()).fill_null(b"").to_pylist()
            predictions = map(LanguageModel(*broadcast_model.value).predict, texts)
            yield batch.filter([not rejected for _, _, rejected in predictions])

    return docs.mapInArrow(filter_batches, docs.schema)


def _tokenize(text: bytes) -> list[bytes]:
    decoded = text.decode(errors="replace")
    if not _LETTER_PATTERN.search(decoded):
        return []
    return decoded.lower().encode().translate(_LETTERS_ONLY_TABLE).split()


def _hash_subwords(words: Sequence[bytes]) -> np.ndarray:
    """Hash the words' character n-grams to bucket indices, with spaces marking word boundaries."""
    padded = b" %b " % b" ".join(words) if words else b""
    code_points = np.frombuffer(padded.decode().encode("utf-32-le"), np.uint32)
    in_word = code_points != ord(" ")
    multiplier = np.uint32(0x9E3779B1)
    hashes = code_points * multiplier
    is_valid_ngram = np.ones(max(len(code_points) - 1, 0), bool)
    ngram_hashes = [hashes[in_word]]
    for length in range(2, _MAX_SUBWORD_LENGTH + 1):
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * multiplier
        ngram_hashes.append(hashes[is_valid_ngram])
        is_valid_ngram = (is_valid_ngram & in_word[length - 1 :])[:-1]
    return (np.concatenate(ngram_hashes) >> np.uint32(32 - _BUCKET_BITS)).view(np.int32)


def _sample_examples(
    rows: DataFrame, max_documents: int
) -> dict[str, list[list[np.ndarray]]]:
    """Collect each sampled document's examples by language, independent of partitioning."""
    counts = (
        rows.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_documents)
    )
    lang_counts = dict(counts.collect())
    if not lang_counts:
        return {}
    lang_count = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )[F.col("lang")]
    sampled_rows = rows.withColumn("ticket", F.col("ticket") * lang_count)
    sampled_rows = sampled_rows.where(
        F.col("ticket") < max_documents / len(lang_counts)
    )
    examples = map_rows(
        sampled_rows,
        _generate_examples,
        "ticket double, lang string, examples array<binary>",
    )
    sample: dict[str, list[list[np.ndarray]]] = {}
    for row in examples.orderBy("ticket", "lang").limit(max_documents).collect():
        sample.setdefault(row.lang, []).append(
            [np.frombuffer(e, np.int32) for e in row.examples]
        )
    return sample


def _generate_examples(draw: float, language: str, text: bytes) -> Iterator[tuple]:
    if words := _tokenize(text):
        rng = np.random.default_rng(xxhash.xxh3_64_intdigest(text))
        starts = rng.integers(len(words), size=len(_EXCERPT_WORDS))
        excerpts = [
            words[start : start + count] for start, count in zip(starts, _EXCERPT_WORDS)
        ]
        examples = [
            rng.choice(
                features, min(len(features), _FEATURES_PER_EXAMPLE), replace=False
            )
            for features in map(_hash_subwords, [words, *excerpts])
        ]
        yield draw, language, [features.tobytes() for features in examples]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _run_gradient_descent(
    examples: Sequence[Example],
    num_classes: int,
    dimensions: int,
    updates: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Minimise cross-entropy with mini-batch SGD and return the per-bucket logits.

    Embeddings are initialised to zero, so unseen subwords contribute nothing to the logits.
    """
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    output_weights = rng.normal(
        0, dimensions**-0.5, (dimensions, num_classes)
    ).astype(np.float32)
    for learning_rate in np.linspace(1, 0, updates, endpoint=False, dtype=np.float32):
        batch_indices = rng.choice(
            len(examples), min(len(examples), _TRAIN_BATCH_SIZE), replace=False
        )
        features, labels = zip(*(examples[i] for i in batch_indices))
        counts = np.array([len(example_features) for example_features in features])
        features, inv_counts = np.concatenate(features), (1 / counts[:, None]).astype(
            np.float32
        )

        sums = np.add.reduceat(
            embeddings.take(features, axis=0), counts.cumsum() - counts
        )
        means = sums * inv_counts
        errors = _softmax(means @ output_weights)
        errors[np.arange(len(labels)), labels] -= 1
        deltas = np.repeat(
            -learning_rate * inv_counts * (errors @ output_weights.T), counts, axis=0
        )
        output_weights -= learning_rate * means.T @ errors / len(labels)
        flat_indices = features[:, None] * dimensions + np.arange(dimensions)
        np.add.at(embeddings.reshape(-1), flat_indices.ravel(), deltas.ravel())
    return embeddings @ output_weights


def _evaluate_examples(
    model: LanguageModel, examples: Sequence[Example]
) -> tuple[np.ndarray, ...]:
    """Return the examples' mean logits, subword counts and labels."""
    rows = [
        (model.mean_logits(features), [len(features)], label)
        for features, label in examples
    ]
    return tuple(map(np.array, zip(*rows)))


def _calibrate_model(
    model: LanguageModel, examples: Sequence[Example]
) -> LanguageModel:
    """Grid-search ``sharpness`` and ``damping``, and return the model with the lowest log loss."""
    logits, counts, labels = _evaluate_examples(model, examples)

    def log_loss(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(logits, counts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(label_probs + 1e-12).mean()

    param_grid = product(np.geomspace(0.25, 4, 17).tolist(), (0.0, 4.0, 16.0, 64.0))
    return min(
        (model._replace(sharpness=s, damping=d) for s, d in param_grid), key=log_loss
    )


def _with_min_score(
    model: LanguageModel, examples: Sequence[Example], precision: float
) -> LanguageModel:
    """Return the model with ``min_score`` raised, if necessary, just enough to meet ``precision``."""
    logits, counts, labels = _evaluate_examples(model, examples)
    probs = model.probabilities(logits, counts)
    confidence_order = np.argsort(-probs.max(axis=1), kind="stable")
    is_correct = (probs.argmax(axis=1) == labels)[confidence_order]
    valid_cutoffs = np.flatnonzero(
        is_correct.cumsum() >= precision * np.arange(1, len(is_correct) + 1)
    )
    num_accepted = valid_cutoffs.max(initial=-1) + 1
    if num_accepted == len(is_correct):
        return model
    threshold = probs[confidence_order[num_accepted - 1]].max() if num_accepted else 1.0
    return model._replace(min_score=max(model.min_score, float(threshold)))
