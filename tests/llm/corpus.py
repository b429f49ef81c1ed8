"""Small synthetic corpora for tests."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

LONG_TEXT = " ".join(f"word{n * n % 30011}" for n in range(40_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two\tthree",
    " no break spaces\x1c\x85",
    "nul\0inside İstanbul ǅ ſ 😀 中文字",
    "12345 !!! ...",
    "x" * 70_000,
    LONG_TEXT,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor cell chunk copy digest document found hash ids kept n_tokens n_words parent "
    "probability rate row score spans start ticket tokens topic words _salt _slot _ways"
).split()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with IDs from 0, plus columns that collide with internal column names."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", enumerate(texts))
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS`` that is not already present."""
    return docs.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMNS
            if name not in docs.columns
        }
    )


def random_words(rng: random.Random, count: int, vocab_size: int = 50_000) -> list[str]:
    """Sample ``count`` words uniformly from a vocabulary of ``vocab_size`` words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with new words at ``num_edits`` random positions."""
    edited = list(words)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"new{rng.randrange(10**9)}"
    return edited


def sha256(content: str | bytes) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
