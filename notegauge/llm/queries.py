"""Reports that run the corpus operators on a folder's ``documents`` and ``embeddings`` tables.

Each report covers its whole table. Where an operator returns texts, spans or ids, the report
summarises them as counts and digests so that runs can be compared.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notegauge.llm import byte_pairs, languages, mixing, personal_data, secret_scan
from notegauge.llm.exact_duplicates import find_exact_duplicate_groups
from notegauge.llm.licenses import scan_licenses
from notegauge.llm.near_duplicates import find_near_duplicate_groups
from notegauge.llm.repeated_passages import remove_repeated_passages
from notegauge.llm.vector_search import find_top_k_matches
from notegauge.llm.words import collapse_whitespace
from notegauge.sources.tables import TableFolder


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels and the positions of the three base phrases."""
    scanned_df = scan_licenses(TableFolder(spark, data_dir)["documents"])
    base_detections = F.filter("detections", lambda detection: detection["base"])
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        _join_distinct_labels(base_detections["label"]).alias("base_labels"),
        _join_distinct_labels(F.col("detections.label")).alias("labels"),
        "score",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (Jaccard >= 0.85 on five-word shingles)."""
    return find_near_duplicate_groups(
        TableFolder(spark, data_dir)["documents"], threshold=0.85
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicate_groups(TableFolder(spark, data_dir)["documents"])


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data and quasi-identifiers found in each document."""
    sanitised_df = personal_data.sanitise(TableFolder(spark, data_dir)["documents"])
    return _build_span_report(sanitised_df, personal_data.PATTERN_KINDS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every 50th embedding.

    Vectors are quantised to steps of 1/256, and self-matches are excluded.
    """

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    vectors = TableFolder(spark, data_dir)["embeddings"]
    vectors = vectors.select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return find_top_k_matches(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    docs = TableFolder(spark, data_dir)["documents"]
    return byte_pairs.round_trip(docs, load_standard_vocabulary(tokenizer_dir)).drop(
        "ids"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, detected by patterns and a tagger fitted to this corpus."""
    docs = TableFolder(spark, data_dir)["documents"]
    scanned_df = secret_scan.scan_secrets(docs, secret_scan.fit_secret_tagger(docs))
    return _build_span_report(scanned_df, secret_scan.PATTERN_KINDS)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words removed from each document and a digest of the remaining text.

    Passages of at least 50 words are removed if they occur in an earlier document.
    """
    deduplicated_df = remove_repeated_passages(
        TableFolder(spark, data_dir)["documents"], min_words=50
    )
    digest = F.sha2(F.trim(collapse_whitespace(F.col("text"))), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, using a model trained with a 25% holdout."""
    docs = TableFolder(spark, data_dir)["documents"]
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.fit_language_model(docs.where(~is_held_out))
    predictions = languages.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampling probability and whether it was selected.

    The sample rebalances the corpus by source, language and topic.
    """
    return mixing.sample_balanced(TableFolder(spark, data_dir)["documents"]).drop(
        "document"
    )


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> byte_pairs.Vocabulary:
    """Load the 50,000-token vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocab_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return byte_pairs.Vocabulary.load(vocab_dir / "byte_bpe_50k.tiktoken")


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _build_span_report(scanned_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
