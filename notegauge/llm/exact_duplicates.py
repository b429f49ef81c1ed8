"""Exact duplicate detection using content-defined chunking, running entirely in the JVM.

Whole documents are never shuffled. Each chunk's text is shuffled once to check for hash collisions.
After that, documents are compared by manifest (the ``recipe`` column): an ordered list of chunk ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notegauge.llm.tasks import materialize_and_free_shuffle, select_texts
from notegauge.llm.words import collapse_whitespace
from notegauge.operators.joins import lookup

# Matches a sentence, or 256 characters of a longer one. The matches cover the text without gaps.
_SENTENCE_PATTERN = r"[^.!?]{1,256}+[.!?]?|[.!?]{1,256}+"
# Marks chunk boundaries. Safe because normalised text never contains a newline.
_CHUNK_DELIMITER = "\n"


def find_exact_duplicate_groups(
    docs: DataFrame,
    *,
    sentences_per_chunk: int = 8,
    hash_bits: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace.

    Returns one row per document with ``doc_id``, ``keep_id`` (the group's smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text). Hash collisions cannot
    cause false matches: lowering ``hash_bits`` makes manifests larger but gives the same result.

    Null text is treated as empty, and texts are never truncated. Duplicate rows count as one
    document. Rows with a null id are dropped, and empty input produces empty output.
    """
    texts = select_texts(docs, id_col, text_col).where("doc_id IS NOT NULL")
    chunks = split_content_defined_chunks(texts, sentences_per_chunk).withColumn(
        "hash", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - hash_bits)
    )
    manifests = materialize_and_free_shuffle(_build_chunk_manifests(chunks))
    groups = manifests.groupBy("recipe").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return lookup(
        manifests,
        materialize_and_free_shuffle(groups.where("group_size > 1")),
        "recipe",
    ).selectExpr(
        "doc_id",
        "nvl(keep_id, doc_id) AS keep_id",
        "nvl(group_size, 1) AS group_size",
        "nvl(keep_id, doc_id) = doc_id AS kept",
        "text_sha256",
    )


def split_content_defined_chunks(
    texts: DataFrame, sentences_per_chunk: int
) -> DataFrame:
    """Split each normalised ``text`` into rows of ``doc_id``, ``text_sha256``, ``place``, ``chunk``.

    A chunk starts at each sentence whose hash is divisible by ``sentences_per_chunk``, so an edit
    only affects nearby chunks. An empty text produces one empty chunk.
    """

    def mark_boundary(sentence: Column, index: Column) -> Column:
        starts_chunk = (index > 0) & (F.xxhash64(sentence) % sentences_per_chunk == 0)
        return F.when(
            starts_chunk, F.concat(F.lit(_CHUNK_DELIMITER), sentence)
        ).otherwise(sentence)

    sentences = F.regexp_extract_all("text", F.lit(_SENTENCE_PATTERN), 0)
    chunks = F.split(
        F.array_join(F.transform(sentences, mark_boundary), ""), _CHUNK_DELIMITER
    )
    normalised = texts.select(
        "doc_id", collapse_whitespace(F.col("text").cast("string")).alias("text")
    )
    hashed = normalised.withColumn("text_sha256", F.sha2("text", 256))
    return hashed.select(
        "doc_id", "text_sha256", F.posexplode_outer(chunks).alias("place", "chunk")
    )


def _build_chunk_manifests(chunks: DataFrame) -> DataFrame:
    """Build each document's ordered list of chunk ids: the hash, plus the text if it collides."""
    chunks_per_hash = chunks.select("hash", "chunk").distinct().groupBy("hash").count()
    collisions = materialize_and_free_shuffle(
        chunks_per_hash.where("count > 1").select(
            "hash", F.lit(True).alias("ambiguous")
        )
    )
    chunk_id = F.struct(
        "place", "hash", F.when(F.col("ambiguous"), F.col("chunk")).alias("text")
    )
    return (
        lookup(chunks, collisions, "hash")
        .groupBy("doc_id", "text_sha256")
        .agg(F.sort_array(F.collect_set(chunk_id)).alias("recipe"))
    )
