"""Training corpus pipeline: language filtering, deduplication, source mixing and tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_PATH

Every stage takes a session, the previous stage's output, and the data directory. The documents
require ``doc_id``, ``text``, ``lang`` and ``source``; any other columns pass through until the
last stage. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from notegauge.llm import byte_pairs, languages, mixing
from notegauge.llm.exact_duplicates import find_exact_duplicate_groups
from notegauge.llm.near_duplicates import find_near_duplicate_groups
from notegauge.llm.queries import load_standard_vocabulary
from notegauge.llm.tasks import filter_kept_docs, materialize_and_free_shuffle
from notegauge.session import build_session
from notegauge.sources.scratch import intermediates_discarded
from notegauge.sources.tables import TableFolder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop the documents it rejects.

    Texts with no letters, for example, are rejected. A document with a null ``lang`` can be kept,
    but if no document is labelled, the model has no languages and every row is dropped.
    """
    return languages.drop_rejected(docs, languages.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the smallest id. Null ids are dropped."""
    return filter_kept_docs(docs, find_exact_duplicate_groups(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Null ids are dropped."""
    return filter_kept_docs(
        docs, find_near_duplicate_groups(docs, threshold=0.8, shingle_words=5)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the corpus by word count, upweighting small sources, languages and topics."""
    return mixing.sample_balanced(docs).where("kept").select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token ids, with digests that verify the decoding round trip."""
    return byte_pairs.round_trip(docs, load_standard_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result to shared storage."""
    docs = TableFolder(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, and write the tokens as Parquet to a new path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_path")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    spark = build_session(args.local)
    with intermediates_discarded(spark):
        run(spark, args.data_dir).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
