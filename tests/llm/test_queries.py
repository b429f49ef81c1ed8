"""Tests for the reports and the pipeline on sample data, edge-case rows and empty tables."""

from __future__ import annotations

import re
import struct
import zlib

import pytest

import corpus_pipeline
from notegauge import sql_statements
from notegauge.llm import queries
from notegauge.llm.tasks import materialize_and_free_shuffle
from notegauge.sources.tables import TableFolder
from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, sha256, with_conflicting_columns
from tests.llm.test_byte_pairs import make_tiktoken_encoder
from tests.pooling import prefetch_results

DOCUMENTS = "doc_id bigint, text string, lang string, source string"
REPEATED_ID = 100

# Expected output row counts per document report: (for the null ID, for the duplicated row).
EXPECTED_EDGE_CASE_RESULTS = {
    queries.license_report: (1, 2),
    queries.near_duplicate_report: (0, 2),
    queries.exact_duplicate_report: (0, 1),
    queries.personal_data_report: (1, 2),
    queries.token_report: (1, 2),
    queries.secret_report: (1, 2),
    queries.repeated_passage_report: (0, 2),
    queries.mixture_report: (1, 2),
    queries.language_report: (1, 2),
}


def write_documents(spark, data_dir, rows) -> str:
    TableFolder(spark, data_dir).write(
        "documents", with_conflicting_columns(make_df(spark, DOCUMENTS, rows))
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    langs, sources = ("en", None), ("web", None, "")
    rows = [
        (n, text, langs[n % 2], sources[n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    # The email address is synthetic.
    duplicate_row = (
        REPEATED_ID,
        "mail to nobody@example.org " + "the same row " * 30,
        "en",
        "web",
    )
    rows += [duplicate_row, duplicate_row, (None, "a row without an id", "en", "web")]
    return write_documents(spark, tmp_path_factory.mktemp("odd"), rows)


@pytest.fixture(scope="module")
def no_documents_dir(spark, tmp_path_factory) -> str:
    return write_documents(spark, tmp_path_factory.mktemp("none"), [])


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> list:
    return TableFolder(spark, sample_dir)["documents"].collect()


def submit_reports(request, spark, data_dir: str):
    return prefetch_results(
        request, "report", lambda report: report(spark.newSession(), data_dir).collect()
    )


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    yield from submit_reports(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_no_documents(request, spark, no_documents_dir):
    yield from submit_reports(request, spark, no_documents_dir)


@pytest.mark.parametrize("report", EXPECTED_EDGE_CASE_RESULTS)
def test_edge_case_rows_produce_expected_results(on_odd_rows, report):
    rows = on_odd_rows[report].result()
    null_id_count, duplicate_count = EXPECTED_EDGE_CASE_RESULTS[report]
    expected_ids = [
        *range(len(EDGE_CASE_TEXTS)),
        *[None] * null_id_count,
        *[REPEATED_ID] * duplicate_count,
    ]
    assert_same_rows([row[:1] for row in rows], zip(expected_ids))
    assert len({row for row in rows if row.doc_id == REPEATED_ID}) == 1


@pytest.mark.parametrize("report", [*EXPECTED_EDGE_CASE_RESULTS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(on_no_documents, report):
    assert on_no_documents[report].result() == []


@pytest.mark.parametrize(
    "report",
    [
        queries.exact_duplicate_report,
        queries.near_duplicate_report,
        queries.nearest_embeddings,
        queries.repeated_passage_report,
    ],
)
def test_report_matches_sql(spark, sample_dir, report):
    statement = sql_statements.load()[report.__name__]
    assert_matches_sql(report(spark, sample_dir), sample_dir, statement)


def test_non_finite_embeddings_are_excluded(spark, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, [float("nan"), 1.0]),
        (3, [float("inf"), 1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [*rows, (50, None)], "vec_id long, embedding array<float>"
    )
    TableFolder(spark, tmp_path).write("embeddings", embeddings_df)
    assert collect_sorted_rows(queries.nearest_embeddings(spark, tmp_path)) == [
        (0, 1, 1, 127 * 256)
    ]


def test_base_license_columns_match_naive_phrase_search(spark, sample_dir, sample):
    phrases = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }

    def build_expected_row(row):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", row.text.encode().lower().decode()
        )
        matches = [
            (pos, label)
            for phrase, label in phrases.items()
            for pos in range(len(words))
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        ]
        positions = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        position_bounds = min(positions, default=None), max(positions, default=None)
        return row.doc_id, len(words), len(matches), *position_bounds, labels

    rows = queries.license_report(spark, sample_dir).collect()
    assert_same_rows([row[:6] for row in rows], map(build_expected_row, sample))
    assert {"cc-by-nc", "apache,apache-2.0"} <= {row.labels for row in rows}


def test_token_digests_match_tiktoken(spark, sample_dir, sample):
    encode = make_tiktoken_encoder(queries.load_standard_vocabulary())
    expected = [
        (
            row.doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(row.text),
        )
        for row, ids in ((row, encode(row.text)) for row in sample)
    ]
    assert_same_rows(queries.token_report(spark, sample_dir).collect(), expected)


def test_span_reports_include_spans_and_digests(spark, tmp_path):
    # The addresses and the credential are synthetic.
    data_dir = write_documents(
        spark, tmp_path, [(1, "1.2.3.4 a@b.c token=" + "ab12" * 8)]
    )
    pii_spans = "email:8:13,ip:0:7"
    secret_spans = "assign:14:52,hex:20:52"
    assert collect_sorted_rows(queries.personal_data_report(spark, data_dir)) == [
        (1, 1, 1, 0, 0, sha256(pii_spans), pii_spans)
    ]
    assert collect_sorted_rows(queries.secret_report(spark, data_dir)) == [
        (1, 1, 0, 1, sha256(secret_spans), secret_spans)
    ]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(20)]
    rows = [
        (n, *(("zzz", "zz") if is_held_out else ("the", "en")))
        for n, is_held_out in enumerate(held_out)
    ]
    report_df = queries.language_report(spark, write_documents(spark, tmp_path, rows))
    expected = [(n, is_held_out, "en") for n, is_held_out in enumerate(held_out)]
    assert_same_rows(
        collect_sorted_rows(report_df, "doc_id", "held_out", "lang_pred"), expected
    )


def test_each_pipeline_stage_takes_effect(spark, tmp_path, sample):
    base_text = max(
        (row.text for row in sample), key=lambda text: len(set(text.split()))
    )
    injected_texts = {
        "language_id": "12 34",
        "exact_dedup": base_text.replace(" ", "  "),
    }
    injected_texts["near_dedup"] = base_text + " and more"
    injected_ids = {stage: 10**6 + n for n, stage in enumerate(injected_texts)}
    rows = [row[:4] for row in sample]
    rows += [
        (injected_ids[stage], text, None, "src0")
        for stage, text in injected_texts.items()
    ]
    docs = TableFolder(spark, write_documents(spark, tmp_path, rows))["documents"]

    before = {row.doc_id: row for row in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_and_free_shuffle(stage(spark, docs, tmp_path))
        after = {row.doc_id: row for row in docs.collect()}
        assert after.items() < before.items()
        if name in injected_texts:
            assert injected_ids[name] in before.keys() - after.keys()
            assert len(after) > 0.85 * len(before)
        else:
            assert 0.4 < len(after) / len(before) < 0.6
        before = after
    encoded_df = corpus_pipeline.encode_tokens(spark, docs, tmp_path)
    expected = [(doc_id, sha256(row.text)) for doc_id, row in before.items()]
    assert_same_rows(
        collect_sorted_rows(encoded_df, "doc_id", "decoded_sha256"), expected
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_filter_edge_case_rows_without_modifying_them(spark, odd_dir, stage):
    docs = TableFolder(spark, odd_dir)["documents"]
    filtered_df = stage(spark, docs, odd_dir)
    rows = filtered_df.collect()
    assert filtered_df.dtypes == docs.dtypes and set(rows) < set(docs.collect())
    if stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert [row.doc_id for row in rows].count(REPEATED_ID) == 1
