"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import os
import random
import sys
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken

from notegauge.llm import byte_pairs
from notegauge.llm.byte_pairs import Vocabulary
from notegauge.llm.queries import load_standard_vocabulary
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(vocabulary: Vocabulary):
    settings = {
        "pat_str": vocabulary.split_pattern,
        "mergeable_ranks": vocabulary.ranks,
    }
    return tiktoken.Encoding(
        "same ranks", special_tokens={}, **settings
    ).encode_ordinary


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_token_ids_match_tiktoken(name):
    vocabulary = Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"))
    rng = random.Random(1)
    fragments = [
        *"aaeenst  \n\t'.-=0é中😀\x1c\x85 ́",
        "'ll",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += [
        "".join(rng.choices("aaeenst", k=n)) for n in (*range(1, 70), 512, 513, 3000)
    ]
    texts += [
        character * length for character in "a= é" for length in (7, 64, 511, 2001)
    ]
    texts += [f"a{c}'s {c}1  {c}" for c in map(chr, range(0x3100))]
    encoded = byte_pairs.encode_texts([text.encode() for text in texts], vocabulary)
    assert [ids.tolist() for ids in encoded] == list(
        map(make_tiktoken_encoder(vocabulary), texts)
    )


def test_all_unicode_letters_and_numbers_match_tiktoken():
    vocabulary = load_standard_vocabulary()
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    text = "".join(f"{character}'s " for character in characters)
    (ids,) = byte_pairs.encode_texts([text.encode()], vocabulary)
    assert np.array_equal(ids, make_tiktoken_encoder(vocabulary)(text))


def test_merges_leftmost_lowest_rank_pair_first():
    vocabulary = Vocabulary.of(SINGLE_BYTES | {b"bc": 256, b"aa": 257, b"ab": 258})
    encoded = byte_pairs.encode_texts([b"aaa", b"abc", b""], vocabulary)
    assert [ids.tolist() for ids in encoded] == [[257, ord("a")], [ord("a"), 256], []]


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip_is_lossless(spark, packed):
    vocabulary = load_standard_vocabulary()
    encoded = byte_pairs.encode(
        make_documents(spark, EDGE_CASE_TEXTS), vocabulary, packed=packed
    )
    rows = byte_pairs.decode(encoded, vocabulary).orderBy("doc_id").collect()
    assert [row.decoded for row in rows] == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]
    assert all(len(row.ids) == row.n_tokens * (4 if packed else 1) for row in rows)


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(0, None, "old"), (1, [104, None, -5, 9999, 105], "old")]
    encoded = spark.createDataFrame(rows, "doc_id int, ids array<int>, decoded string")
    decoded = byte_pairs.decode(encoded, Vocabulary.of(SINGLE_BYTES))
    assert collect_sorted_rows(decoded, "doc_id", "decoded") == [(0, b""), (1, b"hi")]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary.of({b"a": 0})
