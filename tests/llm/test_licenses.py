"""Tests for license scanning: rules, keyword prefiltering and match suppression."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from notegauge.llm.license_rules import RULES, Rule
from notegauge.llm.licenses import LicenseScanner, tokenize_license_text, scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpus import LONG_TEXT, make_documents

SCANNER = LicenseScanner()


def labels(text: str, scanner: LicenseScanner = SCANNER) -> list[str]:
    return [
        detection.label
        for detection in scanner.scan(tokenize_license_text(text.encode()))
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache", "apache-2.0"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1", "gpl"]),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
        ("Creative Commons Attribution-NonCommercial-ShareAlike", ["cc-by-nc-sa"]),
        ("see https://creativecommons.org/licenses/by-nc-nd/4.0/", ["cc-by-nc-nd"]),
        ("Mozilla Public License, v. 2.0", ["mpl-2.0"]),
        ("Tous droits réservés.", ["all-rights-reserved"]),
        (
            "Permission is hereby granted, free of charge,\nto any person obtaining a copy",
            ["mit"],
        ),
        ("Submit license plates to the general public office. Kaffee mit Milch.", []),
    ],
)
def test_license_statements_get_most_specific_label(text, expected):
    assert labels(text) == expected


def test_higher_priority_match_suppresses_only_contained_matches():
    def make_rule(label, pattern, priority, base=False):
        return Rule(label, (pattern[0],), pattern, priority, base)

    scanner = LicenseScanner(
        [
            make_rule("inside", "b c", 50),
            make_rule("outer", "a b c d", 70),
            make_rule("tie", "a b c d", 70),
            make_rule("overlapping", "d e", 50),
            make_rule("stronger inside", "c d", 90),
            make_rule("base", "b", 10, base=True),
        ]
    )
    expected = ["outer", "base", "stronger inside", "overlapping", "base", "inside"]
    assert labels("a b c d e b c", scanner) == expected


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 20))
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for rule in RULES[first : first + 20]:
        matching_texts = st.from_regex(rule.pattern, fullmatch=True)
        assert set(data.draw(matching_texts).split(" ")) & set(rule.keywords), rule


def test_rule_patterns_are_normalised():
    assert len(RULES) > 250
    assert not [rule for rule in RULES if re.search("[A-Z_/]|  ", rule.pattern)]


def test_scans_and_scores_full_documents(spark):
    texts = [
        None,
        "",
        "mit_license MIT-LICENSE",
        f"{LONG_TEXT} All rights reserved; mit license",
    ]
    scanned_df = scan_licenses(make_documents(spark, texts))
    assert_same_rows(
        scanned_df.select("doc_id", "n_words", "detections.start", "score").collect(),
        [
            (0, 0, [], 0.0),
            (1, 0, [], 0.0),
            (2, 4, [0, 2], 0.6),
            (3, 40005, [40000, 40003], 0.72),
        ],
    )
