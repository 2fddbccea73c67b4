import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunwake.llm.kernels.signature_rules import Rule, scan
from sunwake.llm.licenses import aggregate_by_license, load_rules, scan_licenses
from sunwake.llm.queries import license_labels
from tests.llm.corpora import (
    frame,
    split_normalized_words,
    read_pairs,
    windows,
    write_corpus,
)
from tests.support import assert_same_rows, get_executed_plan

BASE_RULES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}
RULES = load_rules()


def get_unsuppressed_detections(text: str, rules=RULES) -> list[tuple]:
    (batch,) = scan([pa.record_batch({"doc_id": [1], "text": [text]})], rules)
    return [
        (hit["label"], hit["start"], hit["end"])
        for hit in batch["detections"][0].as_py()
        if not hit["suppressed"]
    ]


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
        ("Released under the MIT License.", ["mit"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["gpl-3.0"],
        ),
        (
            "the GNU Lesser General Public License or the General Public License",
            ["lgpl", "gpl"],
        ),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("// SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
        ("https://creativecommons.org/licenses/by-nc-sa/4.0/", ["cc-by-nc-sa"]),
        ("Copyright (c) 2021. ALL\nRIGHTS  RESERVED", ["copyright", "reserved"]),
        (
            "Er kam mit dem Zug; a gcc by-product, and small rights reserved for a general public.",
            [],
        ),
    ],
)
def test_most_specific_match_takes_precedence(text, labels):
    assert [label for label, _, _ in get_unsuppressed_detections(text)] == labels


def test_match_is_suppressed_only_by_enclosing_match_of_equal_or_higher_priority():
    rules = [
        Rule("wide", 10, ("b",), "a b c d"),
        Rule("strong", 50, ("b",), "b c"),
        Rule("twin", 50, ("b",), "b c"),
        Rule("inner", 10, ("a",), "a"),
        Rule("overlapping", 5, ("d",), "d e"),
    ]
    assert get_unsuppressed_detections("x a b c d e", rules) == [
        ("wide", 1, 5),
        ("strong", 2, 4),
        ("overlapping", 4, 6),
    ]


@settings(max_examples=1_000, deadline=None)
@given(st.data(), st.sampled_from(RULES))
def test_every_rule_match_contains_a_rule_keyword(data, rule):
    assert set(data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")) & set(
        rule.keywords
    )


@settings(max_examples=60, deadline=None)
@given(st.data(), st.lists(st.sampled_from(RULES), max_size=4))
def test_unsuppressed_detections_match_brute_force(data, rules):
    text = " ".join(
        data.draw(st.from_regex(rule.pattern, fullmatch=True)) for rule in rules
    )
    normalized_text = f" {' '.join(split_normalized_words(text))} "
    hits = sorted(
        (
            normalized_text.count(" ", 0, match.start()),
            -normalized_text.count(" ", 0, match.end()),
            -rule.priority,
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized_text, re.ASCII)
    )
    unsuppressed = [
        hit
        for hit in hits
        if not any(
            other < hit and other[1] <= hit[1] and other[2] <= hit[2] for other in hits
        )
    ]
    assert get_unsuppressed_detections(text) == [
        (RULES[rule_index].label, start, -neg_end)
        for start, neg_end, _, rule_index in unsuppressed
    ]


def test_base_phrases_match_brute_force(spark, corpus):
    expected = []
    for doc_id, text in read_pairs(corpus):
        words = split_normalized_words(text)
        matches = [
            (start, ngram)
            for size in (2, 3)
            for start, ngram in enumerate(windows(words, size))
            if ngram in BASE_RULES
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({BASE_RULES[ngram] for _, ngram in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    assert_same_rows(license_labels(spark, corpus).drop("labels", "score"), expected)


def test_base_labels_are_reported_alongside_specific_labels(spark, tmp_path):
    corpus = write_corpus(tmp_path, [(1, "é cc by cc BY-SA 4.0"), (2, None)], {})
    expected = [
        (1, 8, 2, 1, 3, "cc-by", "cc-by,cc-by-sa", 0.8),
        (2, 0, 0, None, None, "", "", 0.0),
    ]
    assert_same_rows(license_labels(spark, corpus), expected)


def test_scan_avoids_shuffle_and_aggregates_by_label(spark):
    assert "Exchange" not in get_executed_plan(
        scan_licenses(spark.range(3).selectExpr("id AS doc_id", "'cc by' AS text"))
    )
    scanned_df = scan_licenses(
        frame(spark, [(1, "MIT licence"), (2, "an MIT License, CC BY"), (3, "none")])
    )
    assert_same_rows(
        aggregate_by_license(scanned_df), [("mit", 2, 7), ("cc-by", 1, 5), (None, 1, 1)]
    )
