import re

import pyarrow as pa
import pytest

from basketwise.llm import queries
from basketwise.llm.license_rules import RULES
from basketwise.llm.licenses import (
    Match,
    Scanner,
    license_report,
    resolve_overlaps,
    scan_licenses,
)
from basketwise.llm.words import PUNCTUATION_TABLE, Words
from tests.comparing import assert_same_rows
from tests.llm.comparing import get_executed_plan
from tests.llm.samples import create_documents_df, plain_words, generate_text

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def build_baseline_report(doc_id, text):
    words = plain_words(text)
    matches = [
        (offset, label)
        for phrase, label in LICENSE_PHRASES.items()
        for offset in range(len(words))
        if words[offset : offset + len(phrase.split())] == phrase.split()
    ]
    offsets = [offset for offset, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(offsets, default=None),
        max(offsets, default=None),
        labels,
    )


def get_unsuppressed_labels(text):
    (detections,) = Scanner(RULES).detect(
        Words.split(pa.array([text]), PUNCTUATION_TABLE).as_lists()
    )
    return [
        label
        for _, _, label, _, _, suppressed in detections
        if label and not suppressed
    ]


def test_base_phrases_match_brute_force(spark, corpus_dir, corpus_rows):
    report = queries.document_licenses(spark, corpus_dir)
    assert "Exchange" not in get_executed_plan(report)
    assert_same_rows(
        report.select(report.columns[:6]),
        [build_baseline_report(*row) for row in corpus_rows],
    )


# These license notices are synthetic test data.
@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"]),
        ("CC-BY, and elsewhere CC BY-ND", ["cc-by", "cc-by-nd"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0"]),
        ("the GNU Lesser General Public\nLicense, version 2.1", ["lgpl-2.1"]),
        (
            "GNU General Public License as published by the Free Software Foundation, either version 3",
            ["gpl-3.0"],
        ),
        ("see https://www.apache.org/licenses/LICENSE-2.0", ["apache-2.0"]),
        (
            "This is not licensed under the MIT License. All rights reserved.",
            ["all-rights-reserved"],
        ),
        (
            "Tous droits réservés. Copyright (c) 2020",
            ["all-rights-reserved", "copyright"],
        ),
        ("submit licenses to the acc by Friday", []),
    ],
)
def test_most_specific_signature_takes_precedence(text, labels):
    assert get_unsuppressed_labels(text) == labels


def test_resolves_overlaps_by_containment_then_priority():
    outer = Match(0, 5, 10, 0)
    inner = Match(1, 3, 90, 1)
    overlapping = Match(4, 6, 20, 2)
    disjoint = Match(6, 7, 1, 3)
    assert resolve_overlaps([inner, outer, disjoint]) == {outer, disjoint}
    assert resolve_overlaps([outer, overlapping, disjoint]) == {overlapping, disjoint}
    assert resolve_overlaps([outer._replace(rule=7), outer]) == {outer}


def test_rule_patterns_are_unique_and_contain_their_keyword():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 250
    assert [
        rule for rule in RULES if not re.search(rf"\b{rule.keyword}\b", rule.pattern)
    ] == []


def test_report_includes_suppressed_base_phrases_at_end_of_long_text(spark):
    docs = create_documents_df(
        spark, [(1, f"{generate_text(0, 100_000)} CC BY-NC cc by nc"), (2, None)]
    )
    expected = [
        (1, 100_006, 2, 100_000, 100_003, "cc-by", "cc-by,cc-by-nc", 0.85, "cc-by-nc"),
        (2, 0, 0, None, None, "", "", 0.0, ""),
    ]
    assert_same_rows(license_report(scan_licenses(docs)), expected)
