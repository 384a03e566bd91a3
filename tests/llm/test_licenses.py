import re

import pytest

from deskpulse.llm import licenses
from deskpulse.llm.license_rules import RULES, Priority, Rule
from deskpulse.llm.licenses import LicenseScanner, keywords, scan_licenses
from deskpulse.llm.queries import license_report
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_tuples

# Synthetic license notices that use standard wording.
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that:
1. Redistributions of source code must retain this notice. 2. Redistributions in binary form must reproduce it."""
NOTICES = {
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License, Version 2.0.": {"apache-2"},
    "the Apache License": {"apache"},
    "This work is licensed under the GNU General Public License, version 3.": {"gpl-3"},
    "GNU Lesser General Public License v2.1": {"lgpl-2.1"},
    "GNU Affero General Public Licence": {"agpl"},
    "Dual: GPLv2 or MPL-2.0": {"gpl-2", "mpl-2"},
    "// SPDX-License-Identifier: MIT-0": {"mit-0"},
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": {"apache-2-llvm"},
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": {"cc-by-nc-nd"},
    "Creative Commons Attribution-ShareAlike 4.0": {"cc-by-sa"},
    "CC BY-NC-SA 4.0": {"cc-by-nc", "cc-by-nc-sa"},
    "Copyright (c) 2020 Nobody. Tous droits réservés.": {
        "copyright",
        "all-rights-reserved",
    },
    BSD: {"bsd-2-clause"},
    f"{BSD} 3. No name may be used to endorse or promote products derived from this software.": {
        "bsd-3-clause"
    },
    "This is not licensed under the GPL, nor compatible with the Apache License.": set(),
    "It is not released under the MIT License.": {"mit"},
    "Er kam mit dem Zug; an Apache helicopter; a public domain name.": set(),
}


def labels(scanner, text):
    return {match.rule.label for match in scanner.scan(text.encode())[1]}


def make_matching_text(pattern):
    """Build the shortest text that matches the pattern using the first branch of each alternation."""
    text = re.sub(r"\(\?:\[\^ \]\+\+ \)\{0,\d+\}\?", "", pattern)
    text = re.sub(r"\[(.)[^\]]*\]", r"(?:\1)", text)
    while "(" in text:
        text = re.sub(
            r"\(\?:([^()|]*)[^()]*\)(\??)",
            lambda match: "" if match[2] else match[1],
            text,
            count=1,
        )
    return re.sub(r".\?", "", text)


@pytest.mark.parametrize(("text", "expected"), NOTICES.items())
def test_assigns_most_specific_label_to_notices(text, expected):
    assert labels(LicenseScanner(RULES), text) == expected


def test_every_rule_can_match_and_keyword_prefilter_drops_no_matches(monkeypatch):
    prefiltered_scanner = LicenseScanner(RULES)
    assert len(RULES) > 300 and all(keywords(rule.pattern) for rule in RULES)
    monkeypatch.setattr(licenses, "keywords", lambda pattern: frozenset())
    unfiltered_scanner = LicenseScanner(RULES)
    for rule in RULES:
        matched_labels = labels(prefiltered_scanner, make_matching_text(rule.pattern))
        assert rule.label in matched_labels if rule.label else not matched_labels, rule
    for text in [*NOTICES, *(make_matching_text(rule.pattern) for rule in RULES)]:
        assert prefiltered_scanner.scan(text.encode()) == unfiltered_scanner.scan(
            text.encode()
        )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    {
        "a (?:b )?c": "a c",
        "a (?:b |x)?c": "a",
        "a b|c": "",
        "a b? c": "a c",
        "a ?b c": "c",
        "a [b c] d": "a d",
    }.items(),
)
def test_keywords_include_only_words_required_by_pattern(pattern, expected):
    assert keywords(pattern) == set(expected.encode().split())


def test_overlaps_are_resolved_by_containment_priority_and_order():
    def resolve_labels(*rule_specs):
        return labels(
            LicenseScanner([Rule(str(i), *spec) for i, spec in enumerate(rule_specs)]),
            "a b c d",
        )

    low, high = Priority.NAME, Priority.VERSION
    assert resolve_labels(("b c", low), ("a b c", low)) == {"1"}
    assert resolve_labels(("b c", high), ("a b c", low)) == {"0", "1"}
    assert resolve_labels(("a b", low), ("b c", high)) == {"1"}
    assert resolve_labels(("a b", low), ("b c", low)) == {"0", "1"}
    assert resolve_labels(("a b", low), ("a b", low)) == {"0"}


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    long_text = (
        generate_text(1, 300_000) + "UNDER\tthe M.I.T. or under-the_MIT\nlicense"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:5]),
        (None, "cc by nc cc by nc"),
        (9, long_text),
        (9, long_text),
    ]
    assert collect_sorted_tuples(
        scan_licenses(documents(spark, rows)), "doc_id", "n_words", "labels", "score"
    ) == [
        (None, 6, ["cc-by-nc"], 0.8),
        *((doc_id, 0, [], 0.0) for doc_id in range(4)),
        (4, 1, [], 0.0),
        *[(9, 300_010, ["mit"], 0.8)] * 2,
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_license_report_matches_brute_force_on_sample(spark, sample, sample_texts):
    label_by_phrase = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        label_by_offset = {
            start: label
            for start in range(len(words))
            for phrase, label in label_by_phrase.items()
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        offset_bounds = min(label_by_offset, default=None), max(
            label_by_offset, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(label_by_offset),
                *offset_bounds,
                ",".join(sorted(set(label_by_offset.values()))),
            )
        )
    assert (
        collect_sorted_tuples(license_report(spark, sample).drop("labels", "score"))
        == expected
    )
