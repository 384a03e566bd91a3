"""Detect license notices with ordered regex rules.

A rule's pattern only runs on texts that contain all of its keywords, so most texts need a single pass over their words.
A detection contained in another of equal or higher priority is suppressed, so "GNU Lesser General Public License" is
not also reported as the General Public License. For partial overlaps, the higher-priority detection is kept.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from deskpulse.llm.batches import iter_text_slices
from deskpulse.llm.corpus import null_to_empty
from deskpulse.llm.license_rules import RULES, Priority, Rule

CONFIDENCE = {
    Priority.HINT: 0.3,
    Priority.NAME: 0.6,
    Priority.VERSION: 0.8,
    Priority.WORDING: 0.95,
    Priority.DECLARATION: 1.0,
    Priority.DENIAL: 1.0,
}

# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
_TO_WORDS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# Non-literal parts of a pattern. The first two preserve word boundaries: "(?:some words )?" and "(?: some words)?".
_OPTIONAL_WORDS = re.compile(r"(?<![^ ])(?:\(\?:(?:[^()|]* \|)*[^()|]* \)\?)+")
_OPTIONAL_ENDING = re.compile(r"\(\?: [^()|]*\)\?(?![^ ])")
_VARIABLE_PART = re.compile(r"\\.|\[[^\]\\]*\]|\([^()\[\\]*\)| [?*{]")
_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "score": pa.float64(),
        "pinned": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


class Detection(NamedTuple):
    """A match of ``rule`` from word offset ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    rule: Rule


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, license ``detections``, distinct ``labels`` and maximum ``score``.

    A detection has ``label``, ``first_word`` (zero-based), ``n_words``, ``score`` and ``pinned``. Texts are scanned in
    full; null or empty text has no words, no labels and a score of 0. Rows are processed independently of each other,
    regardless of ``doc_id``.
    """
    scanner = LicenseScanner(rules)

    def scan_text(text: bytes) -> tuple:
        n_words, detections = scanner.scan(text)
        return n_words, [
            (rule.label, start, end - start, CONFIDENCE[rule.priority], rule.pinned)
            for start, end, rule in detections
        ]

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array([scan_text(text) for text in texts], _SCAN_RESULT_TYPE)

    scanned = docs.select(
        "doc_id", scan(null_to_empty("text").cast("binary")).alias("scan")
    ).select("doc_id", "scan.*")
    score = F.coalesce(F.array_max("detections.score"), F.lit(0.0))
    return scanned.withColumns(
        {"labels": distinct_labels(F.col("detections")), "score": score}
    )


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels from an array of detections."""
    return F.sort_array(F.array_distinct(detections.label))


def keywords(pattern: str) -> frozenset[bytes]:
    """Extract words that every match must contain: the literals outside groups and character classes."""
    n_replacements = 1
    while n_replacements:
        pattern = _OPTIONAL_ENDING.sub(" .", _OPTIONAL_WORDS.sub(". ", pattern))
        pattern, n_replacements = _VARIABLE_PART.subn(".", pattern)
    words = [] if "|" in pattern else pattern.split(" ")
    return frozenset(word.encode() for word in words if word.isalnum())


class LicenseScanner:
    """Applies rules to one text at a time. Rules without keywords are evaluated on every text."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = list(rules)
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._keywords = [keywords(rule.pattern) for rule in rules]
        self._vocabulary = frozenset().union(*self._keywords)
        keyword_counts = Counter(
            word for rule_keywords in self._keywords for word in rule_keywords
        )
        self._rules_by_keyword: dict[bytes | None, list[int]] = defaultdict(list)
        for index, rule_keywords in enumerate(self._keywords):
            self._rules_by_keyword[
                min(sorted(rule_keywords), key=keyword_counts.get, default=None)
            ].append(index)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count of a UTF-8 text and its unsuppressed detections, sorted by position."""
        words = text.translate(_TO_WORDS).split()
        text_keywords = self._vocabulary.intersection(words)
        candidates = (
            index
            for word in (None, *text_keywords)
            for index in self._rules_by_keyword.get(word, ())
        )
        rule_indices = sorted(
            index for index in candidates if self._keywords[index] <= text_keywords
        )
        if not rule_indices:
            return len(words), []
        line = b" ".join([b"", *words, b""])
        return len(words), resolve_overlaps(
            [match for index in rule_indices for match in self._matches(index, line)]
        )

    def _matches(self, number: int, line: bytes) -> Iterator[Detection]:
        word_offset, byte_offset = 0, 0
        for match in self._patterns[number].finditer(line):
            word_offset = word_offset + line.count(b" ", byte_offset, match.start())
            byte_offset = match.start()
            yield Detection(
                word_offset, word_offset + match[0].count(b" "), self._rules[number]
            )


def resolve_overlaps(detections: Sequence[Detection]) -> list[Detection]:
    """Return labelled detections that are pinned or unsuppressed, sorted by position. Input must be in rule order."""
    sorted_matches = sorted(
        detections, key=lambda match: (match.start, -match.end, -match.rule.priority)
    )
    suppressed, overlapping = set(), []
    for match in (match for match in sorted_matches if not match.rule.pinned):
        overlapping = [
            previous for previous in overlapping if previous.end > match.start
        ]
        for previous in overlapping:
            is_contained = match.end <= previous.end
            priority_diff = previous.rule.priority - match.rule.priority
            if priority_diff > 0 or (is_contained and priority_diff == 0):
                suppressed.add(match)
            elif priority_diff < 0 and not is_contained:
                suppressed.add(previous)
        overlapping.append(match)
    return [
        match
        for match in sorted_matches
        if match.rule.label and match not in suppressed
    ]
