"""Detect license statements using priority-ordered signature rules.

A single-pass keyword prefilter selects the rules to run on each text, so the cost of scanning a text with no
license statement is independent of the number of rules. No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from sampletrail.llm.batches import text_or_empty, with_arrow_columns
from sampletrail.llm.license_rules import RULES, LicenseRule

DETECTION_SCHEMA = """struct<
    label: string, kind: string, confidence: double, rule: int, suppressed_by: int,
    word: long, word_end: long, start: long, end: long
>"""

# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def scan_licenses(
    df: DataFrame, text_col: str = "text", rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Scan each text in full and add ``n_words``, ``detections``, ``licenses`` and ``license_score`` columns.

    Detections follow ``DETECTION_SCHEMA``, with half-open spans in words and code points, and ``rule`` as an
    index into ``rules``. A detection is suppressed if a longer one contains it, or if it overlaps an
    unsuppressed detection from an earlier rule; ``suppressed_by`` is then that rule's index. ``licenses`` holds
    the sorted labels of unsuppressed detections, and ``license_score`` is their maximum confidence, or 0 if
    there are none. Null or empty text has no words and no detections.
    """
    scanner = _LicenseScanner(rules)

    def scan_batch(texts: pa.Array) -> list[list]:
        results = [
            scanner.scan(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return [
            [n_words for n_words, _ in results],
            [detections for _, detections in results],
        ]

    scanned_df = with_arrow_columns(
        df,
        scan_batch,
        [text_or_empty(text_col)],
        f"n_words long, detections array<{DETECTION_SCHEMA}>",
    )
    valid_detections = F.filter(
        "detections", lambda x: x["suppressed_by"].isNull() & (x["label"] != "")
    )
    return scanned_df.withColumns(
        {
            "licenses": sort_array(array_distinct(valid_detections["label"])),
            "license_score": coalesce(
                array_max(valid_detections["confidence"]), lit(0.0)
            ),
        }
    )


class Match(NamedTuple):
    """The half-open span of words that a rule matched."""

    word: int
    word_end: int
    rule: int


def resolve_overlaps(matches: Sequence[Match]) -> dict[Match, int | None]:
    """Map each match to the index of the rule that suppresses it, or None. Unsuppressed matches never overlap."""
    suppressed_by, outermost = {}, []
    for match in sorted(
        matches, key=lambda match: (match.word, -match.word_end, match.rule)
    ):
        if outermost and match.word_end <= outermost[-1].word_end:
            suppressed_by[match] = outermost[-1].rule
        else:
            outermost.append(match)

    rule_by_position = {}
    for match in sorted(outermost, key=lambda match: match.rule):
        positions = range(match.word, match.word_end)
        suppressed_by[match] = next(
            (rule_by_position[pos] for pos in positions if pos in rule_by_position),
            None,
        )
        if suppressed_by[match] is None:
            rule_by_position.update(dict.fromkeys(positions, match.rule))
    return suppressed_by


class _LicenseScanner:
    def __init__(self, rules: Sequence[LicenseRule]) -> None:
        self._rules = rules
        self._unlocked_by = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            self._unlocked_by[rule.keyword.encode()].append(
                (rule_idx, re.compile(f" (?:{rule.pattern})(?= )".encode()))
            )
        self._keywords = frozenset(self._unlocked_by)

    def scan(self, text: bytes) -> tuple[int, list[dict]]:
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        matches = self._matches(words)
        if not matches:
            return len(words), []

        is_word_byte = np.frombuffer(normalized, np.uint8) != 32
        is_char_start = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
        starts, ends = (
            np.flatnonzero(
                np.diff(is_word_byte[is_char_start], prepend=False, append=False)
            )
            .reshape(-1, 2)
            .T
        )
        return len(words), [
            self._rules[match.rule]._asdict()
            | match._asdict()
            | {
                "suppressed_by": suppressed_by,
                "start": starts[match.word],
                "end": ends[match.word_end - 1],
            }
            for match, suppressed_by in sorted(resolve_overlaps(matches).items())
        ]

    def _matches(self, words: list[bytes]) -> list[Match]:
        keywords = self._keywords.intersection(words)
        if not keywords:
            return []
        padded_text = b" %b " % b" ".join(words)
        space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == 32)
        return [
            Match(*space_offsets.searchsorted(regex_match.span()).tolist(), rule_idx)
            for keyword in keywords
            for rule_idx, pattern in self._unlocked_by[keyword]
            for regex_match in pattern.finditer(padded_text)
        ]
