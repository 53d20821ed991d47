"""Tests for license detection. The notices are synthetic test data; none applies to this file."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, lit

from sampletrail.llm.license_rules import RULES
from sampletrail.llm.license_scan import Match, resolve_overlaps, scan_licenses
from sampletrail.llm.queries import document_licenses
from sampletrail.llm.sql import BASE_LICENSE_PHRASES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    collect_by_id,
    documents,
    prose,
)
from tests.support import collect_multiset, get_test_data_dir

EXPECTED_LICENSES_BY_NOTICE = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Photo: CC-BY-NC-SA 3.0; text: CC BY": ["cc-by", "cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "Creative Commons Namensnennung - Nicht kommerziell": ["cc-by-nc"],
    '<a href="https://creativecommons.org/licenses/by-sa/4.0/">': ["cc-by-sa"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "Under the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "Under the GNU Affero General Public License": ["agpl"],
    "# the GNU General Public\n# License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License. All rights reserved.": [
        "all-rights-reserved",
        "mit",
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": [
        "mit"
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "This text is not in the public domain.": [],
    "It is not licensed under the GPL, and it is GPL-incompatible.": [],
    "Submit license forms by mail, cc bystanders, and visit the Apache reservation mit Freunden.": [],
}


def test_notices_get_most_specific_label(spark):
    result = collect_by_id(
        scan_licenses(
            documents(
                spark,
                [
                    f"{prose(1)} {notice} {prose(2)}"
                    for notice in EXPECTED_LICENSES_BY_NOTICE
                ],
            )
        )
    )
    assert {
        notice: result[doc_id]["licenses"]
        for doc_id, notice in enumerate(EXPECTED_LICENSES_BY_NOTICE)
    } == EXPECTED_LICENSES_BY_NOTICE
    assert all(
        (0 < row["license_score"] <= 1) == bool(row["licenses"])
        for row in result.values()
    )


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 60))
def test_rule_matches_contain_keyword_and_survive_normalization(first, data):
    for rule in RULES[first : first + 60]:
        example = data.draw(
            st.from_regex(rule.pattern.replace(r"\S+", "word"), fullmatch=True)
        )
        assert rule.keyword in example.split(" "), rule
        assert (
            " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", example)) == example
        ), rule


def test_overlaps_resolve_by_containment_then_rule_order():
    outer = Match(0, 5, 7)
    inner = Match(1, 3, 0)
    same_span = Match(0, 5, 8)
    assert resolve_overlaps([inner, same_span, outer]) == {
        outer: None,
        inner: 7,
        same_span: 7,
    }
    left = Match(0, 3, 1)
    middle = Match(2, 6, 2)
    right = Match(5, 8, 3)
    assert resolve_overlaps([left, middle, right]) == {
        left: None,
        middle: 1,
        right: None,
    }


def test_span_offsets_refer_to_original_text(spark):
    text = f"{prose(1, 50_000)} 😀 é Licensed under CC  BY-NC\n4.0!"
    (row,) = scan_licenses(documents(spark, [text])).collect()
    spans = [
        (
            text[detection.start : detection.end],
            detection.word,
            detection.suppressed_by is None,
        )
        for detection in row.detections
    ]
    assert spans == [("CC  BY", 50_004, False), ("CC  BY-NC\n4.0", 50_004, True)]


def test_base_phrases_match_sql_on_edge_cases(spark, tmp_path):
    tricky_texts = [
        "cc by cc by cc_BY cc",
        "MIT\x00license, mit licensé, MİT license",
        "mit\u00a0license",
    ]
    documents(
        spark, [*EDGE_CASE_TEXTS, *EXPECTED_LICENSES_BY_NOTICE, *tricky_texts]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = document_licenses(spark, tmp_path)
    assert_agrees_with_sql(result_df, tmp_path, BASE_LICENSE_PHRASES)
    assert collect_by_id(result_df)[len(EDGE_CASE_TEXTS)]["labels"] == "cc-by,cc-by-nc"


def test_base_phrases_match_sql_on_corpus(spark):
    data_dir = get_test_data_dir("sf0.01")
    assert_agrees_with_sql(
        document_licenses(spark, data_dir), data_dir, BASE_LICENSE_PHRASES
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    df = documents(spark, ["GPLv3", None]).withColumns(
        {"licenses": lit(1), "detections": lit(2)}
    )
    scanned_df = scan_licenses(df.union(df))
    assert collect_multiset(scanned_df, "n_words", array_join("licenses", ",")) == {
        (1, "gpl-3.0"): 2,
        (0, ""): 2,
    }
    assert scan_licenses(df.limit(0)).collect() == []
