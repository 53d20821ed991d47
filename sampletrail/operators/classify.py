"""Classify free text using ordered keyword rules."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from sampletrail.functions.text import sql_literal

# Maximum number of rules inlined as short-circuiting CASE branches. More would slow down query planning.
_MAX_INLINE_RULES = 100


class KeywordRule(NamedTuple):
    """Rule that assigns ``label`` to text containing ``term`` and, if set, ``and_term`` (both lowercase)."""

    number: int
    term: str
    and_term: str | None
    label: str

    def fits(self, lowercase_expr: str) -> str:
        """Return a SQL predicate that checks whether this rule matches a lowercase text expression."""
        terms = [self.term] if self.and_term is None else [self.term, self.and_term]
        return " AND ".join(
            f"contains({lowercase_expr}, {sql_literal(term)})" for term in terms
        )


def classify(
    df: DataFrame, text_expr: str, rules: Sequence[KeywordRule], output_col: str
) -> DataFrame:
    """Add the label of the first rule that matches ``text_expr``, or null. Supports any number of rules."""
    inline_rules = rules[:_MAX_INLINE_RULES]
    overflow_rules = rules[_MAX_INLINE_RULES:]
    branches = " ".join(
        f"WHEN {rule.fits('_lowered')} THEN {sql_literal(rule.label)}"
        for rule in inline_rules
    )
    fallback = (
        f"get({_matching_rules_expr(overflow_rules)}, 0).label"
        if overflow_rules
        else "string(NULL)"
    )
    return df.selectExpr(
        "*",
        f"{_case_on_lowercase(text_expr, f'{branches} ELSE {fallback}')} AS {output_col}",
    )


def explode_matching_rules(
    df: DataFrame, text_expr: str, rules: Sequence[KeywordRule]
) -> DataFrame:
    """Return one row per input row and matching rule, with ``rule_no`` and a ``wins`` flag for the first match."""
    rule_numbers = _case_on_lowercase(
        text_expr, f"ELSE {_matching_rules_expr(rules)}.number"
    )
    matches_df = df.selectExpr("*", f"posexplode({rule_numbers}) AS (_place, rule_no)")
    return matches_df.selectExpr(*df.columns, "rule_no", "_place = 0 AS wins")


def _matching_rules_expr(rules: Sequence[KeywordRule]) -> str:
    """Return a SQL array of the matching rules, in order. The rules are embedded in the plan as one literal."""
    rules_json = sql_literal(
        json.dumps([rule._asdict() for rule in rules], ensure_ascii=False)
    )
    array = f"from_json({rules_json}, 'array<struct<number: bigint, term: string, and_term: string, label: string>>')"
    return f"filter({array}, r -> contains(_lowered, r.term) AND contains(_lowered, coalesce(r.and_term, '')))"


def _case_on_lowercase(text_expr: str, branches: str) -> str:
    """Build a CASE expression from ``branches``, with the lowercased text bound to ``_lowered``; null for null text.

    The lambda lowercases the text only once and keeps the rules out of codegen. Inlining them makes the wide
    mart's generated method too large for the JVM to compile.
    """
    return f"transform(array(lower({text_expr})), _lowered -> CASE WHEN _lowered IS NULL THEN NULL {branches} END)[0]"
