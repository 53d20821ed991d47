"""Tests for URL filtering. The URLs in this module are synthetic."""

import random
from math import log2
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from sampletrail.llm.queries import URL_RULES, url_verdicts
from sampletrail.llm.sql import LONGEST_URL_RULES
from sampletrail.llm.url_filter import (
    UrlModel,
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
    lexical_features,
    load_url_model,
    save_url_model,
    score_urls,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, assert_agrees_with_sql
from tests.support import collect_multiset, get_final_plan, create_df, get_test_data_dir

LABELLED_URLS_SCHEMA = "url string, blocked boolean"

EXPECTED_RULE_MATCHES = {
    "http://A.NET/x": ("a.net", "/x", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, None),
    "http://a.net?x=/": ("a.net", "", None, None),
    "http://planet/x": ("planet", "/x", None, None),
    "http://a.net:80/x": ("a.net:80", "/x", None, None),
    "https://m.example.net/en/1?a=b#c": (
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "https://m.example.net/EN/1": ("m.example.net", "/EN/1", "net/", "block"),
    "https://badexample.com/de/": ("badexample.com", "/de/", None, None),
    "x://É.org/fr/#://example.com/de/": ("É.org", "/fr/", "org/fr/", "allow"),
    "example.com/de/": ("", "", None, None),
    None: ("", "", None, None),
}


def make_labelled_urls(seed, count):
    """Generate (url, blocked) pairs of benign article URLs and abusive URLs.

    An abusive URL has a generated hostname, click-tracking parameters or the `.invalid` suffix.
    """
    rng = random.Random(seed)

    def make_word():
        return "".join(rng.sample(SYLLABLES, 3))

    def make_example():
        kind = rng.randrange(6)
        suffix = rng.choice(["test", "example"])
        host = f"{rng.getrandbits(48):x}" if kind == 0 else make_word()
        query = (
            "?" + "&".join(f"{make_word()}={rng.randrange(999)}" for _ in range(4))
            if kind == 1
            else ""
        )
        return (
            f"https://{host}.{'invalid' if kind == 2 else suffix}/{make_word()}/{rng.randrange(99)}{query}",
            kind < 3,
        )

    return [make_example() for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        create_df(spark, LABELLED_URLS_SCHEMA, make_labelled_urls(0, 900)),
        max_examples=600,
        trees=5,
    )


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    result_df = apply_rules(
        create_df(spark, "url string", [(url,) for url in EXPECTED_RULE_MATCHES]),
        URL_RULES,
    )
    assert {
        row.url: tuple(row)[1:] for row in result_df.collect()
    } == EXPECTED_RULE_MATCHES


def test_handles_tied_rules_and_empty_rule_list(spark):
    urls_df = create_df(spark, "url string", [("http://a.test/b/",)])
    rules = [
        UrlRule("allow", "test", "/b/"),
        UrlRule("allow", "a.test", "/"),
        UrlRule("block", "a.test", "/"),
    ]
    assert collect_multiset(apply_rules(urls_df, rules), "rule", "verdict") == {
        ("a.test/", "block"): 1
    }
    assert collect_multiset(apply_rules(urls_df, []), "rule", "verdict") == {
        (None, None): 1
    }


def test_computes_lexical_features(spark):
    url = "http://a-1.test/x/y%20.html?p=1&q=z#top"
    features = (
        spark.range(1)
        .withColumns(lexical_features(lit(url)))
        .drop("id")
        .first()
        .asDict()
    )
    entropy, host_entropy = (
        -mean(log2(text.count(c) / len(text)) for c in text)
        for text in (url, "a-1.test")
    )
    assert features == pytest.approx(
        {
            "length": 39,
            "host_length": 8,
            "path_length": 12,
            "query_length": 7,
            "host_depth": 2,
            "path_depth": 2,
        }
        | {
            "digit_ratio": 4 / 39,
            "host_digit_ratio": 1 / 8,
            "host_vowel_ratio": 2 / 8,
            "host_hyphens": 1,
        }
        | {
            "escapes": 1,
            "entropy": entropy,
            "host_entropy": host_entropy,
            "parameters": 2,
            "numeric_parameters": 1,
        }
        | {"suffix_length": 4, "extension_length": 4}
    )


def test_classifies_held_out_urls_accurately_without_python_udfs(spark, model):
    classified_df = classify_urls(
        create_df(spark, LABELLED_URLS_SCHEMA, make_labelled_urls(1, 500)), [], model
    )
    assert (
        classified_df.filter((col("verdict") == "block") == col("blocked")).count()
        >= 490
    )
    assert not any(
        node in get_final_plan(classified_df) for node in ("Python", "SortMergeJoin")
    )


def test_rule_overrides_model_prediction(spark, model):
    urls_df = create_df(
        spark,
        "url string",
        [("https://kalomi.invalid/renstovu/1",), ("https://kalomi.test/renstovu/1",)],
    )
    classified_df = classify_urls(
        urls_df,
        [UrlRule("allow", "invalid", "/"), UrlRule("block", "test", "/")],
        model,
    )
    assert collect_multiset(classified_df, "verdict", col("block_score") > 0.5) == {
        ("allow", True): 1,
        ("block", False): 1,
    }


def test_model_is_independent_of_row_order_and_query_plan(
    spark, nothing_broadcast, model
):
    refitted_model = fit_url_model(
        create_df(
            spark, LABELLED_URLS_SCHEMA, make_labelled_urls(0, 900)[::-1]
        ).repartition(3),
        max_examples=600,
        trees=5,
    )
    urls_df = create_df(spark, LABELLED_URLS_SCHEMA, make_labelled_urls(1, 100))
    assert collect_multiset(score_urls(urls_df, refitted_model)) == collect_multiset(
        score_urls(urls_df, model)
    )


def test_saved_model_preserves_scores(spark, model, tmp_path):
    urls_df = create_df(spark, LABELLED_URLS_SCHEMA, make_labelled_urls(1, 100))
    for name, fitted_model in {
        "trees": model,
        "rate": UrlModel(None, model.suffixes.limit(0), 0.25),
    }.items():
        save_url_model(spark, fitted_model, str(tmp_path / name))
        assert collect_multiset(
            score_urls(urls_df, load_url_model(spark, str(tmp_path / name)))
        ) == collect_multiset(score_urls(urls_df, fitted_model))


def test_handles_malformed_urls_duplicate_rows_and_column_name_collisions(spark, model):
    urls = [
        *EDGE_CASE_TEXTS,
        *(f"http://{text}/?{text}" for text in EDGE_CASE_TEXTS[:-1]),
        "://",
        "://",
        "://...",
    ]
    colliding_columns = {
        name: lit(name)
        for name in ("host", "verdict", "suffix", "features", "_features", "prediction")
    }
    classified_df = classify_urls(
        create_df(spark, "url string", [(url,) for url in urls]).withColumns(
            colliding_columns
        ),
        URL_RULES,
        model,
    )
    is_valid = col("block_score").between(0, 1) & col("verdict").isin("allow", "block")
    assert collect_multiset(classified_df, is_valid, "_features", "prediction") == {
        (True, "_features", "prediction"): len(urls)
    }


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([None], "allow"), ([True, None], "block")]
)
def test_falls_back_to_constant_verdict_with_fewer_than_two_classes(
    spark, labels, verdict
):
    train_df = create_df(
        spark, LABELLED_URLS_SCHEMA, [(None, label) for label in labels]
    )
    model = fit_url_model(train_df)
    assert (
        classify_urls(create_df(spark, "url string", [("http://a.test/",)]), [], model)
        .first()
        .verdict
        == verdict
    )
    assert classify_urls(train_df, URL_RULES, model).count() == len(labels)


def test_corpus_url_verdicts_match_sql(spark):
    data_dir = get_test_data_dir("sf0.1")
    result_df = url_verdicts(spark, data_dir)
    assert_agrees_with_sql(result_df, data_dir, LONGEST_URL_RULES)
    rule_verdicts = {(rule.host + rule.path, rule.verdict) for rule in URL_RULES}
    assert set(collect_multiset(result_df, "rule", "verdict")) == rule_verdicts | {
        (None, "allow"),
        (None, "block"),
    }
