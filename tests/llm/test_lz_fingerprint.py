import pytest

from sampletrail.llm.lz_fingerprint import (
    jaccard_similarity,
    extract_lz78_phrases,
    bottom_k_hashes,
    with_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, junk, prose
from tests.support import collect_multiset, create_df


def compute_similarities(spark, pairs, fingerprint_size):
    df = create_df(
        spark,
        "doc_id long, a string, b string",
        [(doc_id, a, b) for doc_id, (a, b) in enumerate(pairs)],
    )
    fingerprints_df = with_fingerprints(df, {"a": "a", "b": "b"}, fingerprint_size)
    return [
        row["near"]
        for _, row in sorted(
            collect_by_id(
                fingerprints_df.withColumn(
                    "near", jaccard_similarity("a", "b", fingerprint_size)
                )
            ).items()
        )
    ]


def jaccard(a, b):
    return len(extract_lz78_phrases(a) & extract_lz78_phrases(b)) / len(
        extract_lz78_phrases(a) | extract_lz78_phrases(b)
    )


def test_lz78_phrases_are_shortest_unseen_substrings():
    assert extract_lz78_phrases("abababaab") == {"a", "b", "ab", "aba"}
    assert extract_lz78_phrases("aaaaaa") == {"a", "aa", "aaa"}
    assert extract_lz78_phrases("") == set()


def test_fingerprint_is_bottom_k_hashes_of_full_text(spark):
    result = collect_by_id(
        with_fingerprints(
            documents(spark, EDGE_CASE_TEXTS * 2), {"fingerprint": "text"}
        )
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2):
        all_hashes = bottom_k_hashes(extract_lz78_phrases(text or ""), 10**9).tolist()
        assert result[doc_id]["fingerprint"] == sorted(set(all_hashes))[:128]


def test_similarity_is_exact_when_fingerprints_cover_all_phrases(spark):
    pairs = [
        (prose(1), prose(1, 150) + prose(2, 50)),
        (prose(1), prose(2)),
        ("abc", "xyz"),
        ("", "a"),
    ]
    assert compute_similarities(spark, pairs, 10_000) == pytest.approx(
        [jaccard(a, b) for a, b in pairs]
    )


def test_similarity_approximates_exact_jaccard(spark):
    pairs = [
        (prose(n, 2000), prose(n, 100 * n) + junk(n, 2000 - 100 * n)) for n in range(20)
    ]
    errors = [
        abs(estimate - jaccard(*pair))
        for estimate, pair in zip(
            compute_similarities(spark, pairs, 128), pairs, strict=True
        )
    ]
    assert max(errors) < 0.15 and sum(errors) / len(errors) < 0.05


def test_suffix_of_long_text_affects_similarity(spark):
    prefix = prose(1, 30_000)
    assert (
        compute_similarities(
            spark, [(prefix + junk(1, 20_000), prefix + junk(4, 20_000))], 128
        )[0]
        < 0.9
    )


def test_identical_and_empty_texts_have_similarity_one(spark):
    assert compute_similarities(
        spark, [(prose(3), prose(3)), (None, ""), (None, None)], 128
    ) == [1.0, 1.0, 1.0]


def test_preserves_other_columns_and_handles_empty_input(spark):
    df = create_df(
        spark,
        "text string, fingerprint int, _computed string, `a.b` int",
        [("", 1, "mine", 2)] * 2,
    )
    assert collect_multiset(
        with_fingerprints(df, {"fingerprint": "text"}).drop("fingerprint")
    ) == {("", "mine", 2): 2}
    assert with_fingerprints(df.limit(0), {"fingerprint": "text"}).collect() == []
