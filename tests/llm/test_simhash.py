import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit, shiftleft

from sampletrail.llm import gray_index
from sampletrail.llm.documents import read_table
from sampletrail.llm.gray_index import (
    build_levels,
    gray_rank,
    find_hamming_edges,
    build_key_masks,
    search_segments,
)
from sampletrail.llm.queries import near_duplicates
from sampletrail.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import collect_multiset, get_final_plan, create_df, get_test_data_dir


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_groups(fingerprints, distance=4):
    pairs = combinations(fingerprints.items(), 2)
    edges = (
        (i, j) for (i, a), (j, b) in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    )
    return find_connected_components(fingerprints, edges)


def make_clustered_fingerprints(seed, distance):
    """Generate clustered 64-bit fingerprints.

    Combines random walks that flip `distance` or `distance + 1` bits per step with a dense
    cluster whose members share their upper 32 bits.
    """
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([distance, distance + 1]))
            )
            fingerprints.add(fingerprint)
    return sorted(
        fingerprints | {0xABCDEF12 << 32 | rng.getrandbits(24) for _ in range(300)}
    )


def test_adjacent_gray_ranks_differ_by_one_bit(spark):
    for shift in (0, 56):
        codes_df = spark.range(256).select(shiftleft("id", shift).alias("code"))
        sorted_codes = [
            row.code % 2**64
            for row in codes_df.orderBy(gray_rank(col("code"))).collect()
        ]
        assert sorted_codes[0] == 0 and all(
            (a ^ b).bit_count() == 1 for a, b in zip(sorted_codes, sorted_codes[1:])
        )


def test_index_node_stores_exactly_the_common_bits_of_its_fingerprints():
    levels = build_levels(
        np.array([0b1100, 0b1101, 0b1111, 0b1011, 0b0011], np.uint64), 3
    )
    nodes = [
        [(int(mask) & 15, int(pattern)) for mask, pattern in zip(*level)]
        for level in levels[1:]
    ]
    assert nodes == [
        [(0b1110, 0b1100), (0b1011, 0b1011), (15, 0b0011)],
        [(0b1000, 0b1000), (15, 0b0011)],
        [(0, 0)],
    ]


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_fingerprints_within_hamming_distance_share_a_blocking_key(count):
    rng = random.Random(0)
    masks = build_key_masks(4, count)
    for _ in range(3000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_single_segment_search_matches_brute_force():
    fingerprints = make_clustered_fingerprints(1, 4)
    component_ids = search_segments([np.array(fingerprints, np.uint64)], 0, 4)
    assert dict(enumerate(component_ids.tolist())) == brute_force_groups(
        dict(enumerate(fingerprints))
    )


@pytest.mark.parametrize("bits", [12, 18, 24, 28])
def test_cross_segment_search_matches_brute_force_at_varying_density(bits, monkeypatch):
    monkeypatch.setattr(gray_index, "_NODE_PAIRS_AT_ONCE", 64)
    fingerprints = sorted(random.Random(bits).sample(range(1 << bits), 700))
    left = fingerprints[::3]
    right = [fingerprint for index, fingerprint in enumerate(fingerprints) if index % 3]
    edges = [
        (i, len(left) + j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if (a ^ b).bit_count() <= 4
    ]
    component_ids = search_segments(
        [np.array(segment, np.uint64) for segment in (left, right)], 0, 4
    )
    assert dict(enumerate(component_ids.tolist())) == find_connected_components(
        range(700), edges
    )


@pytest.mark.parametrize(
    ("distance", "segment_size"), [(4, 32_768), (4, 16), (1, 50), (7, 100), (0, 50)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, configure, distance, segment_size
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    fingerprints = [
        value - 2**64 * (value >> 63)
        for value in make_clustered_fingerprints(distance, distance)
    ]
    input_df = create_df(
        spark,
        "fingerprint long",
        [(value,) for value in [*fingerprints, *fingerprints[:9], None]],
    )
    edges = find_hamming_edges(input_df, distance, segment_size).collect()
    assert find_connected_components(fingerprints, edges) == brute_force_groups(
        {value: value for value in fingerprints}, distance
    )


def assert_groups(result_df, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = brute_force_groups(fingerprints)
    assert collect_multiset(result_df) == {
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]): 1 for doc_id in texts
    }
    assert len(set(groups.values())) < len(set(fingerprints.values()))


def test_handles_edge_case_texts_and_many_duplicates(
    spark, nothing_broadcast, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c d",
        *[prose(2)] * 40,
        *(f"{prose(3, 600)} page {n}" for n in range(40)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_groups(near_duplicates(spark, tmp_path), dict(enumerate(texts)))


def test_corpus_groups_match_brute_force(spark):
    data_dir = get_test_data_dir("sf0.01")
    texts = {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(
            read_table(spark, data_dir, "documents")
        ).items()
    }
    assert_groups(near_duplicates(spark, data_dir), texts)


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a", "x"),
        (5, "A", "x"),
        (5, "A", "w"),
        (7, "a", "x"),
        (None, "b", "x"),
        (None, "b", "x"),
    ]
    input_df = create_df(
        spark,
        "doc_id long, text string, component_id string",
        [*rows, (5, "c", "x"), (None, "d", "x")],
    )
    input_df = input_df.withColumns({"fingerprint": lit(1), "_key": lit(2)})
    expected_groups = {(None, 5): 1, (5, 5): 3, (7, 5): 1, (None, None): 3}
    assert (
        collect_multiset(find_near_duplicate_groups(input_df), "doc_id", "component_id")
        == expected_groups
    )
    expected_rows = [(5, "c", "x"), (5, "A", "w"), (None, "b", "x"), (None, "d", "x")]
    assert collect_multiset(drop_near_duplicates(input_df)) == {
        (*row, 1, 2): 1 for row in expected_rows
    }


def test_deduplication_shuffles_document_text_once(spark, nothing_broadcast, tmp_path):
    documents(spark, ["a", "a", "b"]).write.parquet(str(tmp_path / "documents.parquet"))
    plan = get_final_plan(
        drop_near_duplicates(read_table(spark, tmp_path, "documents"))
    )
    assert (
        plan.partition("WindowGroupLimit")[0].count("Exchange")
        == 0
        < plan.count("WindowGroupLimit")
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
