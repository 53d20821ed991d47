from collections import Counter
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from sampletrail.llm.queries import nearest_embeddings
from sampletrail.llm.sql import NEAREST_EMBEDDINGS
from sampletrail.llm.top_k import (
    VectorBlock,
    quantize,
    segment_statistics,
    prune_candidate_pairs,
    top_k,
)
from tests.llm.corpus import assert_agrees_with_sql
from tests.support import collect_multiset, get_final_plan, create_df, get_test_data_dir

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k, metric, exclude_self=True):
    def score(a, b):
        pairs = zip_longest(a, b, fillvalue=0)
        exact_score = sum(
            x * y if metric == "inner_product" else -((x - y) ** 2) for x, y in pairs
        )
        return max(1 - 2**63, min(exact_score, 2**63 - 1))

    hits = Counter()
    for query_id, query in queries:
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id or not exclude_self
        )
        hits.update(
            (query_id, rank + 1, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:k])
        )
    return hits


def test_distance_lower_bounds_tighten_from_coarse_to_fine():
    a, b = np.random.default_rng(0).integers(-100, 100, (2, 500, 37))
    bounds = [
        ((segment_statistics(a, n) - segment_statistics(b, n)) ** 2).sum(axis=1)
        for n in (32, 8, 2)
    ]
    assert (np.diff([*bounds, ((a - b) ** 2).sum(axis=1)], axis=0) >= -1e-6).all()


def test_pruning_drops_most_smooth_vector_pairs_but_keeps_nearest_neighbours():
    random_walks = np.random.default_rng(0).integers(-9, 10, (2000, 64)).cumsum(axis=1)
    block = VectorBlock(
        pa.table({"vec_id": range(2000), "vector": list(random_walks)}), 64
    )
    scores = -((random_walks[:20, None] - random_walks) ** 2).sum(axis=2)
    thresholds = np.sort(scores)[:, -10]
    candidate_pairs = set(
        zip(
            *prune_candidate_pairs(
                block, slice(0, 20), block, slice(0, 2000), thresholds, "euclidean"
            )
        )
    )
    assert (
        set(zip(*np.nonzero(scores > thresholds[:, None]))) <= candidate_pairs
        and len(candidate_pairs) < 0.01 * scores.size
    )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize(
    ("spread", "block_components"), [(2, 1 << 21), (100, 300), (10**8, 4000)]
)
def test_top_k_matches_brute_force_with_ties_and_many_duplicates(
    spark, metric, spread, block_components
):
    vectors = np.random.default_rng(spread).integers(-spread, spread, (900, 21))
    vectors[::3], vectors[1] = vectors[0], 0
    rows = [(7 * index - 100, vector) for index, vector in enumerate(vectors.tolist())]
    queries_df = create_df(spark, VECTORS_SCHEMA, rows[:30])
    candidates_df = create_df(spark, VECTORS_SCHEMA, rows[::-1])
    result_df = top_k(
        queries_df, candidates_df, 5, metric, block_components=block_components
    )
    assert collect_multiset(result_df) == brute_force_top_k(rows[:30], rows, 5, metric)


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [4]), (3, []), (4, [-1, 0, 2]), (4, [-1, 0, 2])]
    invalid_rows = [(None, [1, 1, 1]), (5, None), (6, [1, None, 1])]
    input_df = create_df(spark, VECTORS_SCHEMA, valid_rows + invalid_rows).withColumns(
        {"cell": lit("x"), "score": lit("y")}
    )
    expected = brute_force_top_k(
        valid_rows[:4], valid_rows, 9, "inner_product", exclude_self=False
    )
    assert (
        collect_multiset(top_k(input_df, input_df, 9, exclude_self=False)) == expected
    )
    assert (
        top_k(input_df, input_df.limit(0), 3).collect()
        == top_k(input_df.limit(0), input_df, 3).collect()
        == []
    )
    assert (
        top_k(input_df.filter("vec_id = 1"), input_df.filter("vec_id = 1"), 3).collect()
        == []
    )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_large_scores_are_exact_and_saturate_on_long_overflow(spark, metric):
    rows = list(
        enumerate(
            [
                [1, 2],
                [2**40, 3],
                [2**62, -(2**62)],
                [2**62, 2**62],
                [-(2**63), 1],
                [2**40 + 1, 0],
            ]
        )
    )
    input_df = create_df(spark, VECTORS_SCHEMA, rows)
    assert collect_multiset(top_k(input_df, input_df, 5, metric)) == brute_force_top_k(
        rows, rows, 5, metric
    )


def test_quantize_rounds_components_down(spark):
    input_df = create_df(
        spark,
        "v array<float>",
        [([0.5, -0.001, float("nan"), float("inf"), None, 3e38],)],
    )
    assert input_df.select(quantize("v", 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        2**63 - 1,
    ]


def test_nearest_embeddings_match_sql_without_broadcast_or_cross_join(spark):
    data_dir = get_test_data_dir("sf0.1")
    result_df = nearest_embeddings(spark, data_dir)
    assert_agrees_with_sql(result_df, data_dir, NEAREST_EMBEDDINGS)
    assert not any(
        node in get_final_plan(result_df) for node in ("Broadcast", "Cartesian")
    )
