from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, when

from sampletrail.llm.mixing import plan_mix, cyclic_weights, van_der_corput
from sampletrail.llm.queries import plan_corpus_mix, source_mix
from sampletrail.llm.sql import DOCUMENT_AND_SOURCE_SIZES
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_agrees_with_sql, documents, prose
from tests.support import collect_multiset, get_final_plan, create_df, get_test_data_dir


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_targets_are_met(result_df):
    rows = result_df.collect()
    sizes = Counter()
    sampled_words = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert (
            abs(sampled_words[row.source] - row.target) <= 0.5
            and 0 <= row.taken <= 2 * row.size
        )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [prose(n, 5 + 37 * n % 200) for n in range(600)],
        ("a", "b", "b", "c", "c", "c"),
    )


def test_van_der_corput_yields_bit_reversed_sequence(spark):
    points = spark.range(8).select(van_der_corput(col("id"), 3)).collect()
    assert [point for (point,) in points] == [0, 4, 2, 6, 1, 5, 3, 7]


def test_source_mix_matches_sql_without_python_udfs_or_cross_joins(spark):
    data_dir = get_test_data_dir("sf0.01")
    result_df = source_mix(spark, data_dir)
    assert_targets_are_met(result_df)
    assert_agrees_with_sql(result_df, data_dir, DOCUMENT_AND_SOURCE_SIZES)
    assert not any(
        node in get_final_plan(result_df)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_handles_edge_case_texts_and_sources(spark, nothing_broadcast, tmp_path):
    sources = ("only null", None, "", "Z", "a", "\uffee", "😀", "é", *["hot"] * 16)
    documents(spark, EDGE_CASE_TEXTS * 2, sources).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = source_mix(spark, tmp_path)
    assert_targets_are_met(result_df)
    assert_agrees_with_sql(result_df, tmp_path, DOCUMENT_AND_SOURCE_SIZES)


def test_blocks_are_full_and_every_schedule_prefix_matches_weights(corpus):
    mix = plan_mix(
        corpus, cyclic_weights((5, 2, 1)), budget=1.5, max_epochs=3, block_words=64
    )
    spans_by_slot = defaultdict(list)
    span_lengths = defaultdict(list)
    for span in mix.spans.orderBy("slot", "offset").collect():
        assert span.offset == sum(
            previous.words for previous in spans_by_slot[span.slot]
        )
        assert span.first_word == sum(span_lengths[span.doc_id, span.epoch])
        spans_by_slot[span.slot].append(span)
        span_lengths[span.doc_id, span.epoch].append(span.words)

    slot_sources = [spans[0].source for spans in spans_by_slot.values()]
    assert all(
        len({span.source for span in spans}) == 1 for spans in spans_by_slot.values()
    )
    for source in "abc":
        source_blocks = [
            spans for spans in spans_by_slot.values() if spans[0].source == source
        ]
        assert {sum(span.words for span in spans) for spans in source_blocks[:-1]} == {
            64
        }
        epochs = [span.epoch for spans in source_blocks for span in spans]
        assert epochs == sorted(epochs)
        fraction = len(source_blocks) / len(slot_sources)
        assert (
            max(
                abs(slot_sources[:end].count(source) - fraction * end)
                for end in range(len(slot_sources))
            )
            < 5
        )

    epoch0_ids, epoch1_ids = (
        [doc_id for doc_id, epoch in span_lengths if epoch == n and doc_id % 6 == 0]
        for n in (0, 1)
    )
    assert (
        sorted(epoch0_ids) == sorted(epoch1_ids)
        and sorted(epoch0_ids) != epoch0_ids != epoch1_ids
    )


def test_mix_depends_on_seed_but_not_partitioning(corpus):
    def collect_spans(df, seed):
        return collect_multiset(
            plan_mix(df, lambda source: lit(1), 0.5, seed=seed).spans,
            "slot",
            "offset",
            "doc_id",
            "words",
        )

    assert (
        collect_spans(corpus.repartition(7), 0)
        == collect_spans(corpus, 0)
        != collect_spans(corpus, 1)
    )


def test_whole_documents_are_returned_in_schedule_order(corpus):
    mix = plan_corpus_mix(corpus)
    rows = mix.documents(corpus).collect()
    expected_counts = {
        row.doc_id: int(row.taken / row.size + 0.5) for row in mix.taken().collect()
    }
    assert Counter(row.doc_id for row in rows) == Counter(expected_counts)
    assert [(row.slot, row.offset) for row in rows] == sorted(
        {(row.slot, row.offset) for row in rows}
    )
    assert {tuple(row)[:5] for row in rows} <= set(collect_multiset(corpus))


def test_sources_with_null_or_negative_weight_are_not_sampled(corpus):
    mix = plan_mix(
        corpus,
        lambda source: when(source == "a", 0.1).when(source == "b", -1),
        budget=9,
    )
    assert {(row.source, row.taken / row.size) for row in mix.taken().collect()} == {
        ("a", 2),
        ("b", 0),
        ("c", 0),
    }


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a b", "s"),
        (None, "c d", "s"),
        (1, "e f", None),
        (1, "e f", "s"),
        *[(2, "g h", "s")] * 8,
    ]
    input_df = create_df(spark, "doc_id long, text string, source string", rows)
    input_df = input_df.withColumns(
        {"size": lit("x"), "key": lit("y"), "slot": lit("z")}
    )
    mix = plan_corpus_mix(input_df)
    assert_targets_are_met(mix.taken())
    assert mix.taken().count() == 12 and collect_multiset(
        mix.documents(input_df), "size", "key"
    ) == {("x", "y"): 18}


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_yields_empty_mix(spark, texts):
    input_df = documents(spark, texts)
    mix = plan_corpus_mix(input_df)
    assert [(row.target, row.taken) for row in mix.taken().collect()] == [
        (0.0, 0)
    ] * len(texts)
    assert mix.documents(input_df).collect() == []
