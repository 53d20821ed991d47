from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from sampletrail.llm.documents import DOCUMENT_COLUMNS
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, junk, prose
from tests.support import collect_multiset, create_df

CLEAN_TEXTS = [prose(seed, 40 + 7 * seed) for seed in range(90)] + [prose(90, 6000)]
DUPLICATE_TEXTS = [
    CLEAN_TEXTS[3],
    CLEAN_TEXTS[3].replace(" ", "  "),
    CLEAN_TEXTS[90] + " The end.",
]
JUNK_TEXTS = [junk(seed, 60 + 9 * seed) for seed in range(32)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_TEXTS + DUPLICATE_TEXTS + JUNK_TEXTS
    documents(spark, texts, ("books", "news", "web", "web")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels = [
        (doc_id, int(text not in JUNK_TEXTS))
        for doc_id, text in enumerate(texts)
        if doc_id % 5
    ]
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tables, library, tmp_path):
    def count_doc_ids(stage):
        return Counter(
            row.doc_id for row in spark.read.parquet(str(tmp_path / stage)).collect()
        )

    token_rows = corpus_pipeline.run(spark, tables, str(tmp_path)).collect()
    assert count_doc_ids("quality") == Counter(
        range(len(CLEAN_TEXTS) + len(DUPLICATE_TEXTS))
    )
    assert count_doc_ids("near_duplicates") == Counter(range(len(CLEAN_TEXTS)))

    mix_counts = count_doc_ids("mix")
    word_counts = [len(text.split()) for text in CLEAN_TEXTS]
    assert (
        {mix_counts[doc_id] for doc_id in range(0, len(CLEAN_TEXTS), 4)}
        == {2}
        == {max(mix_counts.values())}
    )
    assert sum(
        word_counts[doc_id] for doc_id in mix_counts.elements()
    ) == pytest.approx(1.5 * sum(word_counts), abs=max(word_counts) / 2)
    assert Counter(row.doc_id for row in token_rows) == mix_counts
    assert all(
        row.ids == library.encode(CLEAN_TEXTS[row.doc_id]) and row.lossless
        for row in token_rows
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tables, tmp_path, monkeypatch
):
    def run_pipeline(first_filter, second_filter, data_dir=tables, **options):
        stages = {
            "first": lambda _, df, __: df.filter(first_filter),
            "second": lambda _, df, __: df.filter(second_filter),
        }
        monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))
        return corpus_pipeline.run(spark, data_dir, str(tmp_path / "work"), **options)

    failing_filter = "assert_true(doc_id < 0, 'stopped on purpose') IS NULL"
    with pytest.raises(Exception, match="stopped on purpose"):
        run_pipeline("doc_id < 3", failing_filter)
    with pytest.raises(FileExistsError):
        run_pipeline("true", "true")
    assert collect_multiset(
        run_pipeline(failing_filter, "doc_id > 0", resume=True), "doc_id"
    ) == {(1,): 1, (2,): 1}
    assert collect_multiset(
        run_pipeline(failing_filter, failing_filter, resume=True), "doc_id"
    ) == {(1,): 1, (2,): 1}

    documents(spark, ["other"]).write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(ValueError, match="other tables"):
        run_pipeline("true", "true", str(tmp_path), resume=True)


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, tables, name, stage
):
    nulls_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None,) * 5, *[(None, CLEAN_TEXTS[50], None, None, None)] * 3],
    )
    colliding_columns = (
        "quality_score",
        "fingerprint",
        "component_id",
        "size",
        "slot",
        "ids",
        "decoded",
    )
    input_df = (
        documents(spark, EDGE_CASE_TEXTS)
        .union(nulls_df)
        .withColumns(dict.fromkeys(colliding_columns, lit("mine")))
    )

    result_df = stage(spark, input_df, tables)
    if name != "tokens":
        assert result_df.columns == list(DOCUMENT_COLUMNS)
    rows = (
        collect_multiset(result_df, "doc_id")
        if name == "tokens"
        else collect_multiset(result_df)
    )
    null_id_count = sum(count for row, count in rows.items() if row[0] is None)
    assert (
        null_id_count
        == {"quality": 3, "near_duplicates": 1, "mix": 6, "tokens": 4}[name]
    )
    assert name == "tokens" or set(rows) <= set(
        collect_multiset(input_df, *DOCUMENT_COLUMNS)
    )
    assert stage(spark, input_df.limit(0), tables).collect() == []
