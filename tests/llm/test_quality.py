import zlib
from math import log

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from sampletrail.llm.documents import read_table
from sampletrail.llm.quality import (
    FEATURE_NAMES,
    QualityModel,
    fit_discriminant,
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    score_quality,
    with_statistics,
)
from sampletrail.llm.queries import is_held_out, quality_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, junk, prose
from tests.support import create_df, get_test_data_dir

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_documents(spark, seeds):
    texts = [
        (junk if seed % 5 == 0 else prose)(seed, 30 + seed % 300) for seed in seeds
    ]
    return documents(spark, texts), create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(seed % 5 > 0)) for doc_id, seed in enumerate(seeds)],
    )


def scores(docs_df, model):
    return [
        row["quality_score"]
        for _, row in sorted(collect_by_id(score_quality(docs_df, model)).items())
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(*make_labelled_documents(spark, range(200)))


def test_computes_text_features(spark):
    (row,) = with_statistics(documents(spark, ["Go go 42.\n\nGo go 42.\n#"])).collect()
    sqrt_ratios = np.sqrt(
        [2 / 15, 4 / 15, 2 / 15, 1 / 15, 6 / 7, 3 / 7, 3 / 7, 2 / 7, 2 / 7, 1 / 3]
    )
    assert len(row.statistics) == len(FEATURE_NAMES)
    assert row.statistics == pytest.approx(
        [log(8), log(15 / 7), log(15 / 3), *sqrt_ratios]
    )


def test_probabilities_match_regularized_discriminant_formula():
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(size=(count, 3)) @ rng.normal(size=(3, 3)) + count / 50
        for count in (30, 70)
    ]
    points = rng.normal(size=(20, 3))
    design_matrices = [np.insert(samples, 0, 1, axis=1) for samples in classes]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in classes) / 100
    )

    def compute_unnormalized_posterior(samples):
        class_cov = 0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov
        covariance = 0.7 * class_cov + 0.3 * np.diag(np.vstack(classes).var(axis=0))
        centered = points - samples.mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        return (
            len(samples)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    bad_posterior, good_posterior = map(compute_unnormalized_posterior, classes)
    fitted_model = fit_discriminant(
        np.array([matrix.T @ matrix for matrix in design_matrices]),
        pooling=0.2,
        shrinkage=0.3,
    )
    assert fitted_model.probability(points) == pytest.approx(
        good_posterior / (good_posterior + bad_posterior)
    )


def test_classifies_unseen_junk_and_prose(spark, model):
    seeds = range(1000, 1200)
    assert [
        score >= 0.7
        for score in scores(make_labelled_documents(spark, seeds)[0], model)
    ] == [seed % 5 > 0 for seed in seeds]


def test_saved_model_preserves_scores_and_is_not_overwritten(spark, model, tmp_path):
    docs_df = make_labelled_documents(spark, range(1000, 1020))[0]
    for name, fitted_model in {
        "both": model,
        "good": QualityModel(None, model.good),
    }.items():
        save_quality_model(spark, fitted_model, str(tmp_path / name))
        assert scores(
            docs_df, load_quality_model(spark, str(tmp_path / name))
        ) == scores(docs_df, fitted_model)
    with pytest.raises(FileExistsError):
        save_quality_model(spark, model, str(tmp_path / "good"))


def test_load_rejects_model_with_mismatched_features(spark, tmp_path):
    (tmp_path / "model.json").write_text(
        '{"statistics": ["words"], "classes": [null, null]}'
    )
    with pytest.raises(ValueError, match="other statistics"):
        load_quality_model(spark, str(tmp_path))


def test_model_is_unaffected_by_invalid_or_duplicate_labels_and_shuffle_join(
    spark, nothing_broadcast, model
):
    docs_df, labels_df = make_labelled_documents(spark, range(200))
    invalid_labels_df = create_df(
        spark, LABELS_SCHEMA, [(None, 1), (0, None), (1, 7), (999, 0)]
    )
    refitted_model = fit_quality_model(
        docs_df.withColumn("label", lit("x")),
        labels_df.union(labels_df).union(invalid_labels_df),
    )
    assert refitted_model.good.whitener == pytest.approx(model.good.whitener, abs=1e-6)
    assert refitted_model.bad.mean == pytest.approx(model.bad.mean)


def test_edge_case_texts_get_valid_scores_and_empty_texts_score_zero(spark, model):
    result = scores(
        documents(spark, EDGE_CASE_TEXTS).withColumn("quality_score", lit("x")), model
    )
    assert (
        result[:4] == [0.0] * 4
        and all(0 <= score <= 1 for score in result)
        and result[-1] > 0.7
    )
    assert scores(documents(spark, []), model) == []


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], [1, 1]), ([(0, 1)], [1, 1]), ([(1, 0)], [0, 0]), ([(0, 1), (1, 0)], [1, 0])],
)
def test_fits_with_few_or_no_labels(spark, labels, expected):
    docs_df = documents(spark, [prose(1), junk(1)])
    assert scores(
        docs_df, fit_quality_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    ) == pytest.approx(expected, abs=1e-6)


def test_held_out_accuracy_on_corpus(spark):
    data_dir = get_test_data_dir("sf0.1")
    result = collect_by_id(quality_scores(spark, data_dir))
    labels = collect_by_id(read_table(spark, data_dir, "labels"))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in result.items()
    )
    for quality in (0, 1):
        held_out = [
            result[doc_id]
            for doc_id, label in labels.items()
            if result[doc_id]["held_out"] and label["quality"] == quality
        ]
        assert np.mean([row["predicted"] == quality for row in held_out]) >= 0.97


def test_held_out_labels_and_metadata_columns_do_not_leak_into_scores(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.01")
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, data_dir, "documents").select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    before = collect_by_id(quality_scores(spark, data_dir))
    after = collect_by_id(quality_scores(spark, tmp_path))
    assert [after[doc_id]["score"] for doc_id in before] == pytest.approx(
        [row["score"] for row in before.values()]
    )
