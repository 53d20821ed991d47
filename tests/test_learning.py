"""Tests for the ML models: holdout performance, data leakage and empty or sparse input."""

import logging
import random
import unicodedata

import numpy as np
import pytest

from sampletrail.learning.creator_segments import learned_creator_segments
from sampletrail.learning.product_tagger import learned_product_tagger
from sampletrail.learning.sample_uplift import learned_sample_uplift
from sampletrail.learning.shipment_yield import (
    learned_shipment_yield,
    build_sample_examples,
)
from sampletrail.learning.view_forecast import learned_view_forecast
from sampletrail.models.sql import with_model_ctes, sum_columns
from sampletrail.plans.graph import open_models
from tests.support import (
    PRODUCT_RULES,
    assert_matches_sql,
    collect_multiset,
    day,
    get_test_data_dir,
    shipment,
    snapshot,
    write_exports,
)

# Reference SQL for each model's output, excluding the prediction column.
EXPECTED_FACTS_SQL = {
    (learned_product_tagger, "predicted"): """
        SELECT video_id, max(product_name) AS title, max(label) AS label,
               CASE WHEN max(label) IS NULL THEN 'unlabelled' WHEN min(time) >= '2025-12-01' THEN 'test'
                    ELSE 'train' END AS split
        FROM stage_performance LEFT JOIN (
            SELECT video_id, product_contain AS label FROM product_name_map WHERE trim(label, ' ') <> ''
        ) USING (video_id)
        WHERE video_id IS NOT NULL GROUP BY 1 HAVING title <> ''""",
    (
        learned_shipment_yield,
        "probability",
    ): """
        SELECT DISTINCT creator_id, prod_contain, ngay_duyet_mau,
               (EXISTS (FROM airings a WHERE a.creator_id = i.creator_id AND a.prod_contain = i.prod_contain
                        AND time - ngay_duyet_mau BETWEEN 0 AND 30))::INT AS delivered,
               CASE WHEN ngay_duyet_mau < '2025-11-01' THEN 'train' WHEN ngay_duyet_mau <= '2026-01-30' THEN 'test'
                    ELSE 'open' END AS split
        FROM shipment_intervals i WHERE sl > 0 AND (creator_id || prod_contain || ngay_duyet_mau) IS NOT NULL""",
    (
        learned_view_forecast,
        "predicted_views",
    ): f"""
        SELECT video_id, air_date,
               {sum_columns(early_views="if(age BETWEEN 0 AND 7, vv, 0)", later_views="if(age BETWEEN 8 AND 30, vv, 0)")},
               CASE WHEN air_date < '2025-11-01' THEN 'train' WHEN air_date <= '2026-01-30' THEN 'test'
                    ELSE 'open' END AS split
        FROM (SELECT *, min(time) OVER (PARTITION BY video_id) AS air_date, date_file_excel - air_date AS age
              FROM stage_performance WHERE video_id IS NOT NULL)
        WHERE air_date >= '2024-11-01' GROUP BY 1, 2 HAVING bool_or(age BETWEEN 0 AND 7)""",
    (learned_creator_segments, "segment"): f"""
        SELECT creator_id, count(DISTINCT video_id) AS videos, {sum_columns(so_view="vv", gmv="video_revenue")}
        FROM stage_performance WHERE trim(creator_id, ' ') <> '' GROUP BY 1""",
}


def run_on_test_data(spark, model):
    return model(spark, get_test_data_dir("sf0.01")).toArrow().to_pandas()


@pytest.fixture
def reported(caplog):
    """Return a function that gets the most recently logged holdout metrics."""
    caplog.set_level(logging.INFO, "sampletrail.learning")
    return lambda: [
        record.args
        for record in caplog.records
        if record.name.startswith("sampletrail.learning")
    ][-1]


def log_scale(values):
    return np.log1p(np.maximum(values, 0))


@pytest.mark.parametrize(("model", "prediction"), EXPECTED_FACTS_SQL)
def test_output_matches_reference_sql_and_has_no_null_predictions(
    spark, odd_exports, model, prediction
):
    result = model(spark, odd_exports)
    assert_matches_sql(
        result.drop(prediction),
        odd_exports,
        with_model_ctes(EXPECTED_FACTS_SQL[model, prediction]),
    )
    assert result.dropna(subset=[prediction]).count() == result.count()


@pytest.mark.parametrize(
    "model", [*(model for model, _ in EXPECTED_FACTS_SQL), learned_sample_uplift]
)
def test_empty_input_returns_no_rows(spark, tmp_path, model):
    assert model(spark, write_exports(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("model", "prediction", "fallback"),
    [(*key, v) for key, v in zip(EXPECTED_FACTS_SQL, [None, 0.5, 0.0, 1])],
)
def test_predicts_fallback_value_without_training_rows(
    spark, tmp_path, model, prediction, fallback
):
    exports_dir = write_exports(
        tmp_path,
        performance_list=[snapshot(time="2026-01-02", date_file_excel="2026-01-03")],
        send_sample=[shipment(ngay_duyet_mau="2026-01-01")],
        product_rules=PRODUCT_RULES,
    )
    assert collect_multiset(model(spark, exports_dir), prediction) == {(fallback,): 1}


def test_tagger_halves_majority_class_baseline_error(spark, reported):
    videos = run_on_test_data(spark, learned_product_tagger)
    train = videos[videos.split == "train"]
    test = videos[videos.split == "test"]
    assert (test.predicted != test.label).mean() <= (
        test.label != train.label.mode()[0]
    ).mean() / 2
    assert pytest.approx((test.predicted == test.label).mean()) in list(
        reported().values()
    )
    assert videos.groupby("title").predicted.nunique().max() == 1


def test_tagger_handles_long_and_unnormalized_titles_without_leaking_test_labels(
    spark, tmp_path
):
    train_labels = {
        "Viên kẽm hộp lớn": "kẽm",
        "Kẽm hộp nhỏ": "kẽm",
        "Sắt hộp lớn": "sắt",
    }
    expected = train_labels | {
        "lạ " * 2000 + unicodedata.normalize("NFD", "SẮT"): "sắt",
        "🔥": "kẽm",
        "mới": "kẽm",
    }
    exports_dir = write_exports(
        tmp_path,
        performance_list=[
            snapshot(
                video_id=title,
                product_name=title,
                time="2025-12-01" if title == "mới" else None,
            )
            for title in expected
        ],
        product_name_map=[
            {"video_id": title, "product_contain": label}
            for title, label in (train_labels | {"mới": "leak"}).items()
        ],
    )
    assert collect_multiset(
        learned_product_tagger(spark, exports_dir), "title", "predicted"
    ) == dict.fromkeys(expected.items(), 1)


def test_yield_model_meets_holdout_auc_threshold(spark, reported):
    samples = run_on_test_data(spark, learned_shipment_yield)
    test = samples[samples.split == "test"]
    positive_scores, negative_scores = (
        test.probability[test.delivered == outcome].to_numpy() for outcome in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.6
    assert reported()[0] == pytest.approx(
        (positive_scores[:, None] > negative_scores).mean(), abs=0.01
    )
    assert samples.probability.between(0, 1).all()


def test_sample_history_features_use_only_data_known_before_approval(spark, tmp_path):
    exports_dir = write_exports(
        tmp_path,
        performance_list=[snapshot(time="2025-03-10", date_file_excel="2025-03-20")],
        send_sample=[
            shipment(ngay_duyet_mau=f"2025-{month_day}")
            for month_day in ("02-07", "02-08", "03-20", "03-21")
        ],
        product_rules=PRODUCT_RULES,
    )
    models = open_models(spark, exports_dir)
    examples = build_sample_examples(models.intervals, models.tagged_snapshots)
    assert set(
        collect_multiset(
            examples,
            "ngay_duyet_mau",
            "delivered",
            "samples_before",
            "followed_before",
            "airings_before",
        )
    ) == {
        (day("2025-02-07"), 0, 0, 0, 0),
        (day("2025-02-08"), 1, 1, 0, 0),
        (day("2025-03-20"), 0, 2, 0, 0),
        (day("2025-03-21"), 0, 3, 1, 1),
    }


def test_forecast_beats_training_median_baseline(spark, reported):
    videos = run_on_test_data(spark, learned_view_forecast)
    median = videos[videos.split == "train"].later_views.median()
    test = videos[videos.split == "test"]
    actual = log_scale(test.later_views)
    assert (
        abs(log_scale(test.predicted_views) - actual).mean()
        <= 0.85 * abs(log_scale(median) - actual).mean()
    )
    assert reported()["error"] == pytest.approx(
        abs(log_scale(test.predicted_views) - actual).mean()
    )
    assert reported()["baseline_error"] == pytest.approx(
        abs(log_scale(median) - actual).mean(), rel=0.01
    )
    assert (videos.predicted_views >= 0).all()


def test_forecast_does_not_leak_later_views(spark, tmp_path):
    video_specs = [(f"train {n}", "2025-03", n * 10, n * 30) for n in range(1, 30)]
    video_specs += [("flop", "2025-12", 100, 0), ("hit", "2025-12", 100, 10**6)]
    rows = [
        snapshot(
            video_id=video_id,
            time=f"{month}-01",
            date_file_excel=f"{month}-{day_of_month}",
            vv=str(views),
        )
        for video_id, month, early_views, later_views in video_specs
        for day_of_month, views in (("08", early_views), ("09", later_views))
    ]
    forecast = learned_view_forecast(
        spark, write_exports(tmp_path, performance_list=rows)
    )
    (predicted,) = {
        row.predicted_views for row in forecast.where("split = 'test'").collect()
    }
    assert predicted == pytest.approx(300, rel=0.05)


def test_segments_have_low_within_cluster_variance_and_are_numbered_by_views(spark):
    creators = run_on_test_data(spark, learned_creator_segments)
    features = log_scale(creators[["videos", "so_view", "gmv"]])
    features = (features - features.mean()) / features.std(ddof=0)
    segments = features.groupby(creators.segment)
    assert list(segments.mean().sort_values("so_view").index) == [1, 2, 3, 4, 5]
    assert ((features - segments.transform("mean")) ** 2).to_numpy().sum() <= 0.3 * (
        features**2
    ).to_numpy().sum()


def test_segment_ids_are_consecutive_with_fewer_points_than_clusters(spark, tmp_path):
    rows = [
        snapshot(creator_id=creator, vv=views)
        for creator, views in [("a", "900"), ("b", "-5"), ("c", "0")]
    ]
    segments = learned_creator_segments(
        spark, write_exports(tmp_path, performance_list=rows)
    )
    assert set(collect_multiset(segments, "creator_id", "segment")) == {
        ("a", 2),
        ("b", 1),
        ("c", 1),
    }


def test_uplift_recovers_simulated_effect_despite_trend_and_selection_bias(
    spark, tmp_path
):
    rng = random.Random(6)
    monthly_effect = {"kẽm": 5000, "sắt": 0}
    treated_by_product = {"kẽm": range(0, 100), "sắt": range(100, 200)}

    def simulate_revenue(creator, product, month):
        baseline = 2000 * month + rng.randrange(500)
        return (
            baseline + 30000 + (month >= 4) * monthly_effect[product]
            if creator in treated_by_product[product]
            else baseline
        )

    snapshots = [
        snapshot(
            creator_id=str(creator),
            creator_name=f"c{creator}",
            product_name=product,
            date_file_excel=f"2025-{month:02d}-15",
            video_revenue=str(simulate_revenue(creator, product, month)),
        )
        for creator in range(300)
        for product in treated_by_product
        for month in range(1, 8)
    ]
    shipments = [
        shipment(
            koc_kol=f"c{creator}",
            ten_san_pham=product,
            ngay_duyet_mau="2025-04-01",
            cost="3000",
        )
        for product, treated_creators in treated_by_product.items()
        for creator in treated_creators
    ]
    rules = [*PRODUCT_RULES, {"rule_no": 2, "term": "sắt", "prod_contain": "sắt"}]
    null_key_rows = [
        snapshot(creator_id=None),
        snapshot(creator_id="0", creator_name="c0", date_file_excel=None),
    ]
    exports_dir = write_exports(
        tmp_path,
        performance_list=snapshots + null_key_rows,
        send_sample=shipments,
        product_rules=rules,
    )

    recommendations = {
        int(row.creator_id): row
        for row in learned_sample_uplift(spark, exports_dir).collect()
    }
    assert sorted(recommendations) == list(range(300))
    for creator, row in recommendations.items():
        product = "sắt" if creator in treated_by_product["kẽm"] else "kẽm"
        assert (row.prod_contain, row.worth_sending) == (product, product == "kẽm")
        assert row.expected_uplift == pytest.approx(
            2 * monthly_effect[product], abs=700
        )


def test_uplift_recovers_full_effect_for_largest_creators_and_scores_all_untreated_creators(
    spark, tmp_path
):
    rng = random.Random(7)
    effect = 400_000_000
    large_creators = range(12)
    treated_creators = [*range(6), *range(100, 300)]

    def make_monthly_snapshot(creator, month, views):
        revenue = (
            rng.randrange(10**7 if creator in large_creators else 1000)
            + (creator < 6 and month >= 4) * effect
        )
        creator_fields = {
            "creator_id": str(creator),
            "creator_name": f"c{creator}",
            "vv": str(views),
        }
        return snapshot(
            **creator_fields,
            date_file_excel=f"2025-{month:02d}-15",
            video_revenue=str(revenue),
        )

    snapshots = [
        make_monthly_snapshot(n, month, 10**6 if n in large_creators else 1)
        for n in range(1200)
        for month in range(1, 8)
    ]
    snapshots.append(make_monthly_snapshot(5000, 7, 1000))
    shipments = [
        shipment(koc_kol=f"c{n}", ngay_duyet_mau="2025-04-01", cost="3000")
        for n in treated_creators
    ]

    def get_recommendations(dir_name, *extra_rows, **options):
        tables = {
            "performance_list": [*snapshots, *extra_rows],
            "send_sample": shipments,
            "product_rules": PRODUCT_RULES,
        }
        rows = learned_sample_uplift(
            spark, write_exports(tmp_path / dir_name, **tables), **options
        ).collect()
        return {int(row.creator_id): row for row in rows}

    recommendations = get_recommendations("clean")
    assert sorted(recommendations) == [
        n for n in [*range(1200), 5000] if n not in treated_creators
    ]
    assert recommendations[6].expected_uplift == pytest.approx(2 * effect, rel=0.02)
    assert (
        abs(recommendations[6].expected_uplift - 2 * effect)
        < 4 * recommendations[6].standard_error
        < 0.05 * effect
    )
    assert [
        (recommendations[n].evidence, recommendations[n].worth_sending)
        for n in (6, 50, 5000)
    ] == [
        ("product and tier", True),
        ("product and tier", False),
        ("product", True),
    ]
    mistyped_rows = [
        make_monthly_snapshot(50, 1, 1) | {"date_file_excel": snapshot_date}
        for snapshot_date in ("2062-01-15", "0205-01-15")
    ]
    assert get_recommendations("mistyped", *mistyped_rows) == recommendations
    assert {
        row.evidence
        for row in get_recommendations("early", as_of=day("2025-04-30")).values()
    } == {"none"}
