"""Predict the probability that a sample leads to a video, using only data available on the approval date."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sampletrail.functions.aggregates import summarize, sum_measures
from sampletrail.learning.splits import TimeSplit, log_scale
from sampletrail.models.attribution import (
    POSTING_KEY,
    SAMPLE_KEY,
    filter_attributable_shipments,
)
from sampletrail.operators.materialize import materialize
from sampletrail.plans.graph import open_models

log = logging.getLogger(__name__)

HORIZON_DAYS = 30

_SAMPLE_DAY = [*SAMPLE_KEY, "ngay_duyet_mau"]

# Categorical features are hashed into indicator columns; numeric features are scaled to roughly [0, 1].
_FEATURES = {
    "product": "prod_contain",
    "class": "upper(creator_class)",
    "asked_by": "requester",
    "placed": "placement",
    "is_booked": "double(booked)",
    "is_in_campaign": "double(in_campaign)",
    "videos_promised": f"{log_scale('promised')} / 2",
    "earlier_samples": f"{log_scale('samples_before')} / 3",
    "earlier_airings": f"{log_scale('airings_before')} / 3",
    "recent_airings": f"{log_scale('airings_lately')} / 2",
    "track_record": "(followed_before + 1) / (samples_before + 2)",
}


def build_sample_examples(
    intervals: DataFrame, tagged_snapshots: DataFrame
) -> DataFrame:
    """Build one row per creator, product and approval date, with its label and point-in-time features.

    A posting counts as known from its first snapshot. All histories are aggregated by day before window
    functions are applied.
    """
    samples = summarize(
        filter_attributable_shipments(intervals).filter("sl > 0"),
        _SAMPLE_DAY,
        creator_class="max(phan_loai_creator)",
        requester="max(nguon_yeu_cau)",
        placement="max(vi_tri)",
        promised="max(so_video)",
        booked="any(koc_booking_content_id IS NOT NULL)",
        in_campaign="any(campaign_id IS NOT NULL)",
    )
    first_seen = "min(if(date_file_excel < time, time, date_file_excel))"
    postings = materialize(
        summarize(
            tagged_snapshots.dropna(subset=POSTING_KEY),
            POSTING_KEY,
            known_on=first_seen,
        )
    )

    lookahead = f"""OVER (PARTITION BY {", ".join(SAMPLE_KEY)} ORDER BY unix_date(coalesce(time, ngay_duyet_mau))
        RANGE BETWEEN CURRENT ROW AND {HORIZON_DAYS} FOLLOWING)"""
    outcomes = materialize(
        samples.unionByName(postings, allowMissingColumns=True)
        .selectExpr(
            *samples.columns,
            f"int(count(time) {lookahead} > 0) AS delivered",
            f"min(known_on) {lookahead} AS proven_on",
        )
        .filter("ngay_duyet_mau IS NOT NULL")
    )

    events = outcomes.selectExpr(
        "creator_id",
        "stack(2, ngay_duyet_mau, 1, 0, 0, proven_on, 0, 1, 0) AS (day, sent, followed, aired)",
    ).union(postings.selectExpr("creator_id", "known_on", "0", "0", "1"))
    daily_counts = summarize(
        events.dropna(),
        ["creator_id", "day"],
        **sum_measures("sent", "followed", "aired"),
    )

    def sum_preceding(column: str, lookback: str = "UNBOUNDED") -> str:
        frame = f"ORDER BY unix_date(day) RANGE BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
        return f"coalesce(sum({column}) OVER (PARTITION BY creator_id {frame}), 0)"

    history = daily_counts.selectExpr(
        "creator_id",
        "day AS ngay_duyet_mau",
        f"{sum_preceding('sent')} AS samples_before",
        f"{sum_preceding('followed')} AS followed_before",
        f"{sum_preceding('aired')} AS airings_before",
        f"{sum_preceding('aired', str(2 * HORIZON_DAYS))} AS airings_lately",
    )
    return outcomes.drop("proven_on").join(history, ["creator_id", "ngay_duyet_mau"])


def compute_yield_auc(scored: DataFrame) -> float | None:
    """Return the ROC AUC on the test split, or None unless it contains both classes."""
    test_df = scored.filter("split = 'test'")
    if test_df.select("delivered").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="delivered"
    ).evaluate(test_df)


def learned_shipment_yield(
    spark: SparkSession, data_dir: str, split: TimeSplit = TimeSplit()
) -> DataFrame:
    """Use logistic regression to estimate the probability that each sample is followed by a video within 30 days."""
    tagged, intervals = open_models(spark, data_dir).together(
        "tagged_snapshots", "intervals"
    )
    output_cols = [*_SAMPLE_DAY, "delivered", "split"]
    examples = materialize(
        build_sample_examples(intervals, tagged)
        .selectExpr("*", f"{split.of('ngay_duyet_mau')} AS split")
        .selectExpr(
            *output_cols, *(f"{expr} AS {name}" for name, expr in _FEATURES.items())
        )
    )
    features_df = FeatureHasher(
        numFeatures=4096, inputCols=list(_FEATURES), outputCol="features"
    ).transform(examples)

    train_df = features_df.filter("split = 'train'")
    row_count, positive_count = train_df.selectExpr(
        "count(*)", "count_if(delivered = 1)"
    ).first()
    if 0 < positive_count < row_count:
        regression = LogisticRegression(
            labelCol="delivered",
            regParam=3 / row_count,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        predictions = regression.fit(train_df).transform(features_df)
        probability = vector_to_array(col("probability"))[1]
    else:
        predictions = examples
        probability = lit((positive_count + 1) / (row_count + 2))

    scored = materialize(
        predictions.select(*output_cols, probability.alias("probability"))
    )
    log.info(
        "shipment yield: area under the ROC curve on the test rows: %s",
        compute_yield_auc(scored),
    )
    return scored
