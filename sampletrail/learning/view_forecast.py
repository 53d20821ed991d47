"""Forecast a video's views for the rest of its first month from its first week."""

import logging
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from sampletrail.functions.aggregates import summarize, sum_measures
from sampletrail.learning.splits import TimeSplit, log_scale
from sampletrail.operators.materialize import materialize
from sampletrail.plans.graph import open_models

log = logging.getLogger(__name__)

_FEATURES = {
    "first_week": log_scale("early_views"),
    "second_half": log_scale("second_half_views"),
    "last_days": log_scale("last_days_views"),
    "days_listed": "double(early_days)",
    "still_listed": "double(last_early_age >= 6)",
    "listed_to_the_end": "double(last_early_age = 7)",
}


def build_early_view_features(snapshots: DataFrame, aired_from: date) -> DataFrame:
    """Aggregate views by age range for each video aired on or after ``aired_from`` with a first-week snapshot."""
    daily = summarize(
        snapshots.filter("video_id IS NOT NULL"),
        ["video_id", "date_file_excel"],
        aired="min(time)",
        vv="sum(vv)",
    )
    with_age = daily.selectExpr(
        "*", "min(aired) OVER (PARTITION BY video_id) AS air_date"
    ).selectExpr("*", "datediff(date_file_excel, air_date) AS age")
    return summarize(
        with_age.filter(f"age BETWEEN 0 AND 30 AND air_date >= DATE'{aired_from}'"),
        ["video_id", "air_date"],
        **sum_measures(
            early_views="if(age <= 7, vv, 0)",
            later_views="if(age > 7, vv, 0)",
            second_half_views="if(age BETWEEN 4 AND 7, vv, 0)",
            last_days_views="if(age BETWEEN 6 AND 7, vv, 0)",
        ),
        early_days="count_if(age <= 7)",
        last_early_age="max(age) FILTER (WHERE age <= 7)",
    ).filter("early_days > 0")


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return the mean absolute log error on the test split for the model and for a training-median baseline."""
    median = (
        forecast.filter("split = 'train'")
        .selectExpr("percentile_approx(later_views, 0.5)")
        .scalar()
    )
    actual = log_scale("later_views")
    return summarize(
        forecast.filter("split = 'test'").withColumn("median", median),
        [],
        test_rows="count(*)",
        error=f"avg(abs({log_scale('predicted_views')} - {actual}))",
        baseline_error=f"avg(abs({log_scale('median')} - {actual}))",
    )


def learned_view_forecast(
    spark: SparkSession,
    data_dir: str,
    split: TimeSplit = TimeSplit(),
    aired_from: date = date(2024, 11, 1),
) -> DataFrame:
    """Forecast views at ages 8 to 30 days from those at ages 0 to 7, using linear regression on a log scale.

    ``aired_from`` is the date on which snapshots begin; older videos have no first-week data.
    """
    output_cols = ["video_id", "air_date", "early_views", "later_views", "split"]
    examples = materialize(
        build_early_view_features(open_models(spark, data_dir).snapshots, aired_from)
        .selectExpr(
            "*",
            f"{split.of('air_date')} AS split",
            f"{log_scale('later_views')} AS label",
        )
        .selectExpr(
            *output_cols,
            "label",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )
    features_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(examples)

    train_df = features_df.filter("split = 'train'")
    min_label, max_label = train_df.selectExpr(
        "coalesce(min(label), 0)", "coalesce(max(label), 0)"
    ).first()
    if min_label < max_label:
        predictions = (
            LinearRegression(regParam=0.001, solver="normal")
            .fit(train_df)
            .transform(features_df)
        )
    else:
        predictions = examples.selectExpr("*", f"double({max_label}) AS prediction")

    forecast = predictions.selectExpr(
        *output_cols, "expm1(greatest(prediction, 0)) AS predicted_views"
    )
    log.info("view forecast: %s", evaluate_forecast(forecast).first().asDict())
    return forecast
