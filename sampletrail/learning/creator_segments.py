"""Creator segmentation by performance metrics, for comparison with the classes that staff assign manually."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sampletrail.functions.aggregates import summarize, sum_measures
from sampletrail.functions.text import has_text
from sampletrail.learning.splits import log_scale
from sampletrail.operators.materialize import materialize
from sampletrail.plans.graph import open_models
from sampletrail.session import run_concurrently

_FIGURES = ("videos", "so_view", "gmv")

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_STARTS = 3


def learned_creator_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster creators by standardised log video count, views and revenue; segment 1 has the fewest views."""
    creators = materialize(
        summarize(
            open_models(spark, data_dir).snapshots.filter(has_text("creator_id")),
            ["creator_id"],
            videos="count(DISTINCT video_id)",
            **sum_measures(so_view="vv", gmv="video_revenue"),
        )
    )
    log_exprs = [log_scale(name) for name in _FIGURES]
    stats = creators.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).first()
    z_scores = [
        f"({expr} - {mean}D) / {stddev}D"
        for expr, (mean, stddev) in zip(log_exprs, stats)
        if stddev
    ]
    if not z_scores:
        return creators.selectExpr("*", "1 AS segment")

    features_df = creators.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(z_scores)})"))
    )
    fit_tasks = (
        partial(KMeans(k=segments, seed=seed, tol=0.01).fit, features_df)
        for seed in range(_STARTS)
    )
    best_model = min(
        run_concurrently(spark, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    clustered = best_model.transform(features_df)

    cluster_views = summarize(
        clustered, ["prediction"], views=f"avg({log_scale('so_view')})"
    )
    ranked = sorted(
        cluster_views.collect(), key=lambda row: (row.views, row.prediction)
    )
    cluster_ids = ", ".join(str(row.prediction) for row in ranked)
    return clustered.selectExpr(
        *creators.columns,
        f"int(array_position(array({cluster_ids}), prediction)) AS segment",
    )
