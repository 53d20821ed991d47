"""Product classifier trained on the titles of manually labelled videos, for videos that the keyword rules miss.

The model is a DataFrame of unigram and bigram weights per product rather than an in-memory matrix.
Training and inference are joins, so neither the vocabulary nor the label set has to fit in memory.
"""

import logging
import unicodedata
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from sampletrail.functions.aggregates import summarize
from sampletrail.functions.text import has_text
from sampletrail.operators.joins import join_lookup
from sampletrail.operators.materialize import materialize
from sampletrail.plans.graph import open_models

log = logging.getLogger(__name__)

# Map accented lower-case Latin letters to their base letters, so that NFC and NFD forms of a word match.
_ACCENTED = "".join(
    letter
    for letter in map(chr, [*range(0xE0, 0x1B1), *range(0x1EA0, 0x1EFA)])
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
)
_PLAIN = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)

# Exponent applied to a term's label share, so that one discriminative term outweighs many ambiguous ones.
_SHARPNESS = 4


def extract_title_terms(df: DataFrame) -> DataFrame:
    """Explode each input row into one row per distinct unigram or bigram in its full ``title``."""
    normalized = rf"regexp_replace(translate(lower(title), '{_ACCENTED}', '{_PLAIN}'), r'\p{{M}}', '')"
    bigrams = "transform(words, (word, i) -> concat_ws(' ', word, get(words, i + 1)))"
    return (
        df.selectExpr(
            "*", rf"regexp_extract_all({normalized}, r'\p{{L}}+|\p{{N}}+', 0) AS words"
        )
        .selectExpr("*", f"explode(array_union(words, {bigrams})) AS term")
        .drop("words")
    )


def train_tagger(examples: DataFrame) -> DataFrame:
    """Learn each term's most frequent label and its ``weight`` from ``(title, label)`` examples.

    Each distinct title counts once, so a listing with thousands of videos does not skew the weights of generic words.
    """
    label_counts = summarize(examples, ["title", "label"], videos="count(*)")
    title_counts = summarize(label_counts, ["title"], all_videos="sum(videos)")
    shares = label_counts.join(title_counts, "title").selectExpr(
        "title", "label", "videos / all_videos AS share"
    )
    term_counts = summarize(
        extract_title_terms(shares), ["term", "label"], titles="round(sum(share), 6)"
    )
    return summarize(
        term_counts,
        ["term"],
        predicted="max_by(label, struct(titles, label))",
        weight=f"pow(max(titles) / (sum(titles) + 1), {_SHARPNESS})",
    )


def predict_title_labels(titles: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``predicted`` label for each distinct title that contains a known term."""
    votes = join_lookup(
        extract_title_terms(titles.select("title").distinct()), model, ["term"], "inner"
    )
    scores = summarize(votes, ["title", "predicted"], score="round(sum(weight), 9)")
    return summarize(
        scores, ["title"], predicted="max_by(predicted, struct(score, predicted))"
    )


def evaluate_tagger(predictions: DataFrame) -> DataFrame:
    """Return the number of test videos and the accuracy against their manual labels."""
    test_df = predictions.filter("split = 'test'")
    return summarize(
        test_df, [], test_rows="count(*)", accuracy="avg(double(predicted <=> label))"
    )


def learned_product_tagger(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 12, 1)
) -> DataFrame:
    """Predict the product of every video with a title. Labelled videos aired on or after ``test_from`` are held out."""
    models = open_models(spark, data_dir)
    listings = summarize(
        models.snapshots.filter("video_id IS NOT NULL"),
        ["video_id", "product_name"],
        aired="min(time)",
    )
    video_titles = summarize(
        listings, ["video_id"], title="max(product_name)", aired="min(aired)"
    )
    manual_labels = models.raw("product_name_map").filter(has_text("product_contain"))
    split = f"CASE WHEN label IS NULL THEN 'unlabelled' WHEN aired >= '{test_from}' THEN 'test' ELSE 'train' END"
    videos = materialize(
        video_titles.filter("title <> ''")
        .join(
            summarize(manual_labels, ["video_id"], label="max(product_contain)"),
            "video_id",
            "left",
        )
        .selectExpr("video_id", "title", "label", f"{split} AS split")
    )

    train_df = videos.filter("split = 'train'")
    majority_label = (
        train_df.groupBy("label")
        .count()
        .selectExpr("max_by(label, struct(count, label))")
        .scalar()
    )
    predictions = join_lookup(
        videos, predict_title_labels(videos, train_tagger(train_df)), ["title"]
    )
    tagged = materialize(
        predictions.select(
            *videos.columns, coalesce("predicted", majority_label).alias("predicted")
        )
    )
    log.info("product tagger: %s", evaluate_tagger(tagged).first().asDict())
    return tagged
