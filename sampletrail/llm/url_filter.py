"""Allow or block URLs by the longest matching rule, falling back to gradient-boosted trees.

The model uses only the URL string, so pages can be classified before they are fetched. Features are DataFrame
expressions and the model is a Spark ML model, so inference runs in the JVM. URLs are not shuffled as long as
the host suffix table is small enough to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    endswith,
    get,
    greatest,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    shiftrightunsigned,
    split,
    startswith,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sampletrail.llm.batches import unique_column_name, text_or_empty
from sampletrail.operators.materialize import (
    broadcast_if_small,
    materialize,
    materialize_to_parquet,
)
from sampletrail.session import apply_tuning_config
from sampletrail.sources.files import HadoopDirectory

MAX_EXAMPLES = 200_000

# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
_PRIOR_EXAMPLES = 20
_EXAMPLES_PER_TASK = 50_000
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees and host suffix statistics. If ``trees`` is None, every URL scores ``block_rate``."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if absent."""
    return translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def apply_rules(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest ``rule`` matching ``url`` with its ``verdict`` (null if none match).

    Ties are broken by the longer host, then in favour of block rules. A null url is treated as an empty string.
    """
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != "block",
        ),
    )
    fields = {
        name: [getattr(rule, name) for rule in sorted_rules] for name in UrlRule._fields
    }
    rule_array = arrays_zip(
        *(
            lit(values).cast("array<string>").alias(name)
            for name, values in fields.items()
        )
    )

    def matches_rule(rule: Column) -> Column:
        host_matches = endswith(
            concat(lit("."), "host"), concat(lit("."), rule["host"])
        )
        return host_matches & startswith("path", rule["path"])

    url = text_or_empty("url")
    best_match = get(F.filter(rule_array, matches_rule), 0)
    return df.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    ).withColumns(
        {
            "rule": concat(best_match["host"], best_match["path"]),
            "verdict": best_match["verdict"],
        }
    )


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the features derived from the URL string alone, keyed by name."""
    host = regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    path = extract_path(url)
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "host_vowel_ratio": match_ratio(host, "(?i)[aeiou]"),
        "host_hyphens": count_matches(host, "-"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": count_matches(query, "[^&;]+"),
        "numeric_parameters": count_matches(query, "=[0-9]+(?:[&;]|$)"),
        "suffix_length": length(substring_index(host, ".", -1)),
        "extension_length": length(regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)),
    }


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string in bits per character; 0 for an empty string."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - try_divide(
            length(F.replace(acc["text"], char)), length(acc["text"])
        )
        return acc.withField(
            "bits", acc["bits"] - zeroifnull(probability * log2(probability))
        )

    # Store the text in the accumulator so that its expression is not re-evaluated for each character.
    initial_value = struct(text.alias("text"), lit(0.0).alias("bits"))
    return aggregate(
        array_distinct(split(text, "")),
        initial_value,
        add_entropy_term,
        lambda acc: acc["bits"],
    )


def fit_url_model(
    urls: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trees: int = 20,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Train a model on ``(url, blocked)`` rows. Rows with a null ``blocked`` only contribute to suffix statistics.

    Suffix statistics cover all rows. The trees are fitted on at most ``max_examples`` distinct labelled URLs,
    sampled by hash so that training is deterministic. A URL with both labels is an example of each class. No
    trees are fitted unless both classes are present, and if there are no labels the model blocks nothing.
    """
    spark = apply_tuning_config(urls.sparkSession)
    urls = urls.select(
        text_or_empty("url").alias("url"),
        col("blocked").cast("boolean").cast("int").alias("blocked"),
    )
    suffix_stats_df = materialize_to_parquet(
        urls.groupBy(_host_suffix(col("url")).alias("suffix")).agg(
            count("*").alias("urls"),
            count("blocked").alias("labelled"),
            F.sum("blocked").alias("blocked"),
        )
    )
    num_labelled, num_blocked = (
        suffix_stats_df.agg(F.sum("labelled"), F.sum("blocked")).fillna(0).first()
    )
    model = UrlModel(
        None, broadcast_if_small(suffix_stats_df), num_blocked / max(num_labelled, 1)
    )

    # Pre-filter by hash to about twice the target sample size, so that only those rows are shuffled.
    sample_hash = shiftrightunsigned(xxhash64(lit(seed), "url"), 11) / 2**53
    sampled_df = urls.dropna().filter(
        sample_hash < 2 * max_examples / max(num_labelled, 1)
    )
    train_df = materialize_to_parquet(
        sampled_df.distinct().orderBy(sample_hash, "url", "blocked").limit(max_examples)
    )
    num_examples, num_classes = train_df.agg(
        count("*"), count_distinct("blocked")
    ).first()
    if num_classes < 2:
        return model
    # Boosting makes one pass per level of each tree, so use few, large partitions. Binning depends on row order.
    num_partitions = 1 + num_examples // _EXAMPLES_PER_TASK
    features_df = _with_features(
        train_df.repartition(spark.sparkContext.defaultParallelism), model, "features"
    )
    sorted_df = (
        features_df.repartition(num_partitions, "url")
        .sortWithinPartitions("url", "blocked")
        .select("features", "blocked")
    )
    classifier = GBTClassifier(
        labelCol="blocked", maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=seed
    )
    return replace(
        model, trees=classifier.fit(materialize(sorted_df).coalesce(num_partitions))
    )


def score_urls(df: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``block_score``, the predicted probability that ``url`` should be blocked. A null url is treated as empty."""
    if model.trees is None:
        return df.withColumn("block_score", lit(model.block_rate))
    features_col = unique_column_name(df, "features")
    probability_col = unique_column_name(df, "probability")
    gbt_model = (
        model.trees.copy()
        .setFeaturesCol(features_col)
        .setProbabilityCol(probability_col)
    )
    scored_df = (
        gbt_model.setRawPredictionCol("")
        .setPredictionCol("")
        .transform(_with_features(df, model, features_col))
    )
    return scored_df.withColumn(
        "block_score", vector_to_array(col(probability_col))[1]
    ).drop(features_col, probability_col)


def classify_urls(
    df: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run ``score_urls`` and ``apply_rules``. URLs matching no rule are blocked if they score above ``threshold``."""
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    return apply_rules(score_urls(df, model), rules).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )


def save_url_model(spark: SparkSession, model: UrlModel, folder: str) -> None:
    """Save a model to a folder that does not already contain one. Until then, its suffix table is in scratch space."""
    target = HadoopDirectory(spark, folder)
    model.suffixes.write.parquet(f"{target.path}/suffixes")
    if model.trees is not None:
        model.trees.save(f"{target.path}/trees")
    target.create_json(
        "model.json",
        {"has_trees": model.trees is not None, "block_rate": model.block_rate},
    )


def load_url_model(spark: SparkSession, folder: str) -> UrlModel:
    """Load a model saved by ``save_url_model``."""
    source = HadoopDirectory(apply_tuning_config(spark), folder)
    metadata = source.read_json("model.json")
    gbt_model = (
        GBTClassificationModel.load(f"{source.path}/trees")
        if metadata["has_trees"]
        else None
    )
    return UrlModel(
        gbt_model,
        broadcast_if_small(spark.read.parquet(f"{source.path}/suffixes")),
        metadata["block_rate"],
    )


def _host_suffix(url: Column) -> Column:
    return substring_index(extract_host(url), ".", -1)


def _with_features(df: DataFrame, model: UrlModel, output_col: str) -> DataFrame:
    url = text_or_empty("url")
    stats_col = unique_column_name(df, "suffix")
    num_urls, num_labelled, num_blocked = (
        zeroifnull(col(stats_col)[field]) for field in ("urls", "labelled", "blocked")
    )
    features = [
        *lexical_features(url).values(),
        log1p(num_urls),
        (num_blocked + _PRIOR_EXAMPLES * model.block_rate)
        / (num_labelled + _PRIOR_EXAMPLES),
    ]
    return (
        df.join(
            model.suffixes.select(struct("*").alias(stats_col)),
            _host_suffix(url) == col(stats_col)["suffix"],
            "left",
        )
        .withColumn(
            output_col,
            array_to_vector(array(*(feature.cast("double") for feature in features))),
        )
        .drop(stats_col)
    )
