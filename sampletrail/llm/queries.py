"""Queries that run the operators on a directory of corpus tables, using the corpus preparation parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    split,
)

from sampletrail.llm import tokenization, url_filter, warc
from sampletrail.llm.documents import read_table
from sampletrail.llm.license_scan import scan_licenses
from sampletrail.llm.mixing import MixPlan, plan_mix, cyclic_weights
from sampletrail.llm.quality import QualityModel, fit_quality_model, score_quality
from sampletrail.llm.simhash import find_near_duplicate_groups
from sampletrail.llm.top_k import quantize, top_k
from sampletrail.llm.url_filter import UrlRule
from sampletrail.session import new_scratch_path

QUALITY_THRESHOLD = 0.7

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Hostname keywords that indicate gambling, pornography, pharma spam, advertising or link farming.
ABUSIVE_HOST_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set excluded from training; false if it is null."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_corpus_quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Fit the quality classifier on the corpus's labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, corpus_dir, "documents"), train_labels)


def plan_corpus_mix(documents: DataFrame) -> MixPlan:
    """Plan the training mix: source weights cycle through 5, 2, 1, with a 150% word budget and at most two epochs."""
    return plan_mix(documents, cyclic_weights((5, 2, 1)), budget=1.5, max_epochs=2)


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return tokenization.encode(
        documents, tokenization.load_default_model(), decoded="decoded"
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's license labels, with the count and first and last positions of its base phrase matches."""
    scanned = scan_licenses(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    base_matches = col("base")

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned.withColumn(
        "base", F.filter("detections", lambda detection: detection["kind"] == "base")
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(concat(base_matches["label"], "licenses")).alias("labels"),
        col("license_score").alias("score"),
        format_labels(col("licenses")).alias("resolved_labels"),
    )


def archive_round_trip(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, storing duplicate payloads as revisit records, and read the records back."""
    archives = warc.write_archives(
        read_table(spark, corpus_dir, "pages"),
        archive_dir or new_scratch_path(spark, "warc"),
    )
    return warc.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum doc_id in its connected component (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for every 50th one, quantizing to steps of 1/256."""
    vectors = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document, with its source's size and target."""
    sampled_words = plan_corpus_mix(read_table(spark, corpus_dir, "documents")).taken()
    return sampled_words.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The corpus has no hand-labelled URLs, so the tree model is trained on weak labels: the matching rule's verdict
    if there is one, otherwise whether the host contains any of the ``ABUSIVE_HOST_WORDS``. Neither the rules nor
    the keyword list are used as features.
    """
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url")
    is_abusive_host = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(ABUSIVE_HOST_WORDS))
    )
    weak_label = coalesce(col("verdict") == "block", is_abusive_host)
    model = url_filter.fit_url_model(
        url_filter.apply_rules(pages, URL_RULES).withColumn("blocked", weak_label)
    )
    classified = url_filter.classify_urls(pages, URL_RULES, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it is in the holdout set."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return score_quality(documents, fit_corpus_quality_model(spark, corpus_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )
