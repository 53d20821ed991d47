"""From raw documents to training tokens: drop junk, drop near-duplicates, mix the sources, tokenise.

Each stage takes the Spark session, the previous stage's output and the corpus table directory. Every stage
except the last returns only the columns of the ``documents`` table. Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES WORK_FOLDER [--resume]
"""

from argparse import ArgumentParser
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size
from pyspark.sql.types import StructType

from sampletrail.llm import tokenization
from sampletrail.llm.batches import text_or_empty
from sampletrail.llm.documents import DOCUMENT_COLUMNS, read_table
from sampletrail.llm.quality import score_quality
from sampletrail.llm.queries import (
    QUALITY_THRESHOLD,
    plan_corpus_mix,
    fit_corpus_quality_model,
)
from sampletrail.llm.simhash import drop_near_duplicates
from sampletrail.session import build_session, new_scratch_path
from sampletrail.sources.files import HadoopDirectory


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents below the quality threshold, including null and empty texts. Does not deduplicate.

    The classifier is trained on the labelled documents in ``sf_dir``. If there are no negative examples, it
    rejects only null and empty texts.
    """
    scored_df = score_quality(
        docs.select(*DOCUMENT_COLUMNS), fit_corpus_quality_model(spark, sf_dir)
    )
    return scored_df.filter(col("quality_score") >= QUALITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest doc_id in each near-duplicate cluster.

    Clusters are formed by linking documents whose SimHashes have a Hamming distance of at most four. Texts with
    no words form a single cluster. A row with a null doc_id is kept only if its cluster has no non-null doc_id.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as whole documents in training order. Each document is sampled at most twice.

    A null source is treated as a separate source. Texts with no words are never sampled.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return plan_corpus_mix(docs).documents(docs).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (empty for null or empty text) and whether they decode losslessly."""
    return tokenization.encode(
        docs.select(*DOCUMENT_COLUMNS),
        tokenization.load_default_model(),
        decoded="decoded",
    ).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == text_or_empty("text")).alias("lossless"),
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    work_folder: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to ``<work_folder>/<stage>`` (in the shared scratch space by
    default) and read back by the next stage, so losing an executor only reruns tasks within a single stage.

    Each completed stage writes a manifest, ``<stage>.json``, that records its output directory. With ``resume``,
    an interrupted run continues after the last completed stage; the input tables must not have changed in the
    meantime. Partial output from the interrupted stage is left in place, and the retry writes to a sibling
    directory.
    """
    work_dir = HadoopDirectory(spark, work_folder or new_scratch_path(spark, "corpus"))
    if not resume and any(work_dir.exists(name) for name, _ in STAGES):
        raise FileExistsError(
            f"{work_dir.path} holds an earlier run; resume it or take a new folder"
        )
    docs = read_table(spark, sf_dir, "documents")
    tables_path = HadoopDirectory(spark, str(sf_dir)).qualified()
    for name, stage in STAGES:
        if not (resume and work_dir.exists(f"{name}.json")):
            result_df = stage(spark, docs, sf_dir)
            output_dir = f"{name}-{uuid4().hex}" if work_dir.exists(name) else name
            result_df.write.parquet(f"{work_dir.path}/{output_dir}")
            work_dir.create_json(
                f"{name}.json",
                {
                    "tables": tables_path,
                    "folder": output_dir,
                    "schema": result_df.schema.jsonValue(),
                },
            )
        manifest = work_dir.read_json(f"{name}.json")
        if manifest["tables"] != tables_path:
            raise ValueError(
                f"{work_dir.path} holds a run on other tables, {manifest['tables']}"
            )
        docs = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            f"{work_dir.path}/{manifest['folder']}"
        )
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "work_folder",
        help="a new folder for the stages' results; the last is <work_folder>/tokens",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run has finished",
    )
    arguments = parser.parse_args()
    run(
        build_session("corpus-pipeline"),
        arguments.tables,
        arguments.work_folder,
        arguments.resume,
    )
