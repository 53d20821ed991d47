"""SparkSession setup, checkpoint and scratch directories, and concurrent submission of independent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance, never results.
TUNING_CONFIG = {
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark detects skew by compressed size, which underestimates a hot key's near-identical rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Use a shuffled hash join when the lookup side's partitions are small, to avoid sorting wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile generated methods above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # String-only Parquet compresses about 20x, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Keep one writer open per partition or bucket. Otherwise each task first sorts its rows by output file and spills.
    "spark.sql.maxConcurrentOutputFileWriters": "128",
}

# These settings can only be set at session startup.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A run generates several times more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each expression's Python call site makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CHECKPOINT_SETUP_LOCK = Lock()


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. The master and cluster resources come from spark-submit or ``settings``."""
    return apply_tuning_config(
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_CONFIG | (settings or {}))
        .getOrCreate()
    )


def apply_tuning_config(spark: SparkSession) -> SparkSession:
    """Apply each ``TUNING_CONFIG`` setting that is not already set on the session."""
    for key, value in TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, ready for ``checkpoint()``.

    A local session without that setting gets a temporary folder. A cluster must name a shared one,
    because executors can neither see each other's disks nor be relied on to stay.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_SETUP_LOCK:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and urlparse(configured_dir).path.strip("./") in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir and sc.master.startswith("local"):
            sc.setCheckpointDir(_create_local_temp_dir().name)
        elif not current_dir:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    root = spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in order, raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def run_with_bounded_concurrency(
    spark: SparkSession, tasks: Iterable[Callable[[], Any]], max_pending: int
) -> Iterator[Any]:
    """Yield the results of independent jobs in order, with at most ``max_pending`` submitted but not yet yielded."""
    pending_futures = deque()
    with ThreadPoolExecutor(max_pending) as pool:
        for task in tasks:
            pending_futures.append(pool.submit(inheritable_thread_target(spark)(task)))
            if len(pending_futures) == max_pending:
                yield pending_futures.popleft().result()
        while pending_futures:
            yield pending_futures.popleft().result()


@cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="sampletrail-", ignore_cleanup_errors=True
    )
