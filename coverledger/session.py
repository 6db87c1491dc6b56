"""Spark session setup and concurrent execution of independent jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SESSION_OPTIONS = {
    # Joins rely on adaptive query execution (AQE) for runtime size statistics and to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet data is much larger in memory than on disk, so scale up the size estimates used for broadcast joins.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Listing a few years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A run plans many similar stages. Reduce the overhead by caching and sharing generated code, keeping plan
    # descriptions short, and disabling per-column call site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and cluster resources are set through ``spark-submit``."""
    builder = SparkSession.builder.appName("coverledger")
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the directory from which the driver imported this package to the workers' ``PYTHONPATH``.

    This is sufficient on a single machine or a shared file system. Otherwise, ship the package with ``--py-files``.
    """
    import_root = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    python_paths = [
        entry for entry in environment.get("PYTHONPATH", "").split(os.pathsep) if entry
    ]
    if import_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, import_root])


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently to improve executor utilization.

    Steps inherit the caller's job group, and all of them finish before the first failure is raised. Pass the longest
    step first: it runs in the calling thread, which builds plans faster than a new thread.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps[1:]
        ]
        first_result = steps[0]()
    return [first_result, *(future.result() for future in futures)]
