"""Shared storage utilities: temporary directories, checkpointing and basic file system operations."""

from __future__ import annotations

import logging
import tempfile
import uuid
from contextlib import closing
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_COMMIT_MARKER = "_COMMITTED"
_RUN_DIR_NAME = f"coverledger-{uuid.uuid4().hex}"
_checkpoint_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

log = logging.getLogger(__name__)


def new_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path accessible to all executors. It is deleted when the application exits."""
    run_dir = f"{_get_checkpoint_dir(spark)}/{_RUN_DIR_NAME}"
    fs, path = _get_filesystem_and_path(spark, run_dir)
    if not fs.exists(path) and fs.mkdirs(path):
        fs.deleteOnExit(path)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new temporary directory."""
    return output_dir or new_temp_dir(spark, "output")


def materialize(frame: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Write ``frame`` to shared storage and read it back, truncating its lineage.

    Unlike a cache, the result survives executor loss and gives the planner accurate size statistics. If ``replacing``
    is an earlier result of this function, its directory is deleted after the write, so it must not be used again.
    """
    checkpoint_dir = new_temp_dir(frame.sparkSession, "step")
    materialized_df = write_table(frame, checkpoint_dir)
    _checkpoint_dirs[materialized_df] = checkpoint_dir
    if replacing is not None and replacing in _checkpoint_dirs:
        fs, path = _get_filesystem_and_path(
            frame.sparkSession, _checkpoint_dirs.pop(replacing)
        )
        fs.delete(path, True)
    return materialized_df


def repartition_if_few_files(frame: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition ``frame`` across all cores if it has fewer input files than cores; otherwise return it unchanged.

    Spark sizes tasks by bytes read. Call this before a step that costs far more per byte than reading.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism, *partition_cols)
        if len(frame.inputFiles()) < parallelism
        else frame
    )


def fits_single_partition(frame: DataFrame) -> bool:
    """Return whether the estimated size fits in one input partition, in which case an extra stage saves nothing."""
    estimated_bytes = frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= frame.sparkSession._jconf.filesMaxPartitionBytes()


def write_table(frame: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``frame`` as Parquet and return a DataFrame that reads it back."""
    frame.write.mode(mode).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_partitioned(frame: DataFrame, path: str, partition_col: str) -> None:
    """Write ``frame`` as Parquet, partitioned by ``partition_col``."""
    repartition_for_write(frame, partition_col).write.partitionBy(
        partition_col
    ).parquet(path)


def repartition_for_write(
    frame: DataFrame, partition_col: str, is_small: bool = False
) -> DataFrame:
    """Colocate rows by ``partition_col`` before a partitioned write.

    Rebalancing produces few files per value while still splitting skewed partitions. A small table would be coalesced
    into one task that writes its files sequentially, so ``is_small`` repartitions it across all cores instead.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism, partition_col)
        if is_small
        else frame.hint("rebalance", partition_col)
    )


def write_quality_issues(
    frame: DataFrame, path: str, description: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write data quality issues for review, and log a warning if there are any."""
    issues_df = write_table(frame, path, mode)
    if issue_count := issues_df.count():
        log.warning("%s: %d, listed in %s", description, issue_count, path)
    return issues_df


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString().rstrip("/")


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file without launching a Spark job."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())


def commit_folder(spark: SparkSession, directory: str) -> None:
    """Mark a directory as committed. The marker is a single empty file, so the commit is atomic."""
    write_text(spark, f"{directory}/{_COMMIT_MARKER}", "")


def list_committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """List the committed directories that match a glob pattern."""
    return [
        marker.rpartition("/")[0]
        for marker in list_paths(spark, f"{pattern}/{_COMMIT_MARKER}")
    ]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="coverledger-")
    spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark.sparkContext.getCheckpointDir()


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
