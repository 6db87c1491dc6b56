"""Stage checkpointing, so that a long run can resume after a failure."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger.sources.storage import commit_folder, list_committed_dirs

_FILE_METADATA_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)


def compute_input_version(*tables: DataFrame) -> str:
    """Return a version hash of file-backed tables that changes when a file with rows is added, rewritten or deleted."""
    files = reduce(
        DataFrame.union,
        (
            table.select(F.xxhash64(*_FILE_METADATA_COLUMNS).alias("file"))
            for table in tables
        ),
    )
    return files.distinct().agg(F.hex(F.bit_xor("file"))).first()[0] or "empty"


def load_or_compute(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the committed checkpoint under ``checkpoint_dir``, computing and writing it first if there is none.

    Each attempt writes to a new directory that is only read once committed, so partial output from failures is ignored.
    """
    if not (committed_dirs := list_committed_dirs(spark, f"{checkpoint_dir}/*")):
        attempt_dir = f"{checkpoint_dir}/{uuid.uuid4().hex}"
        compute().write.parquet(attempt_dir)
        commit_folder(spark, attempt_dir)
        committed_dirs = [attempt_dir]
    return spark.read.parquet(min(committed_dirs))
