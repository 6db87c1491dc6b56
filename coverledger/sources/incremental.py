"""Incrementally written Parquet tables that are safe across crashes and replays.

Each batch is written to a new directory, which becomes visible only once it has a commit marker. Data is never
modified in place, so readers never see a partial batch and write cost scales with the batch, not the table.
Each table supports a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger import schemas
from coverledger.operators.joins import skew_join
from coverledger.sources.storage import (
    commit_folder,
    list_committed_dirs,
    write_partitioned,
)

# Reads slow down as directories accumulate, so this many at one level are compacted into one at the next level.
FOLD_AFTER = 16


class _BatchFolder(NamedTuple):
    number: int
    level: int
    path: str


class BatchLog:
    """An append-only table of numbered batches.

    Tiered compaction keeps both the directory count and write amplification logarithmic in the number of
    batches. ``fold`` selects the rows to retain when consecutive batches are compacted. Directories superseded
    by compaction are no longer read; deleting them is left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: schemas.Schema,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partition_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._root = root
        self._schema = schema
        self._fold = fold
        self._partition_by = partition_by

    def batch_numbers(self) -> list[int]:
        """Return the last batch number of each active directory, in ascending order."""
        return [batch_dir.number for batch_dir in self._folders()]

    def append(self, rows: DataFrame, number: int) -> None:
        """Append ``rows`` as batch ``number``, unless that batch or a later one is already committed."""
        if number <= max(self.batch_numbers(), default=-1):
            return
        self._commit(rows, number, level=0)
        for level in count(1):
            lower_level_dirs = [
                batch_dir for batch_dir in self._folders() if batch_dir.level < level
            ]
            if len(lower_level_dirs) < FOLD_AFTER:
                return
            self._commit(self._fold(self._read(lower_level_dirs)), number, level)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._read(self._folders())

    def _read(self, batch_dirs: Sequence[_BatchFolder]) -> DataFrame:
        paths = [batch_dir.path for batch_dir in batch_dirs]
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in self._schema.items()
            ]
            return self._spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self._spark.read.schema(schemas.to_ddl(self._schema))
        if self._partition_by:
            return reduce(DataFrame.union, map(reader.parquet, paths)).select(
                *self._schema
            )
        return reader.parquet(*paths)

    def _commit(self, rows: DataFrame, number: int, level: int) -> None:
        path = f"{self._root}/{number:08d}-level{level}-{uuid.uuid4().hex}"
        rows = rows.select(*self._schema)
        if self._partition_by:
            write_partitioned(rows, path, self._partition_by)
        else:
            rows.write.parquet(path)
        commit_folder(self._spark, path)

    def _folders(self) -> list[_BatchFolder]:
        committed_dirs = []
        for path in list_committed_dirs(self._spark, f"{self._root}/*"):
            number, level, _ = path.rpartition("/")[2].split("-")
            committed_dirs.append(
                _BatchFolder(int(number), int(level.removeprefix("level")), path)
            )
        active_dirs: list[_BatchFolder] = []
        for batch_dir in sorted(committed_dirs):
            active_dirs = [
                *(
                    earlier
                    for earlier in active_dirs
                    if earlier.level >= batch_dir.level
                ),
                batch_dir,
            ]
        return active_dirs


class KeyedTable:
    """A table with upsert semantics: writing a key replaces all of its rows. Keys must not be null.

    Writes are idempotent, so replaying a batch is safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: schemas.Schema,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        self._columns = list(schema)
        self._keys = list(keys)
        log_schema = {**schema, "_batch": "bigint", "_is_row": "boolean"}
        self._log = BatchLog(spark, root, log_schema, self._newest, partition_by)

    def next_number(self) -> int:
        """Return the lowest batch number available to the next write, starting at 0."""
        return max(self._log.batch_numbers(), default=-1) + 1

    def replace(
        self, rows: DataFrame, also_clear: DataFrame | None = None, number: int = 0
    ) -> None:
        """Upsert ``rows`` by key and delete the keys that appear only in ``also_clear``.

        The write gets a batch number of at least ``number``, which a job can use to track its progress.
        """
        batch_df = rows.withColumn("_is_row", F.lit(True))
        if also_clear is not None:
            batch_df = batch_df.unionByName(
                also_clear.select(*self._keys), allowMissingColumns=True
            )
        number = max(number, self.next_number())
        self._log.append(
            batch_df.withColumn("_batch", F.lit(number).cast("bigint")), number
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        log_df = self._log.read()
        latest_df = (
            self._newest(log_df) if len(self._log.batch_numbers()) > 1 else log_df
        )
        return latest_df.filter("_is_row").select(*self._columns)

    def _newest(self, log_df: DataFrame) -> DataFrame:
        """Return each key's latest write. Tombstones are retained because older directories may still hold the key."""
        latest_batch_df = log_df.groupBy(*self._keys).agg(
            F.max("_batch").alias("_batch")
        )
        return skew_join(log_df, latest_batch_df, [*self._keys, "_batch"], "left_semi")
