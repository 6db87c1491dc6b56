"""Helpers for reading a directory as a file stream and processing all available micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coverledger import schemas


def read_parquet_stream(
    spark: SparkSession, path: str, schema: schemas.Schema, files_per_batch: int = 1000
) -> DataFrame:
    """Recursively stream the Parquet files under ``path`` in bounded micro-batches, regardless of file age."""
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(schemas.to_ddl(schema)).options(**options).parquet(path)
    )


def process_available_batches(
    stream_df: DataFrame,
    root: str,
    batch_fn: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``batch_fn`` on every pending micro-batch, then stop.

    The checkpoint is stored under ``root``. After a crash the last batch is replayed with the same ID and
    rows, so ``batch_fn`` must be idempotent. No job sets a watermark, because late sales must always be counted.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{root}/progress"
    )
    writer.foreachBatch(batch_fn).trigger(availableNow=True).start().awaitTermination()
