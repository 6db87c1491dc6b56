"""Read xlsx files in parallel. A corrupt file or sheet produces a status row instead of raising an error."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger import schemas
from coverledger.functions.columns import first_match
from coverledger.sources import xlsx
from coverledger.sources.storage import repartition_if_few_files

OK = "ok"
BAD_FILE = "bad_file"
BAD_TAB = "bad_tab"

_GRID_SCHEMA: schemas.Schema = {
    "sheet": "string",
    "status": "string",
    "row_idx": "bigint",
    "cells": "array<string>",
}
_GRID_ARROW_TYPES = (pa.string(), pa.string(), pa.int64(), pa.list_(pa.string()))
_ROWS_PER_BATCH = 10_000

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def classify_file_error(size_col: str) -> Column:
    """Classify an unreadable file by its content size as ``not_found``, ``empty_file`` or ``bad_file``."""
    return first_match(
        [(F.isnull(size_col), "not_found"), (F.col(size_col) == 0, "empty_file")],
        BAD_FILE,
    )


def with_sheet_counts(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``tabs``: the sheet count, or null if the file is not a valid workbook."""

    @F.arrow_udf("bigint")
    def count_sheets(contents: pa.Array) -> pa.Array:
        counts = []
        for content in contents:
            try:
                counts.append(len(xlsx.Workbook(content.as_py()).tabs))
            except xlsx.CORRUPT_FILE_ERRORS:
                counts.append(None)
        return pa.array(counts, pa.int64())

    return files_df.withColumn("tabs", count_sheets("content")).drop("content")


def read_grids(files_df: DataFrame, sheet_names: Sequence[str]) -> DataFrame:
    """Decode the named sheets of each file into rows with ``sheet``, ``status``, ``row_idx`` and ``cells``.

    An unreadable file or sheet produces a single row with ``row_idx`` -1 and the error in ``status``.
    """
    requested_sheets = list(sheet_names)
    passthrough_schema = {
        name: dtype for name, dtype in files_df.dtypes if name != "content"
    }

    def decode_workbook(content: bytes | None) -> Iterator[tuple]:
        try:
            workbook = xlsx.Workbook(content)
        except xlsx.CORRUPT_FILE_ERRORS:
            yield "", BAD_FILE, -1, None
            return
        for sheet in filter(workbook.tabs.__contains__, requested_sheets):
            try:
                row_iter = workbook.rows(sheet)
                buffered_rows, remaining_count = list(
                    islice(row_iter, _ROWS_PER_BATCH)
                ), sum(1 for _ in row_iter)
            except xlsx.CORRUPT_FILE_ERRORS:
                yield sheet, BAD_TAB, -1, None
            else:
                # Emit rows only if the whole sheet parses. Large sheets are read twice rather than held in memory.
                yield from (
                    (sheet, OK, *row)
                    for row in (
                        workbook.rows(sheet) if remaining_count else buffered_rows
                    )
                )

    def build_record_batch(
        source_batch: pa.RecordBatch, records: list[tuple]
    ) -> pa.RecordBatch:
        file_indexes, *columns = zip(*records)
        decoded_arrays = [
            pa.array(column, dtype) for column, dtype in zip(columns, _GRID_ARROW_TYPES)
        ]
        passthrough_arrays = [
            source_batch[name].take(pa.array(file_indexes))
            for name in passthrough_schema
        ]
        return pa.record_batch(
            passthrough_arrays + decoded_arrays,
            names=[*passthrough_schema, *_GRID_SCHEMA],
        )

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for file_idx, content in enumerate(batch["content"]):
                for record in decode_workbook(content.as_py()):
                    records.append((file_idx, *record))
                    if len(records) == _ROWS_PER_BATCH:
                        yield build_record_batch(batch, records)
                        records = []
            if records:
                yield build_record_batch(batch, records)

    return repartition_if_few_files(files_df, "path").mapInArrow(
        decode_files, schemas.to_ddl({**passthrough_schema, **_GRID_SCHEMA})
    )


def explode_grid_cells(grids_df: DataFrame) -> DataFrame:
    """Explode :func:`read_grids` output into one row per non-empty cell, plus one per corrupt file or sheet."""
    cells_df = grids_df.select(
        "*", F.posexplode_outer("cells").alias("col_idx", "value")
    )
    return cells_df.filter(F.isnotnull("value") | (F.col("status") != OK)).select(
        "path",
        "sheet",
        "row_idx",
        F.coalesce("col_idx", F.lit(-1)).cast("bigint").alias("col_idx"),
        "value",
        "status",
    )
