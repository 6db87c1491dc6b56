"""Atomic publishing of a run date's datasets.

Every run writes a new *edition*: a versioned directory under its run date partition, visible only once committed.
The latest committed edition supersedes that day's earlier ones, so a failed run leaves published data intact and
needs no recovery. Editions are numbered when their runs start, so a slow run cannot supersede a later one.
A bad edition can be withdrawn, which rolls consumers back to the previous one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger import schemas
from coverledger.config import Settings
from coverledger.sources.storage import (
    commit_folder,
    list_committed_dirs,
    exists,
    list_paths,
    write_text,
)
from coverledger.sources.tables import MissingInputError

DAY_PARTITION: schemas.Schema = {
    "report_year": "bigint",
    "report_month": "bigint",
    "run_date": "date",
}

_EDITION_GLOB = "report_year=*/report_month=*/run_date=*/edition=*"
_RUN_EVENTS: schemas.Schema = {
    "run_at": "timestamp_ntz",
    "error": "string",
    "withdrawn": "string",
}
_WITHDRAWAL_MARKER = "run/withdrawn.json"


def month_folder(month: date) -> str:
    """Return the partition path for a report month."""
    return f"report_year={month.year}/report_month={month.month}"


def day_folder(settings: Settings) -> str:
    """Return the partition path for the run date."""
    return f"{month_folder(settings.month_start())}/run_date={settings.run_date.isoformat()}"


@contextmanager
def new_edition(
    spark: SparkSession, root: str, settings: Settings, run_at: datetime | None = None
) -> Iterator[str]:
    """Yield a new edition directory for the run date and commit it if the block succeeds.

    The local start time ``run_at`` (default: now) is recorded up front, so even a killed run appears in the history.
    """
    day_dir = f"{root}/{day_folder(settings)}"
    number = max(map(_number, list_paths(spark, f"{day_dir}/edition=*")), default=0) + 1
    edition = f"{day_dir}/edition={number:04d}-{uuid.uuid4().hex}"
    write_text(
        spark,
        f"{edition}/run/started.json",
        json.dumps({"run_at": (run_at or datetime.now()).isoformat()}),
    )
    try:
        yield edition
    except Exception as error:
        summary = f"{type(error).__name__}: {error}".splitlines()[0]
        write_text(spark, f"{edition}/run/failed.json", json.dumps({"error": summary}))
        raise
    commit_folder(spark, edition)


def withdraw_edition(
    spark: SparkSession, root: str, settings: Settings, number: int, reason: str
) -> None:
    """Withdraw the run date's edition with the given ``number``, e.g. one priced from the wrong rate card.

    Consumers get the day's latest remaining edition, if any. No files are deleted, so in-flight reads can finish.
    The operation is idempotent, and editions that share the number are withdrawn together.
    """
    editions = list_committed_dirs(
        spark, f"{root}/{day_folder(settings)}/edition={number:04d}-*"
    )
    if not editions:
        raise MissingInputError(
            f"no edition {number} has been published in {root} for {settings.run_date}"
        )
    for marker_path in (f"{edition}/{_WITHDRAWAL_MARKER}" for edition in editions):
        if not exists(spark, marker_path):
            write_text(spark, marker_path, json.dumps({"withdrawn": reason}))


def find_current_edition(
    spark: SparkSession, root: str, settings: Settings
) -> str | None:
    """Return the path of the run date's latest published edition, or None.

    Published data is immutable, so datasets read from this path all come from the same run.
    """
    return max(
        _list_published_editions(spark, f"{root}/{day_folder(settings)}/edition=*"),
        key=_edition_sort_key,
        default=None,
    )


def find_previous_edition(spark: SparkSession, edition: str) -> str | None:
    """Return the same day's latest published edition before ``edition``, or None."""
    published = _list_published_editions(
        spark, f"{edition.rpartition('/')[0]}/edition=*"
    )
    return max(
        (
            other
            for other in published
            if _edition_sort_key(other) < _edition_sort_key(edition)
        ),
        key=_edition_sort_key,
        default=None,
    )


def read_edition_timestamp(spark: SparkSession, edition: str) -> datetime:
    """Return the timestamp of the run that wrote the edition."""
    return (
        spark.read.schema(schemas.to_ddl(_RUN_EVENTS))
        .json(f"{edition}/run/started.json")
        .first()
        .run_at
    )


def read_published(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Read a Parquet dataset from every run date's current edition, with its report year, month and run date.

    Schemas are merged, so a column is null for the days that lack it.
    """
    if not (
        editions := _latest_edition_per_day(
            _list_published_editions(spark, f"{root}/{_EDITION_GLOB}")
        )
    ):
        raise MissingInputError(f"nothing has been published in {root}")
    reader = spark.read.options(basePath=root, mergeSchema=True)
    df = reader.parquet(*(f"{edition}/{dataset}" for edition in editions))
    return df.drop("edition").withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in DAY_PARTITION.items()}
    )


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """Return the sorted run history: date, ``edition``, ``run_at``, and the ``published`` and ``is_current`` flags.

    Failed runs have an ``error``. An unpublished run without an error is still running or was killed.
    For withdrawn editions, ``withdrawn`` holds the reason.
    """
    if not list_paths(spark, f"{root}/{_EDITION_GLOB}/run"):
        raise MissingInputError(f"no run has been recorded in {root}")
    published = list_committed_dirs(spark, f"{root}/{_EDITION_GLOB}")
    current = _latest_edition_per_day(
        _list_published_editions(spark, f"{root}/{_EDITION_GLOB}")
    )
    flags = {
        name: F.col("edition").isin([path.rpartition("=")[2] for path in paths])
        for name, paths in (("published", published), ("is_current", current))
    }
    partition_schema = {**DAY_PARTITION, "edition": "string"}
    reader = spark.read.schema(
        schemas.to_ddl({**_RUN_EVENTS, **partition_schema})
    ).option("basePath", root)
    events_by_run = reader.json(f"{root}/{_EDITION_GLOB}/run").groupBy(
        *partition_schema
    )
    return (
        events_by_run.agg(*(F.max(name).alias(name) for name in _RUN_EVENTS))
        .withColumns(flags)
        .orderBy(*partition_schema)
    )


def _list_published_editions(spark: SparkSession, pattern: str) -> list[str]:
    """List the committed editions that match a glob pattern, excluding withdrawn ones."""
    withdrawal_markers = set(list_paths(spark, f"{pattern}/{_WITHDRAWAL_MARKER}"))
    return [
        edition
        for edition in list_committed_dirs(spark, pattern)
        if f"{edition}/{_WITHDRAWAL_MARKER}" not in withdrawal_markers
    ]


def _latest_edition_per_day(editions: list[str]) -> list[str]:
    return list(
        {
            edition.rpartition("/")[0]: edition
            for edition in sorted(editions, key=_edition_sort_key)
        }.values()
    )


def _edition_sort_key(edition: str) -> tuple[int, str]:
    """Sort by edition number. Concurrent runs can share a number, so the UUID suffix breaks ties deterministically."""
    return _number(edition), edition.rpartition("=")[2]


def _number(edition: str) -> int:
    return int(edition.rpartition("=")[2].partition("-")[0])
