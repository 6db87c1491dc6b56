"""Row-level diffs between report editions.

Report rows have no primary key, so editions are compared as multisets of whole rows using null-safe equality. An
updated row therefore appears as one removed row and one added row.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.columns import unique_column_name
from coverledger.plans.publishing.editions import (
    find_current_edition,
    read_edition_timestamp,
    find_previous_edition,
)
from coverledger.plans.publishing.presentation import REPORT_STYLES
from coverledger.session import run_concurrently
from coverledger.sources.storage import exists, list_paths, write_table, write_text
from coverledger.sources.tables import MissingInputError


def diff_rows(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs, with ``change`` (added or removed) and the difference in ``copies``.

    If ``before`` is None, every row counts as added. Duplicates are pre-aggregated before the single shuffle, and only
    columns with the same name and type on both sides are compared.
    """
    before = after.limit(0) if before is None else before
    columns = [name for name, dtype in after.dtypes if (name, dtype) in before.dtypes]
    sign_col = unique_column_name("_sign", after)
    signed = after.select(*columns, F.lit(1).alias(sign_col)).union(
        before.select(*columns, F.lit(-1))
    )
    net_counts = (
        signed.groupBy(columns)
        .agg(F.sum(sign_col).alias(sign_col))
        .filter(F.col(sign_col) != 0)
    )
    change_type = F.when(F.col(sign_col) > 0, "added").otherwise("removed")
    return net_counts.select(
        change_type.alias("change"), F.abs(sign_col).alias("copies"), *columns
    )


def write_change_tables(spark: SparkSession, edition: str) -> None:
    """Diff a new edition against the same day's previous edition and write the results to ``changes/<report>``."""
    previous_edition = find_previous_edition(spark, edition)

    def write_changes(name: str) -> None:
        changes = diff_rows(
            _stored(spark, previous_edition, name), _stored(spark, edition, name)
        )
        write_table(changes, f"{edition}/changes/{name}")

    run_concurrently(spark, *(partial(write_changes, name) for name in REPORT_STYLES))
    write_text(spark, _baseline_marker(edition, previous_edition), "")


def get_changes_since(
    spark: SparkSession, root: str, settings: Settings, baseline: str | None
) -> DataFrame:
    """Compare the run date's current edition with ``baseline``, the edition the consumer last read, if any.

    Returns one row per ``report`` with ``edition_at`` (the run timestamp), ``row_count``, and the number of rows
    ``added`` and ``removed``. The stored change tables are reused if they were computed against ``baseline``.
    """
    edition = find_current_edition(spark, root, settings)
    if not edition or not list_paths(spark, f"{edition}/changes"):
        raise MissingInputError(
            f"no edition in Parquet has been published in {root} for {settings.run_date}"
        )
    is_unchanged = baseline == edition
    has_stored_diff = exists(spark, _baseline_marker(edition, baseline))
    edition_at = (
        f"TIMESTAMP_NTZ '{read_edition_timestamp(spark, edition)}' AS edition_at"
    )

    def count_changes(name: str) -> DataFrame:
        report = _stored(spark, edition, name)
        entries = report.selectExpr("'row' AS change", "1L AS copies")
        if has_stored_diff:
            entries = entries.union(
                spark.read.schema(entries.schema).parquet(f"{edition}/changes/{name}")
            )
        elif not is_unchanged:
            entries = entries.union(
                diff_rows(_stored(spark, baseline, name), report).select(
                    entries.columns
                )
            )
        aliases = {"row": "row_count", "added": "added", "removed": "removed"}
        sum_exprs = (
            f"coalesce(sum(copies) FILTER (WHERE change = '{change_type}'), 0) {alias}"
            for change_type, alias in aliases.items()
        )
        return entries.selectExpr(f"'{name}' AS report", edition_at, *sum_exprs)

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(count_changes, name) for name in REPORT_STYLES)
        ),
    )


def _baseline_marker(edition: str, baseline: str | None) -> str:
    """Return the path of the marker file that records the change tables' baseline edition.

    The baseline is recorded because a slow run or a withdrawal can change which edition precedes this one.
    """
    return f"{edition}/changes/_since-{baseline.rpartition('=')[2] if baseline else 'nothing'}"


def _stored(spark: SparkSession, edition: str | None, name: str) -> DataFrame | None:
    """Read a report from an edition, or return None if it has no Parquet files (e.g. it was published as text)."""
    has_parquet = edition and list_paths(spark, f"{edition}/{name}/*.parquet")
    return spark.read.parquet(f"{edition}/{name}") if has_parquet else None
