"""Inventory of the files expected in a delivery: presence, validity and loaded row counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.operators.joins import skew_join
from coverledger.plans.intake.deliveries import Delivery, load_workbook_sales
from coverledger.plans.intake.lists import read_rate_cards, read_staff_lists
from coverledger.session import run_concurrently
from coverledger.sources.folders import Locations, read_deliveries
from coverledger.sources.storage import write_table

# Maps each input to its loader and audit output subdirectory.
_LOADERS = {
    "sales": (load_workbook_sales, "sales_books"),
    "roster": (read_staff_lists, "staff_lists"),
    "rates": (read_rate_cards, "rate_cards"),
}


def run_inventory_check(
    locations: Mapping[str, Locations],
    manifest: DataFrame,
    root: str,
    settings: Settings,
) -> DataFrame:
    """Validate input locations against the ``manifest`` and return the inventory from :func:`write_inventory`.

    This is a dry run: files are loaded as usual, but nothing is published. Each input gets a directory under
    ``root`` with its ``failed_files``, ``missing_inputs`` and ``unlisted_files`` (files not in the manifest).
    """
    spark = manifest.sparkSession

    def load_delivery(name: str) -> Delivery:
        files = read_deliveries(
            spark, locations[name], manifest.filter(F.col("input") == name)
        )
        return load_input(name, files, root, settings)

    deliveries = run_concurrently(
        spark, *(partial(load_delivery, name) for name in locations)
    )
    return write_inventory(dict(zip(locations, deliveries)), root)


def load_input(name: str, files: DataFrame, root: str, settings: Settings) -> Delivery:
    """Load the delivered ``sales``, ``roster`` or ``rates`` files, writing audit output to a subdirectory of ``root``."""
    loader, subdir = _LOADERS[name]
    return loader(files, f"{root}/{subdir}", settings)


def write_inventory(deliveries: Mapping[str, Delivery], root: str) -> DataFrame:
    """Write the ``inventory`` table under ``root``, with one row per ``input`` and expected file.

    ``state`` is ``absent``, ``broken`` or ``ok``. It is reported even when a preferred source was used, so a bad
    fallback is caught before it is needed. ``loaded_rows`` counts the rows loaded from a ``used`` file.
    ``used_priority`` is the priority of the source selected for the file's book, or null if no source is valid.
    """
    inventories = (
        _build_inventory(name, delivery) for name, delivery in deliveries.items()
    )
    return write_table(reduce(DataFrame.union, inventories), f"{root}/inventory")


def _build_inventory(name: str, delivery: Delivery) -> DataFrame:
    join_keys = ["book_id", "path"]
    row_counts = delivery.files.select(join_keys).join(
        delivery.rows.groupBy(join_keys).count(), join_keys, "left"
    )
    used_files = row_counts.selectExpr(*join_keys, "coalesce(count, 0) AS loaded_rows")
    books = delivery.books.selectExpr("book_id", "priority AS used_priority")
    return skew_join(
        delivery.attempts.join(used_files, join_keys, "left"), books, "book_id"
    ).selectExpr(
        f"'{name}' AS input",
        "path",
        "book_id",
        "priority",
        "CASE WHEN problem IS NULL THEN 'ok' WHEN problem = 'not_found' THEN 'absent' ELSE 'broken' END AS state",
        "loaded_rows IS NOT NULL AS used",
        "used_priority",
        "coalesce(loaded_rows, 0) AS loaded_rows",
    )
