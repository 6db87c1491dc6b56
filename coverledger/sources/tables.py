"""Read the input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from coverledger import schemas
from coverledger.sources.storage import exists

TABLE_SCHEMAS = {
    "policy_ledger": schemas.LEDGER,
    "roster": schemas.ROSTER,
    "rate_card": schemas.RATE_CARD,
    "sheet_rows": schemas.SHEET_ROWS,
    "staff_sheet": schemas.STAFF_SHEET,
    "workbook_files": schemas.WORKBOOK_FILES,
    "staff_workbooks": schemas.WORKBOOK_FILES,
    "rate_workbooks": schemas.WORKBOOK_FILES,
}


class MissingInputError(FileNotFoundError):
    """Raised when an input is not found in any of the searched locations."""


class Inputs(NamedTuple):
    """The three inputs that the reports are computed from."""

    sales: DataFrame
    roster: DataFrame
    rates: DataFrame


class Tables:
    """Reader for input tables stored as ``<name>.parquet``, each a single file or a directory of files.

    Given several directories, each table is read from the first one that contains it. With ``check``, a table's
    stored columns are validated against its declared schema before use, at the cost of one small Spark job.
    """

    def __init__(
        self, spark: SparkSession, input_dirs: str | Sequence[str], check: bool = False
    ) -> None:
        self._spark = spark
        self._folders = (
            list(input_dirs) if isinstance(input_dirs, (list, tuple)) else [input_dirs]
        )
        self._check = check

    def read(self, name: str) -> DataFrame:
        """Read the table ``name``. Raises :class:`MissingInputError` if no input directory contains it."""
        candidate_paths = [f"{input_dir}/{name}.parquet" for input_dir in self._folders]
        path = next(
            (
                candidate
                for candidate in candidate_paths
                if exists(self._spark, candidate)
            ),
            None,
        )
        if path is None:
            raise MissingInputError(
                f"input {name} is missing; looked for {', '.join(candidate_paths)}"
            )
        schema = TABLE_SCHEMAS[name]
        if self._check:
            schemas.validate_schema(self._spark.read.parquet(path), schema, name)
        return self._spark.read.schema(schemas.to_ddl(schema)).parquet(path)

    def read_all(self) -> dict[str, DataFrame]:
        """Return all available tables by name, skipping any that are missing."""
        tables = {}
        for name in TABLE_SCHEMAS:
            with suppress(MissingInputError):
                tables[name] = self.read(name)
        return tables

    @cached_property
    def sales(self) -> DataFrame:
        """The policy ledger, with one typed row per sale as entered."""
        return self.read("policy_ledger")

    @cached_property
    def roster(self) -> DataFrame:
        """The sales force roster, with typed columns."""
        return self.read("roster")

    @cached_property
    def rates(self) -> DataFrame:
        """Commission rates per insurer, product and period."""
        return self.read("rate_card")

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """The raw rows of every fetched snapshot of the sales workbooks."""
        return self.read("sheet_rows")

    @cached_property
    def staff(self) -> DataFrame:
        """The raw staff sheet, as entered."""
        return self.read("staff_sheet")

    @cached_property
    def workbook_files(self) -> DataFrame:
        """Delivered xlsx files, one row per candidate workbook path."""
        return self.read("workbook_files")

    @cached_property
    def inputs(self) -> Inputs:
        """The report inputs: sales, roster and rates."""
        return Inputs(self.sales, self.roster, self.rates)
