"""Read and write CSV files with headers, preserving cell text exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger import schemas

# Set lineSep explicitly so the parser does not normalize line breaks inside cells.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each file small.
ROWS_PER_FILE = 500_000


def write_csv(frame: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``frame`` to CSV, preserving row order and serializing structs as JSON, and return the data read back."""
    struct_cols = schemas.columns_of_type(dict(frame.dtypes), "struct")
    serialized = frame.withColumns({name: F.to_json(name) for name in struct_cols})
    serialized.write.mode(mode).options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)
    return read_csv(frame.sparkSession, path, dict(serialized.dtypes))


def read_csv(
    spark: SparkSession, path: str, schema: schemas.Schema, line_ending: str = "\n"
) -> DataFrame:
    """Read CSV files with an explicit schema and no type inference. Empty cells are read as null.

    If a file's header does not match the schema's columns, the read fails with an error naming that file.
    """
    options = {
        **_CSV_OPTIONS,
        "lineSep": line_ending,
        "multiLine": True,
        "enforceSchema": False,
    }
    return spark.read.schema(schemas.to_ddl(schema)).options(**options).csv(path)


def read_staff_export(
    spark: SparkSession, path: str, line_ending: str = "\n"
) -> DataFrame:
    """Read staff list CSV exports as strings to preserve leading zeros in phone numbers and codes."""
    return read_csv(spark, path, schemas.STAFF_SHEET, line_ending)
