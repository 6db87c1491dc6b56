"""Test the director workbooks by parsing their XML independently of the library's reader."""

from __future__ import annotations

import re
import zipfile
from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from coverledger.functions.cells import column_letters
from coverledger.labels import STATUS_WORDS
from coverledger.plans.publishing import bundle, regional
from coverledger.plans.publishing.presentation import MEASURES, RATIO
from coverledger.plans.publishing.reports import Reports
from coverledger.sources import workbook_sink
from coverledger.sources.workbook_sink import (
    SheetSpec,
    materialize_sheet_rows,
    write_workbooks,
)
from coverledger.sources.workbooks import read_grids
from tests.scenario import SETTINGS, inputs

HEADINGS = {"name": "Name <&>", "due": "Due", "paid": "Paid", "share": "Share"}
SHEET_SPEC = SheetSpec(
    "Fees & dues of a very long name",
    HEADINGS,
    ["due", "paid"],
    {"share": ("paid", "due")},
    "name",
    "All",
)
FEE_SCHEMA = "reader string, name string, due decimal(9,6), paid bigint, share double"
# Synthetic strings designed to break spreadsheet serialization.
EDGE_CASE_TEXTS = [
    "007",
    "=1+1",
    " <b>&amp; ",
    "a\r\nb\t",
    "\x00\x0b\uffff",
    "_x0041_",
    "_x0041\x01",
    "😀" * 20_000,
    "é" * 40_000,
]


def read_validated_sheets(path: Path) -> dict[str, ElementTree.Element]:
    """Return sheets by name in workbook order, checking that each part is well-formed and has a declared type."""
    with zipfile.ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    declared_parts = {
        entry.get("PartName") for entry in parts.pop("[Content_Types].xml")
    }
    assert all(name.endswith(".rels") or f"/{name}" in declared_parts for name in parts)
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    formats = [
        style.get("numFmtId") for style in parts["xl/styles.xml"].find("{*}cellXfs")
    ]
    sheets = {}
    for entry in parts["xl/workbook.xml"].find("{*}sheets"):
        rel_id = next(value for name, value in entry.items() if name.endswith("}id"))
        sheets[entry.get("name")] = parts[f"xl/{targets[rel_id]}"]
        for cell in sheets[entry.get("name")].iterfind(".//{*}c"):
            cell.set("format", formats[int(cell.get("s"))])
    return sheets


def parse_sheet_grid(sheet: ElementTree.Element) -> list[tuple]:
    """Return the sheet's rows with text as ``str``, numbers as ``float`` and empty cells as None."""
    values = {}
    for cell in sheet.iterfind(".//{*}c"):
        if cell.get("t") == "inlineStr":
            text = cell.findtext("{*}is/{*}t")
            values[cell.get("r")] = re.sub(
                "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text
            )
        else:
            values[cell.get("r")] = float(cell.findtext("{*}v"))
    rows = sheet.find("{*}sheetData")
    assert [int(row.get("r")) for row in rows] == list(range(1, len(rows) + 1))
    return [
        tuple(
            values.get(column_letters(index) + row.get("r"))
            for index in range(len(rows[0]))
        )
        for row in rows
    ]


def to_expected_cell_value(column: str, value: object) -> object:
    if column in MEASURES:
        return round(float(value or 0), 6)
    if value is None or column == RATIO:
        return value and float(value)
    return STATUS_WORDS[value] if column == "renewal_status" else str(value)


def write_and_read_workbooks(
    spark, folder: Path, rows: list[tuple], **options: int
) -> dict[str, dict[str, ElementTree.Element]]:
    fees_df = spark.createDataFrame(rows, FEE_SCHEMA).orderBy("paid")
    workbooks = write_workbooks(
        [(SHEET_SPEC, materialize_sheet_rows(fees_df, SHEET_SPEC, F.col("reader")))],
        str(folder),
        **options,
    )
    files = dict(workbooks.sheets.select("reader", "file").collect())
    assert sorted(path.name for path in folder.iterdir()) == sorted(files.values())
    return {
        recipient: read_validated_sheets(folder / file)
        for recipient, file in files.items()
    }


def test_totals_respect_autofilter_and_long_tables_split_across_sheets(
    spark, tmp_path, like_a_cluster
):
    rows = [("a", f"n{paid}", Decimal("2.500001"), paid, 0.25) for paid in range(1, 8)]
    workbooks = write_and_read_workbooks(
        spark, tmp_path / "books", [*rows, ("á", None, None, None, None)], capacity=3
    )
    assert list(workbooks["a"]) == [
        SHEET_SPEC.name,
        f"{SHEET_SPEC.name[:27]} (2)",
        f"{SHEET_SPEC.name[:27]} (3)",
    ]
    assert [
        row[2]
        for sheet in workbooks["a"].values()
        for row in parse_sheet_grid(sheet)[1:-1]
    ] == [1, 2, 3, 4, 5, 6, 7]
    first_sheet = workbooks["a"][SHEET_SPEC.name]
    assert parse_sheet_grid(first_sheet)[::4] == [
        tuple(HEADINGS.values()),
        ("All", 7.500003, 6, 6 / 7.500003),
    ]
    formulas = [formula.text for formula in first_sheet.iterfind(".//{*}f")]
    assert formulas == ["SUBTOTAL(9,B2:B4)", "SUBTOTAL(9,C2:C4)", "IF(B5>0,C5/B5,0)"]
    assert (
        first_sheet.find("{*}autoFilter").get("ref") == "A1:D4"
        and first_sheet.find(".//{*}pane").get("state") == "frozen"
    )
    formats = {
        tuple(cell.get("format") for cell in row)
        for row in first_sheet.find("{*}sheetData")[1:]
    }
    assert formats == {("0", "3", "3", "10")}
    assert parse_sheet_grid(workbooks["á"][SHEET_SPEC.name])[1:] == [
        (None, 0, 0, None),
        ("All", 0, 0, 0),
    ]


def test_edge_case_strings_are_written_as_valid_text_cells(spark, tmp_path):
    workbooks = write_and_read_workbooks(
        spark,
        tmp_path / "books",
        [(text[:9] + "/../", text, None, 1, None) for text in EDGE_CASE_TEXTS],
    )
    sheets = [workbooks[text[:9] + "/../"][SHEET_SPEC.name] for text in EDGE_CASE_TEXTS]
    assert [parse_sheet_grid(sheet)[1][0] for sheet in sheets] == [
        *EDGE_CASE_TEXTS[:-2],
        "😀" * 16_383,
        "é" * 32_767,
    ]
    assert [sheets[index].find(".//{*}col").get("width") for index in (0, 2, -1)] == [
        "12",
        "14",
        "40",
    ]


def test_rejects_existing_folder_and_invalid_sheet_names(spark, tmp_path):
    rows = materialize_sheet_rows(
        spark.createDataFrame([], FEE_SCHEMA), SHEET_SPEC, F.col("reader")
    )
    with pytest.raises(FileExistsError):
        write_workbooks([(SHEET_SPEC, rows)], str(tmp_path))
    for names in (["a/b"], ["x" * 32], ["Same", "same"]):
        with pytest.raises(ValueError, match="tab names"):
            write_workbooks(
                [(replace(SHEET_SPEC, name=name), rows) for name in names],
                f"{tmp_path}/new",
            )


def test_bundle_totals_are_independent_of_sheet_capacity(spark, tmp_path):
    tables = inputs(spark)
    totals = bundle.write_bundle(
        tables, f"{tmp_path}/bundle", SETTINGS, "xlsx"
    ).collect()
    assert list((tmp_path / "bundle/workbooks").glob("*.xlsx"))
    reports = Reports(tables, SETTINGS, share_work=True)
    split_totals_df = regional.read_totals(
        regional.write_workbooks(
            spark, reports, f"{tmp_path}/split", SETTINGS, capacity=1
        )
    )
    actual = (
        split_totals_df.groupBy("report", "measure")
        .agg(F.sum("row_count"), F.round(F.sum("total"), 6))
        .collect()
    )
    assert sorted(actual) == sorted(
        (*row[:2], int(row.row_count), row.total and float(row.total)) for row in totals
    )


def test_large_workbook_is_read_across_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    captured_grids = []

    def spy_read_grids(files, tabs):
        captured_grids.append(read_grids(files, tabs))
        return captured_grids[-1]

    monkeypatch.setattr(regional, "read_grids", spy_read_grids)
    fees_df = spark.range(8000).selectExpr(
        "repeat('n', 2000) AS name", "1 AS due", "id AS paid", "0.5D AS share"
    )
    workbooks = write_workbooks(
        [(SHEET_SPEC, materialize_sheet_rows(fees_df, SHEET_SPEC, F.lit("a")))],
        f"{tmp_path}/books",
    )
    totals_df = regional.read_totals(regional.RegionalWorkbooks(["fees"], workbooks))
    assert sorted(totals_df.collect()) == [
        ("a", "fees", "due", 8000, 8000),
        ("a", "fees", "paid", 8000, sum(range(8000))),
    ]
    partition_sizes = [
        count
        for _, count in captured_grids[0]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 8002 and max(partition_sizes) < 6000


def test_chunked_read_matches_full_read_and_corrupt_file_fails_job(spark, tmp_path):
    rows = [
        ("a", text, None, paid, None)
        for paid, text in enumerate([*EDGE_CASE_TEXTS, "</row>", None])
    ]
    fees_df = spark.createDataFrame(rows, FEE_SCHEMA).orderBy("paid")
    workbooks = write_workbooks(
        [(SHEET_SPEC, materialize_sheet_rows(fees_df, SHEET_SPEC, F.col("reader")))],
        f"{tmp_path}/books",
        capacity=6,
    )
    [path] = (tmp_path / "books").iterdir()
    content = path.read_bytes()
    sheet_names = list(read_validated_sheets(path))
    full_file_df = spark.createDataFrame(
        [(path.name, content)], "path string, content binary"
    )
    chunks_df = workbook_sink.read_workbook_chunks(workbooks, size=100)
    actual, expected = (
        read_grids(files_df, sheet_names).drop("file", "path").collect()
        for files_df in (chunks_df, full_file_df)
    )
    assert sorted(actual) == sorted(expected) and len(actual) == len(rows) + 4
    assert chunks_df.count() > len(rows)

    path.write_bytes(content[:200] + bytes(20) + content[220:])
    with pytest.raises(PySparkException, match="cannot read"):
        regional.read_totals(regional.RegionalWorkbooks(["fees"], workbooks)).collect()
    assert (
        workbook_sink.read_workbook_chunks(workbooks, size=100)
        .filter("content IS NULL")
        .count()
        == 1
    )
