"""Builders for small test tables and workbooks. Rows are dicts, and omitted columns default to null."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from coverledger import schemas
from coverledger.sources.layouts import SheetLayout
from coverledger.sources.tables import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,6)": pa.decimal128(9, 6),
    "array<string>": pa.list_(pa.string()),
}

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_arrow_table(schema: schemas.Schema, rows: Iterable[Mapping]) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return spark.createDataFrame(
        make_arrow_table(schema, records), schemas.to_ddl(schema)
    )


def add_row_numbers(column: str, rows: Iterable[Mapping]) -> list[dict]:
    return [{**row, column: row_number} for row_number, row in enumerate(rows, start=1)]


def write_rows(path: Path, schema: schemas.Schema, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_sales_grid(layout: SheetLayout, sales: Iterable[Mapping]) -> list[list]:
    """Build a grid in the given sheet layout, with a header row and one row per sale."""
    positions = (
        layout.fields
        if layout.is_positional
        else {name: i for i, name in enumerate(layout.fields)}
    )
    header = (
        [words[0] for words in layout.header_words]
        if layout.is_positional
        else list(layout.fields.values())
    )
    field_by_position = {i: name for name, i in positions.items()}
    return [header] + [
        [sale.get(field_by_position.get(i)) for i in range(max(field_by_position) + 1)]
        for sale in sales
    ]


def make_grid_with_header(
    field_headers: Mapping[str, str], rows: Iterable[Mapping]
) -> list[list]:
    """Build a roster or rate card grid for the default channel: a header row followed by the data rows."""
    header = [template.format(channel="direct") for template in field_headers.values()]
    return [header, *([row.get(name) for name in field_headers] for row in rows)]


def write_files(folder: Path, contents: Mapping[str, bytes]) -> None:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def sheet_rows(
    book_id: int, sheet: str, fetched_at: datetime, grid: Sequence[list | None]
) -> list[dict]:
    """Build the rows of one tab snapshot. A ``None`` entry in ``grid`` leaves a gap in the row indexes."""
    snapshot_key = {"book_id": book_id, "sheet": sheet, "fetched_at": fetched_at}
    return [
        {**snapshot_key, "row_idx": index, "cells": cells}
        for index, cells in enumerate(grid)
        if cells is not None
    ]


def workbook(
    tabs: Mapping[str, Sequence[list] | str],
    shared_strings: str = "",
    properties: str = "",
) -> bytes:
    """Build an xlsx file. Each tab is either a grid of text, numbers and dates, or raw row XML.

    Style 1 is a built-in date format, style 2 a custom date format and style 3 a currency format.
    """
    files = {
        f"sheet{len(tabs) - index}.xml": rows
        for index, rows in enumerate(tabs.values())
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="{file}"/>'
        for name, file in zip(tabs, files)
    )
    relationships_xml = "".join(
        f'<Relationship Id="{file}" Target="worksheets/{file}"/>' for file in files
    )
    formats = '<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode=\'0 "dong"\'/>'
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165))
    parts = {
        "workbook.xml": _build_xml_element(
            "workbook", f"{properties}<sheets>{sheets_xml}</sheets>"
        ),
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "styles.xml": _build_xml_element(
            "styleSheet", f"<numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs>"
        ),
        "sharedStrings.xml": _build_xml_element("sst", shared_strings),
    }
    for file, rows in files.items():
        body = (
            rows
            if isinstance(rows, str)
            else "".join(_build_row_xml(*entry) for entry in enumerate(rows, start=1))
        )
        parts[f"worksheets/{file}"] = _build_xml_element(
            "worksheet", f"<sheetData>{body}</sheetData>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def _build_xml_element(tag: str, body: str) -> str:
    return (
        f'<{tag} xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{body}</{tag}>'
    )


def _build_row_xml(row_number: int, values: Sequence) -> str:
    cells = []
    for position, value in enumerate(values):
        quotient, remainder = divmod(position, 26)
        address = (
            f"{chr(64 + quotient) if quotient else ''}{chr(65 + remainder)}{row_number}"
        )
        if isinstance(value, str):
            text = escape(value, {"\r": "&#13;"})
            cells.append(f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>')
        elif isinstance(value, date):
            cells.append(
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        elif value is not None:
            cells.append(f'<c r="{address}"><v>{value}</v></c>')
    return f'<row r="{row_number}">{"".join(cells)}</row>'
