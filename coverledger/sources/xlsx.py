"""Decode the cells of a single xlsx file. This module runs on executors and needs only the standard library."""

from __future__ import annotations

import io
import lzma
import math
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from xml.etree import ElementTree

# Exceptions that the zip and XML readers can raise for a truncated, corrupt or non-xlsx file.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_BUILT_IN_DATE_FORMATS = {"14", "15", "16", "17", "22"}
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_CELL_REFERENCE_PATTERN = re.compile(r"([A-Z]{1,3})([1-9][0-9]{0,6})")


class Workbook:
    """An open xlsx file. Opening or reading corrupt content raises one of :data:`CORRUPT_FILE_ERRORS`."""

    def __init__(self, content: bytes | BinaryIO | None) -> None:
        self._archive = zipfile.ZipFile(
            content if hasattr(content, "read") else io.BytesIO(content or b"")
        )
        workbook = self._part("xl/workbook.xml")
        relationships = self._part("xl/_rels/workbook.xml.rels")
        parts_by_id = {rel.get("Id"): _resolve_part_name(rel) for rel in relationships}
        self._by_kind = {
            posixpath.basename(rel.get("Type", "")): _resolve_part_name(rel)
            for rel in relationships
        }
        self.tabs = {
            sheet.get("name"): parts_by_id.get(_get_relationship_id(sheet))
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
        }
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        self._day_zero = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)
        self._strings: list[str] | None = None
        self._date_styles: set[int] | None = None

    def rows(self, tab: str) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the row index and cell values of each non-empty row in the sheet. Empty cells are None."""
        for row_idx, row_cells in groupby(self._cells(tab), itemgetter(0)):
            values_by_col = {col_idx: value for _, col_idx, value in row_cells}
            yield row_idx, [
                values_by_col.get(col_idx) for col_idx in range(max(values_by_col) + 1)
            ]

    def unpacked_size(self) -> int:
        """Return the total uncompressed size of all parts, in bytes."""
        return sum(part.file_size for part in self._archive.infolist())

    def open_tab(self, tab: str) -> BinaryIO:
        """Open the sheet's XML as a binary stream."""
        return self._archive.open(self.tabs[tab])

    def _cells(self, tab: str) -> Iterator[tuple[int, int, str]]:
        row_idx, col_idx_cache = -1, {}
        with self.open_tab(tab) as stream:
            for _, element in ElementTree.iterparse(stream):
                if not element.tag.endswith("}row"):
                    continue
                namespace = element.tag.removesuffix("row")
                row_idx, col_idx = _place(f"A{element.get('r', row_idx + 2)}")[0], -1
                row_number, tags = str(row_idx + 1), (
                    f"{namespace}v",
                    f"{namespace}is",
                    f"{namespace}t",
                )
                for cell in element.findall(f"{namespace}c"):
                    if not (address := cell.get("r")):
                        col_idx += 1
                    elif (
                        col_letters := address.removesuffix(row_number)
                    ) in col_idx_cache and col_letters != address:
                        col_idx = col_idx_cache[col_letters]
                    else:
                        row_idx, col_idx = _place(address)
                        row_number = str(row_idx + 1)
                        col_idx_cache[address.removesuffix(row_number)] = col_idx
                    if value := self._value(cell, tags):
                        yield row_idx, col_idx, value
                element.clear()

    def _value(
        self, cell: ElementTree.Element, tags: tuple[str, str, str]
    ) -> str | None:
        value_tag, item_tag, text_tag = tags
        if (cell_type := cell.get("t", "n")) == "inlineStr":
            items = cell.findall(item_tag)
            if len(items) == 1 == len(items[0]) and (
                text := items[0].findtext(text_tag)
            ):
                return text
            return "".join(map(_extract_text, items))
        raw_value = cell.findtext(value_tag)
        if raw_value and cell_type == "s":
            return self._shared_strings()[int(raw_value)]
        if (
            raw_value
            and cell_type == "n"
            and int(cell.get("s", 0)) in self._styles_of_dates()
        ):
            try:
                return (
                    self._day_zero + timedelta(days=math.floor(float(raw_value)))
                ).isoformat()
            except (OverflowError, ValueError):
                return raw_value
        return raw_value

    def _shared_strings(self) -> list[str]:
        if self._strings is None:
            self._strings = [
                _extract_text(item) for item in self._side_part("sharedStrings")
            ]
        return self._strings

    def _styles_of_dates(self) -> set[int]:
        if self._date_styles is None:
            styles = self._side_part("styles")
            date_format_ids = _BUILT_IN_DATE_FORMATS | {
                custom_format.get("numFmtId")
                for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
                if re.search(
                    "[dy]",
                    _FORMAT_LITERAL_PATTERN.sub(
                        "", custom_format.get("formatCode", "")
                    ).lower(),
                )
            }
            indexed_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
            self._date_styles = {
                index
                for index, style in indexed_styles
                if style.get("numFmtId") in date_format_ids
            }
        return self._date_styles

    def _side_part(self, kind: str) -> ElementTree.Element:
        name = self._by_kind.get(kind, f"xl/{kind}.xml")
        return (
            self._part(name)
            if name in self._archive.namelist()
            else ElementTree.Element(kind)
        )

    def _part(self, name: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(name))


def _resolve_part_name(relationship: ElementTree.Element) -> str:
    return posixpath.normpath(
        posixpath.join("/xl", relationship.get("Target", ""))
    ).lstrip("/")


def _get_relationship_id(tab: ElementTree.Element) -> str | None:
    return next((value for name, value in tab.items() if name.endswith("}id")), None)


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a string item, concatenating rich text runs and skipping phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    return "".join(
        element.findtext(f"{namespace}t", "")
        for element in (item, *item.findall(f"{namespace}r"))
    )


def _place(address: str) -> tuple[int, int]:
    match = _CELL_REFERENCE_PATTERN.fullmatch(address)
    if match is None:
        raise ValueError(f"not a cell address: {address}")
    col_number = 0
    for letter in match[1]:
        col_number = col_number * 26 + ord(letter) - ord("A") + 1
    return int(match[2]) - 1, col_number - 1
