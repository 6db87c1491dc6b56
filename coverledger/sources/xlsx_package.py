"""Package rendered worksheet XML into an xlsx file, and split such a file into smaller workbooks.

This code runs in executor tasks and streams worksheets instead of loading them fully into memory.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from xml.sax.saxutils import quoteattr

from coverledger.sources import xlsx

# The namespaces and content types of Office Open XML (ECMA-376).
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PART_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.{}+xml"
)
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"

_TAB_START = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>'.encode()
_TAB_END = b"</sheetData></worksheet>"

# Style order matches :mod:`coverledger.functions.cells`. Built-in number formats 3 and 10 are #,##0 and 0.00%.
_STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}">
<fonts count="3"><font><sz val="11"/><name val="Calibri"/></font><font><b/><sz val="11"/><name val="Calibri"/></font>
<font><b/><sz val="11"/><color rgb="FFFFFFFF"/><name val="Calibri"/></font></fonts>
<fills count="4"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>
<fill><patternFill patternType="solid"><fgColor rgb="FFEEEEEE"/></patternFill></fill>
<fill><patternFill patternType="solid"><fgColor rgb="FF203864"/></patternFill></fill></fills>
<borders count="2"><border/><border><left/><right/><top style="thin"/><bottom style="double"/></border></borders>
<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>
<cellXfs count="7">
<xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>
<xf numFmtId="3" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>
<xf numFmtId="10" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>
<xf numFmtId="0" fontId="1" fillId="2" borderId="1" xfId="0"/>
<xf numFmtId="3" fontId="1" fillId="2" borderId="1" xfId="0" applyNumberFormat="1"/>
<xf numFmtId="10" fontId="1" fillId="2" borderId="1" xfId="0" applyNumberFormat="1"/>
<xf numFmtId="0" fontId="2" fillId="3" borderId="0" xfId="0" applyAlignment="1">
<alignment horizontal="center" vertical="center" wrapText="1"/></xf>
</cellXfs><cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles></styleSheet>"""


def write_package(
    stream: BinaryIO, tabs: Iterable[tuple[str, int, Iterable[bytes]]]
) -> None:
    """Write a workbook to ``stream``. Each tab is a tuple of (name, size in bytes, XML chunks)."""
    names = []
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, size, chunks in tabs:
            names.append(name)
            use_zip64 = size > zipfile.ZIP64_LIMIT // 2
            with archive.open(
                f"xl/worksheets/sheet{len(names)}.xml", "w", force_zip64=use_zip64
            ) as part:
                part.writelines(chunks)
        for path, content in _build_metadata_parts(names).items():
            archive.writestr(path, content)


def split_package(stream: BinaryIO, size: int) -> Iterator[bytes | None]:
    """Split a file written by :func:`write_package` into workbooks with about ``size`` bytes of XML each.

    Every row appears exactly once and keeps its tab name and row number. If the file is corrupt, None is yielded last.
    """
    try:
        workbook = xlsx.Workbook(stream)
        if workbook.unpacked_size() <= size:
            stream.seek(0)
            yield stream.read()
            return
        for name in workbook.tabs:
            with workbook.open_tab(name) as tab:
                for xml in _split_sheet_xml(tab, size):
                    write_package(buffer := io.BytesIO(), [(name, len(xml), [xml])])
                    yield buffer.getvalue()
    except xlsx.CORRUPT_FILE_ERRORS:
        yield None


def _split_sheet_xml(tab: BinaryIO, size: int) -> Iterator[bytes]:
    """Split worksheet XML at row boundaries into standalone worksheets.

    Searching for the closing row tag is safe because cell text is escaped.
    """
    buffer = tab.read(size)
    while chunk := tab.read(size):
        rows, end_tag, remainder = buffer.rpartition(b"</row>")
        if end_tag:
            yield rows + end_tag + _TAB_END
            buffer = _TAB_START + remainder
        buffer += chunk
    yield buffer


def _build_metadata_parts(names: list[str]) -> dict[str, str]:
    """Build the content type, relationship, workbook and style parts, keyed by archive path."""
    tabs = dict(enumerate(map(quoteattr, names), 1))
    part_types = {
        f"worksheets/sheet{sheet_id}.xml": "worksheet" for sheet_id in tabs
    } | {"styles.xml": "styles"}
    sheets_xml = "".join(
        f'<sheet name={name} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        for sheet_id, name in tabs.items()
    )
    content_types_xml = (
        f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>'
        + "".join(
            f'<Override PartName="/xl/{path}" ContentType="{_PART_CONTENT_TYPE.format(part_type)}"/>'
            for path, part_type in {"workbook.xml": "sheet.main", **part_types}.items()
        )
    )
    workbook_xml = (
        f"<bookViews><workbookView/></bookViews><sheets>{sheets_xml}</sheets>"
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">{content_types_xml}</Types>',
        "_rels/.rels": _build_relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{workbook_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(part_types),
        "xl/styles.xml": _STYLES_XML,
    }


def _build_relationships_xml(part_types: dict[str, str]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{path}"/>'
        for rel_id, (path, part_type) in enumerate(part_types.items(), 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships_xml}</Relationships>'
