"""Column expressions that generate spreadsheet cell XML, so executors can render one workbook in parallel."""

from __future__ import annotations

from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indexes into the workbook's style list. Add ``IN_TOTAL`` to a format's index to get its total-row variant.
TEXT, GROUPED_DIGITS, PERCENT = range(3)
IN_TOTAL, HEADING = 3, 6

_MAX_CELL_LENGTH = 32_767
_ILLEGAL_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_TEXT_CELL_TAGS = '" t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>"
_NUMBER_CELL_TAGS = '"><v>', "</v></c>"


def column_letters(index: int) -> str:
    """Convert a zero-based index to spreadsheet column letters: A for 0, Z for 25, AA for 26."""
    return (column_letters(index // 26 - 1) if index >= 26 else "") + ascii_uppercase[
        index % 26
    ]


def row_xml(row_number: Column, cells: Column, width: int) -> Column:
    """Build row XML from an array of up to ``width`` :func:`text_cell` or :func:`number_cell` results, skipping nulls."""
    letters = F.lit([column_letters(index) for index in range(width)])
    cells_xml = F.transform(
        cells,
        lambda cell, i: F.concat(
            F.lit('<c r="'), letters[i], row_number, F.lit('"'), cell
        ),
    )
    return _wrap_row(row_number, cells_xml)


def cell_template(index: int, style: int) -> tuple[str, str, str]:
    """Return a column's fixed cell XML fragments: before the row number, before the value, and after the value."""
    start, end = _TEXT_CELL_TAGS if style == TEXT else _NUMBER_CELL_TAGS
    return f'<c r="{column_letters(index)}', f'" s="{style}{start}', end


def templated_row_xml(row_number: Column, values: Column, templates: Column) -> Column:
    """Build row XML from arrays of values and :func:`cell_template` results. Checks once per row if escaping is needed."""
    row_text = F.array_join(values, " ")
    escaped = F.transform(values, lambda value: _escape_xml(F.make_valid_utf8(value)))
    sanitized = F.when(
        _needs_sanitizing(row_text) | ~F.is_valid_utf8(row_text), escaped
    ).otherwise(values)
    return _wrap_row(
        row_number,
        F.zip_with(
            sanitized,
            templates,
            lambda value, parts: F.concat(
                parts[0], row_number, parts[1], value, parts[2]
            ),
        ),
    )


def text_cell(text: Column, style: Column) -> Column:
    """Build a text cell, truncated to the cell length limit and never interpreted as a number or formula."""
    start, end = map(F.lit, _TEXT_CELL_TAGS)
    return F.concat(
        F.lit(' s="'), style, start, _escape_xml(F.make_valid_utf8(text)), end
    )


def number_cell(number: Column, style: Column, formula: Column | None = None) -> Column:
    """Build a numeric cell. With a ``formula``, ``number`` is its cached result, shown without recalculation."""
    formula_parts = (
        () if formula is None else (F.lit("<f>"), _escape_xml(formula), F.lit("</f>"))
    )
    return F.concat(
        F.lit(' s="'),
        style,
        F.lit('">'),
        *formula_parts,
        F.lit("<v>"),
        number,
        F.lit("</v></c>"),
    )


def _wrap_row(row_number: Column, cells: Column) -> Column:
    return F.concat(
        F.lit('<row r="'),
        row_number,
        F.lit('">'),
        F.array_join(cells, ""),
        F.lit("</row>"),
    )


def _needs_sanitizing(text: Column) -> Column:
    return (
        text.rlike(f"[&<>\r{_ILLEGAL_XML_CHARS}]")
        | text.contains("_x")
        | (F.octet_length(text) > _MAX_CELL_LENGTH)
    )


def _escape_xml(text: Column) -> Column:
    """Truncate and escape cell text. Illegal XML characters become ``_xHHHH_``, so literal text in that form is escaped too."""
    # Spreadsheets count a character outside the Basic Multilingual Plane as two.
    max_length = _MAX_CELL_LENGTH - F.regexp_count(
        text, F.lit(r"[\x{10000}-\x{10FFFF}]")
    )
    truncated = F.left(text, F.greatest(max_length, F.lit(_MAX_CELL_LENGTH // 2)))
    escaped = F.regexp_replace(truncated, "_(?=x[0-9A-Fa-f]{4})", "_x005F_")
    for character, entity in _XML_ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))

    def escape_illegal_char(segment: Column) -> Column:
        return F.when(
            segment.rlike(_ILLEGAL_XML_CHARS),
            F.format_string("_x%04X_", F.ascii(segment)),
        ).otherwise(segment)

    segments = F.split(escaped, f"(?={_ILLEGAL_XML_CHARS})|(?<={_ILLEGAL_XML_CHARS})")
    return F.when(
        _needs_sanitizing(text),
        F.array_join(F.transform(segments, escape_illegal_char), ""),
    ).otherwise(text)
