"""Write tables as xlsx workbooks, with one workbook per recipient (``reader``) and one sheet per table.

Row numbering, sheet assignment, aggregation and XML rendering all run without moving a recipient's rows into one
partition. Only zipping requires that, since a file has a single writer; that task streams its rows. When read
back, large files are split into chunks so that they can be decoded in parallel.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.functions import cells
from coverledger.functions.columns import null_to_blank, null_to_zero
from coverledger.functions.text import (
    INVALID_TAB_NAME_CHARS,
    MAX_TAB_NAME_LENGTH,
    fold_accents,
)
from coverledger.operators.running import bucket_by_value, with_bucketed_row_number
from coverledger.operators.summaries import zero_fill
from coverledger.session import get_shuffle_partitions
from coverledger.sources import xlsx, xlsx_package
from coverledger.sources.storage import exists, get_qualified_uri, materialize

# The xlsx row limit, minus the header and total rows.
MAX_ROWS_PER_SHEET = (1 << 20) - 2

# Bytes of XML decoded per chunk when files are read back: a few thousand rows.
CHUNK_SIZE_BYTES = 2 << 20

_WIDTH_SAMPLE = 50
_WIDTH_MARGIN = 4
_NARROWEST = 12
_WIDEST = 40
_MAX_FILE_STEM_LENGTH = 60
_SHEET_XML_PREFIX = (
    f'<worksheet xmlns="{xlsx_package.SPREADSHEET_NS}"><sheetViews><sheetView workbookViewId="0">'
    '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/></sheetView></sheetViews>'
    "<cols>%s</cols><sheetData>%s"
)
_SHEET_XML_SUFFIX = '%s</sheetData><autoFilter ref="A1:%s%s"/></worksheet>'

cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(xlsx_package)


@dataclass(frozen=True)
class SheetSpec:
    """A table's sheet layout: its column ``headings``, the ``measures`` to sum, and the ``ratios`` between measures.

    All other columns are formatted as text. The total row's label goes in ``label_column``.
    """

    name: str
    headings: Mapping[str, str]
    measures: Sequence[str]
    ratios: Mapping[str, tuple[str, str]]
    label_column: str
    total_label: str

    def place(self, column: str) -> int:
        """Return the zero-based index of ``column``."""
        return list(self.headings).index(column)

    def style(self, column: str) -> int:
        """Return the cell style for ``column``."""
        if column in self.measures:
            return cells.GROUPED_DIGITS
        return cells.PERCENT if column in self.ratios else cells.TEXT


class WorkbookManifest(NamedTuple):
    """Written workbooks. ``sheets`` has one row per sheet: ``reader``, ``file``, ``sheet``, ``table`` and ``rows``."""

    folder: str
    tabs: Sequence[SheetSpec]
    sheets: DataFrame


def materialize_sheet_rows(
    sorted_df: DataFrame, spec: SheetSpec, recipient: Column
) -> DataFrame:
    """Materialize a sorted table as ``cells`` arrays, with each row's recipient (``reader``) and sort key (``place``)."""
    cell_exprs = (
        (
            f"string(coalesce(`{name}`, 0))"
            if name in spec.measures
            else f"string(`{name}`)"
        )
        for name in spec.headings
    )
    values = F.expr(f"array({', '.join(cell_exprs)}) AS cells")
    return materialize(
        sorted_df.select(
            recipient.alias("reader"),
            F.monotonically_increasing_id().alias("place"),
            values,
        )
    )


def write_workbooks(
    tables: Sequence[tuple[SheetSpec, DataFrame]],
    folder: str,
    capacity: int = MAX_ROWS_PER_SHEET,
) -> WorkbookManifest:
    """Write one workbook per recipient in the :func:`materialize_sheet_rows` outputs. ``folder`` must not exist.

    Each workbook has a sheet per table, with a frozen header and an autofilter. Non-empty sheets end in a total row
    whose formulas respect the filter. Rows beyond ``capacity`` overflow into further sheets, each with its own total.
    """
    specs = [spec for spec, _ in tables]
    spark = tables[0][1].sparkSession
    _validate_sheet_names([spec.name for spec in specs])
    if exists(spark, folder):
        raise FileExistsError(folder)
    combined_df = reduce(
        DataFrame.union,
        (df.withColumn("table", F.lit(idx)) for idx, (_, df) in enumerate(tables)),
    )
    numbered_df = with_bucketed_row_number(
        bucket_by_value(combined_df, "place"),
        "position",
        ["place"],
        within=["reader", "table"],
    )
    paginated_df = numbered_df.selectExpr(
        "reader",
        "table",
        "cells",
        f"(position - 1) div {capacity} AS part",
        f"(position - 1) % {capacity} + 2 AS line",
    )
    rows_df = materialize(paginated_df.withColumn("xml", _build_data_row_xml(specs)))
    sheets_df = materialize(_build_sheet_metadata(rows_df, specs))

    sheet_keys = ("reader", "table", "part")
    envelope_expr = "stack(2, 1L, opening, rows + 2, closing) AS (line, xml)"
    envelope_df = sheets_df.selectExpr(
        *sheet_keys, "file", "sheet", "bytes", envelope_expr
    )
    fragments_df = envelope_df.unionByName(
        rows_df.drop("cells"), allowMissingColumns=True
    ).repartition(get_shuffle_partitions(spark), "reader")
    _write_xlsx_files(
        fragments_df.sortWithinPartitions(*sheet_keys, "line"),
        get_qualified_uri(spark, folder),
    )
    return WorkbookManifest(
        folder, specs, sheets_df.select("reader", "file", "sheet", "table", "rows")
    )


def read_workbook_chunks(
    manifest: WorkbookManifest, size: int = CHUNK_SIZE_BYTES
) -> DataFrame:
    """Split every written ``file`` into small workbooks, each with a ``path`` and ``content``, and repartition them.

    Tasks open the files directly and stream the large ones. A corrupt file ends in a chunk with no content.
    """
    spark = manifest.sheets.sparkSession
    base_uri = get_qualified_uri(spark, manifest.folder)
    num_partitions = get_shuffle_partitions(spark)
    arrow_schema = pa.schema(
        {"file": pa.string(), "path": pa.string(), "content": pa.binary()}
    )

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_dir = FileSystem.from_uri(base_uri)
        for file in (name for batch in batches for name in batch["file"].to_pylist()):
            with fs.open_input_file(f"{base_dir}/{file}") as stream:
                for chunk_idx, content in enumerate(
                    xlsx_package.split_package(stream, size)
                ):
                    yield pa.record_batch(
                        [[file], [f"{file}/{chunk_idx}"], [content]], arrow_schema
                    )

    files_df = (
        manifest.sheets.select("file").repartition(num_partitions, "file").distinct()
    )
    return files_df.mapInArrow(
        split_files, "file string, path string, content binary"
    ).repartition(num_partitions, "path")


def _validate_sheet_names(names: Sequence[str]) -> None:
    invalid_names = [
        name
        for name in names
        if len(name) > MAX_TAB_NAME_LENGTH or set(name) & {*INVALID_TAB_NAME_CHARS, "'"}
    ]
    if invalid_names or len({name.lower() for name in names}) < len(names):
        raise ValueError(
            f"a workbook cannot have these tab names: {', '.join(invalid_names or names)}"
        )


def _lookup_by_table(values: list, element_type: str) -> Column:
    """Look up the row's ``table`` index in ``values``, which has one entry per table."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")[
        F.col("table")
    ]


def _columns(specs: Sequence[SheetSpec]) -> Column:
    """Return column metadata for the row's table. ``above`` and ``below`` index a ratio's numerator and denominator."""

    def describe_column(spec: SheetSpec, name: str) -> dict:
        return {
            "letters": cells.column_letters(spec.place(name)),
            "heading": spec.headings[name],
            "style": spec.style(name),
            "label": spec.total_label if name == spec.label_column else "",
            **dict(zip(("above", "below"), map(spec.place, spec.ratios.get(name, ())))),
        }

    metadata_type = "array<struct<letters: string, heading: string, style: int, label: string, above: int, below: int>>"
    return _lookup_by_table(
        [[describe_column(spec, name) for name in spec.headings] for spec in specs],
        metadata_type,
    )


def _build_row_xml(
    specs: Sequence[SheetSpec], row_number: Column, rendered_cells: Column
) -> Column:
    return cells.row_xml(
        row_number, rendered_cells, max(len(spec.headings) for spec in specs)
    )


def _build_data_row_xml(specs: Sequence[SheetSpec]) -> Column:
    templates = [
        [
            cells.cell_template(col_idx, spec.style(name))
            for col_idx, name in enumerate(spec.headings)
        ]
        for spec in specs
    ]
    return cells.templated_row_xml(
        F.col("line"),
        F.col("cells"),
        _lookup_by_table(templates, "array<array<string>>"),
    )


def _build_total_row_xml(specs: Sequence[SheetSpec]) -> Column:
    columns = F.col("columns")
    sums = F.col("sums")
    row_number = F.col("rows") + 2

    def build_total_cell(column: Column, col_idx: Column) -> Column:
        style = column["style"]
        operand_indexes = (column["above"], column["below"])
        subtotal_formula = F.format_string(
            "SUBTOTAL(9,%1$s2:%1$s%2$s)", column["letters"], row_number - 1
        )
        operand_refs = (
            F.concat(columns[idx]["letters"], row_number) for idx in operand_indexes
        )
        ratio_formula = F.format_string("IF(%2$s>0,%1$s/%2$s,0)", *operand_refs)
        numerator, denominator = (sums[idx].cast("double") for idx in operand_indexes)
        ratio = F.when(denominator > 0, numerator / denominator).otherwise(0)
        return (
            F.when(
                style == cells.GROUPED_DIGITS,
                cells.number_cell(
                    sums[col_idx], style + cells.IN_TOTAL, subtotal_formula
                ),
            )
            .when(
                style == cells.PERCENT,
                cells.number_cell(ratio, style + cells.IN_TOTAL, ratio_formula),
            )
            .otherwise(cells.text_cell(column["label"], style + cells.IN_TOTAL))
        )

    return F.when(
        F.col("rows") > 0,
        _build_row_xml(specs, row_number, F.transform(columns, build_total_cell)),
    )


def _build_sheet_metadata(rows_df: DataFrame, specs: Sequence[SheetSpec]) -> DataFrame:
    """Return one row per sheet, including empty ones, with its file and sheet names and the XML around its data rows."""
    sheet_keys = ["reader", "table", "part"]
    is_sampled = F.col("line") <= _WIDTH_SAMPLE + 1
    is_measure = _columns(specs)[F.col("at")]["style"] == cells.GROUPED_DIGITS
    values_df = rows_df.select(
        *sheet_keys, "line", F.posexplode("cells").alias("at", "value")
    ).filter(is_sampled | is_measure)
    column_stats_df = values_df.groupBy(*sheet_keys, "at").agg(
        F.sum(F.when(is_measure, F.col("value")).cast("decimal(38,6)")).alias("sum"),
        F.max(F.when(is_sampled, F.length("value"))).alias("length"),
    )
    sheet_stats_df = column_stats_df.groupBy(*sheet_keys).agg(
        F.sort_array(F.collect_list(F.struct("at", "sum", "length"))).alias("of")
    )
    sizes_df = rows_df.groupBy(*sheet_keys).agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("xml")).alias("bytes")
    )
    all_sheets_df = (
        rows_df.select("reader")
        .distinct()
        .withColumn("table", F.explode(F.lit(list(range(len(specs))))))
    )
    filled_df = zero_fill(
        all_sheets_df.join(
            sizes_df.join(sheet_stats_df, sheet_keys), sheet_keys[:2], "left"
        ),
        ["part", "rows", "bytes"],
    )
    sheets_df = filled_df.withColumns(
        {"columns": _columns(specs), "sums": F.col("of.sum")}
    )

    def build_column_width_xml(column: Column, col_idx: Column) -> Column:
        required_width = (
            F.greatest(F.length(column["heading"]), F.col("of.length")[col_idx])
            + _WIDTH_MARGIN
        )
        width = F.least(F.greatest(required_width, F.lit(_NARROWEST)), F.lit(_WIDEST))
        return F.format_string(
            '<col min="%1$s" max="%1$s" width="%2$s" customWidth="1"/>',
            col_idx + 1,
            width,
        )

    header_cells = F.transform(
        "columns",
        lambda column: cells.text_cell(column["heading"], F.lit(cells.HEADING)),
    )
    widths_xml = F.array_join(F.transform("columns", build_column_width_xml), "")
    last_col_letters = F.element_at("columns", -1)["letters"]
    suffix = null_to_blank(
        F.when(F.col("part") > 0, F.format_string(" (%s)", F.col("part") + 1))
    )
    base_name = F.left(
        _lookup_by_table([spec.name for spec in specs], "string"),
        MAX_TAB_NAME_LENGTH - F.length(suffix),
    )
    return sheets_df.select(
        *(*sheet_keys, "rows", "bytes"),
        _build_file_name("reader").alias("file"),
        F.concat(base_name, suffix).alias("sheet"),
        F.format_string(
            _SHEET_XML_PREFIX, widths_xml, _build_row_xml(specs, F.lit(1), header_cells)
        ).alias("opening"),
        F.format_string(
            _SHEET_XML_SUFFIX,
            null_to_blank(_build_total_row_xml(specs)),
            last_col_letters,
            F.col("rows") + 1,
        ).alias("closing"),
    )


def _build_file_name(recipient_col: str) -> Column:
    """Build a file name from an ASCII slug of the recipient, plus a hash to distinguish names with the same slug."""
    slug = F.regexp_replace(
        F.translate(fold_accents(recipient_col), "Đđ", "Dd"), "[^A-Za-z0-9]+", "-"
    )
    stem = F.concat_ws(
        "-",
        F.left(slug, F.lit(_MAX_FILE_STEM_LENGTH)),
        F.left(F.sha2(recipient_col, 256), F.lit(20)),
    )
    return F.concat(F.ltrim(stem, F.lit("-")), F.lit(".xlsx"))


def _write_xlsx_files(fragments_df: DataFrame, output_uri: str) -> None:
    """Write each workbook to a temporary file and rename it when complete, so task retries expose no partial files."""

    def iter_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, tuple[str, int], bytes]]:
        """Yield each XML fragment with its file and sheet, forward-filled from the sheet's first fragment."""
        for batch in batches:
            for file, sheet, size, xml in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if file:
                    current_sheet = file, (sheet, size)
                yield *current_sheet, xml

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, output_dir = FileSystem.from_uri(output_uri)
        for file, file_fragments in groupby(iter_fragments(batches), itemgetter(0)):
            fs.create_dir(output_dir)
            temp_path = f"{output_dir}/.{uuid.uuid4().hex}.part"
            with fs.open_output_stream(temp_path) as stream:
                sheets = (
                    (*sheet, map(itemgetter(2), fragments))
                    for sheet, fragments in groupby(file_fragments, itemgetter(1))
                )
                xlsx_package.write_package(stream, sheets)
            fs.move(temp_path, f"{output_dir}/{file}")
            yield pa.record_batch({"file": [file]})

    written_df = fragments_df.selectExpr(
        "file", "sheet", "bytes", "binary(xml)"
    ).mapInArrow(write_partition, "file string")
    written_df.write.format("noop").mode("append").save()
