"""Tests for reading xlsx files. The sales, sign-in page and corrupt files are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest

from coverledger import schemas
from coverledger.config import DEFAULTS
from coverledger.expected_sql import load_expected_sql
from coverledger.plans.intake import deliveries, queries
from coverledger.sources import folders, workbooks, xlsx
from coverledger.sources.layouts import SALES_LAYOUTS
from coverledger.sources.tables import MissingInputError
from tests.builders import (
    make_dataframe,
    sheet_rows,
    make_sales_grid,
    workbook,
    write_files,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.rough_tables import generate_raw_sale

SIGN_IN_PAGE = b"<!DOCTYPE html><title>Sign in</title>"
MALFORMED_SHEET_XML = '<row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c'
TRAVEL_LAYOUT = next(layout for layout in SALES_LAYOUTS if layout.line == "BHDL")


def make_travel_workbook(*contract_numbers: str) -> bytes:
    return workbook(
        {
            TRAVEL_LAYOUT.sheet: make_sales_grid(
                TRAVEL_LAYOUT, [{"contract_no": number} for number in contract_numbers]
            )
        }
    )


def test_parses_all_cell_types():
    shared_strings = "<si><t> a </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows_xml = """
        <row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c r="D2" t="s"><v>2</v></c></row>
        <row r="3"><c r="A3" s="1"/></row>
        <row r="5"><c s="1"><v>45721.75</v></c><c s="2"><v>1</v></c><c s="3"><v>1.50</v></c></row>
        <row><c><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v>x</v></c><c s="1"><v>1e99</v></c></row>
        <row r="9"><c r="AB9" t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c></row>
    """
    assert list(
        xlsx.Workbook(
            workbook({"other": [["no"]], "tab": rows_xml}, shared_strings)
        ).rows("tab")
    ) == [
        (1, [" a ", None, "rich"]),
        (4, ["2025-03-05", "1899-12-31", "1.50"]),
        (5, ["2", "x", "1e99"]),
        (8, [None] * 27 + ["inline"]),
    ]


def test_supports_1904_date_system():
    content = workbook(
        {"tab": '<row><c s="1"><v>1</v></c></row>'},
        properties='<workbookPr date1904="1"/>',
    )
    assert list(xlsx.Workbook(content).rows("tab")) == [(0, ["1904-01-02"])]


def test_fuzzed_workbooks_raise_only_corrupt_file_errors():
    rng = random.Random(2)
    valid_content = make_travel_workbook("a", "b")
    error_count = 0
    for _ in range(3000):
        content = bytearray(valid_content)
        for _ in range(rng.randint(1, 3)):
            content[rng.randrange(len(content))] = rng.randrange(256)
        try:
            list(xlsx.Workbook(bytes(content)).rows(TRAVEL_LAYOUT.sheet))
        except xlsx.CORRUPT_FILE_ERRORS:
            error_count += 1
    assert error_count > 1000


def test_flags_corrupt_files_and_sheets_in_directory(spark, tmp_path):
    valid_file = workbook(
        {
            "one": [[None, "x"], [], [7, date(2026, 3, 1)]],
            "two": MALFORMED_SHEET_XML,
            "notes": [["skipped"]],
        }
    )
    for name, content in {
        "good": valid_file,
        "cut": valid_file[:-40],
        "page": SIGN_IN_PAGE,
        "a 1%+": b"",
    }.items():
        (tmp_path / f"{name}.xlsx").write_bytes(content)
    (tmp_path / "readme.txt").write_text("not a workbook")
    files_df = folders.read_workbook_folder(spark, str(tmp_path))
    cells = workbooks.explode_grid_cells(
        workbooks.read_grids(files_df, ["one", "two", "absent"])
    ).collect()
    assert sorted((row.path.rpartition("/")[2], *row[1:]) for row in cells) == [
        ("a 1%+.xlsx", "", -1, -1, None, "bad_file"),
        ("cut.xlsx", "", -1, -1, None, "bad_file"),
        ("good.xlsx", "one", 0, 1, "x", "ok"),
        ("good.xlsx", "one", 2, 0, "7", "ok"),
        ("good.xlsx", "one", 2, 1, "2026-03-01", "ok"),
        ("good.xlsx", "two", -1, -1, None, "bad_tab"),
        ("page.xlsx", "", -1, -1, None, "bad_file"),
    ]


def test_selects_first_readable_file_by_priority(spark, tmp_path):
    two_sheet_file = workbook({"a": MALFORMED_SHEET_XML, "b": []})
    files = [
        *(
            ("1a", 1, 1, None),
            ("1b", 1, 2, b""),
            ("1d", 1, 3, make_travel_workbook()),
            ("1c", 1, 3, two_sheet_file),
        ),
        *(
            ("1e", 1, 4, None),
            ("2a", 2, 1, SIGN_IN_PAGE),
            ("2b", 2, 2, two_sheet_file[:200]),
            ("3a", 3, 5, make_travel_workbook()),
        ),
    ]
    selected_df = deliveries.select_source_files(
        make_dataframe(spark, schemas.WORKBOOK_FILES, files), str(tmp_path)
    )
    assert sorted(selected_df.collect()) == [
        (1, "1c", 3, 2, 2, 1),
        (2, None, None, None, 2, 1),
        (3, "3a", 5, 1, 0, 5),
    ]
    assert spark.read.parquet(f"{tmp_path}/missing_inputs").collect() == [(2, 2)]
    failures = dict(
        spark.read.parquet(f"{tmp_path}/failed_files")
        .select("path", "problem")
        .collect()
    )
    assert failures == {
        "1a": "not_found",
        "1b": "empty_file",
        "2a": "bad_file",
        "2b": "bad_file",
    }


def test_directory_scan_includes_empty_files_and_duplicate_filenames(spark, tmp_path):
    online = {
        "north/sales": make_travel_workbook("n1", "n2"),
        "south/sales": make_travel_workbook("s1"),
        "west": b"",
        "a+b 1%": b"",
    }
    mirror = {
        "north/sales": make_travel_workbook("older"),
        "east": make_travel_workbook("e1"),
        "a+b 1%": make_travel_workbook("a1"),
    }
    for dir_name, files in (("on line", online), ("mirror", mirror)):
        write_files(
            tmp_path / dir_name,
            {f"{name}.xlsx": content for name, content in files.items()},
        )
    locations = [f"{tmp_path}/on line/", f"{tmp_path}/gone", f"file:{tmp_path}/mirror"]
    sales_df = queries.load_workbook_sales(
        spark, "", output_dir=f"{tmp_path}/out", locations=locations
    )
    assert sorted(row.contract_no for row in sales_df.collect()) == [
        "a1",
        "e1",
        "n1",
        "n2",
        "s1",
    ]

    missing_df = spark.read.parquet(f"{tmp_path}/out/findings/*/missing_inputs")
    failed_df = (
        spark.read.parquet(f"{tmp_path}/out/findings/*/failed_files")
        .join(missing_df, "book_id")
        .sort("priority")
    )
    assert [(row.path.split("/")[-2:], row.problem) for row in failed_df.collect()] == [
        (["on line", "west.xlsx"], "empty_file"),
        (["gone", "west.xlsx"], "not_found"),
        (["mirror", "west.xlsx"], "not_found"),
    ]


def test_file_locations_are_fallbacks_for_one_workbook_and_at_least_one_must_exist(
    spark, tmp_path
):
    write_files(tmp_path, {"new.xlsx": b"", "old.XLSX": make_travel_workbook()})
    files_df = folders.read_deliveries(
        spark, [f"{tmp_path}/{name}" for name in ("lost.xlsx", "new.xlsx", "old.XLSX")]
    )
    assert deliveries.select_source_files(files_df, f"{tmp_path}/out").select(
        "priority", "failed_before"
    ).collect() == [(3, 2)]
    with pytest.raises(MissingInputError, match="no workbooks found"):
        folders.read_deliveries(spark, [f"{tmp_path}/gone"])


def test_large_truncated_sheet_yields_no_partial_results(spark):
    rows_xml = "".join(f"<row><c><v>{i}</v></c></row>" for i in range(12_000))
    files_df = make_dataframe(
        spark,
        schemas.WORKBOOK_FILES,
        [
            (
                "book",
                1,
                1,
                workbook({"whole": rows_xml, "cut": rows_xml + MALFORMED_SHEET_XML}),
            )
        ],
    )
    counts_df = (
        workbooks.read_grids(files_df, ["whole", "cut"])
        .groupBy("sheet", "status")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        ("cut", "bad_tab", 1),
        ("whole", "ok", 12_000),
    ]


def test_workbook_sales_match_fetched_sheet_sales(spark, tmp_path):
    rng = random.Random(1)
    files = []
    fetched_rows = []
    for book_id in range(3):
        sheets = {}
        for layout in SALES_LAYOUTS:
            grid = make_sales_grid(layout, [generate_raw_sale(rng) for _ in range(8)])
            grid[0] = grid[0][: -1 if book_id == 2 else None]
            sheets[layout.in_workbooks().sheet] = grid
            fetched_rows += sheet_rows(
                book_id, layout.sheet, datetime(2026, 3, 16), grid
            )
        for priority, content in enumerate(
            [SIGN_IN_PAGE, workbook(sheets), make_travel_workbook("older")], start=1
        ):
            files.append(
                dict(
                    zip(
                        schemas.WORKBOOK_FILES,
                        (f"{priority}/{book_id}", book_id, priority, content),
                    )
                )
            )
    data_dir = write_tables(tmp_path, workbook_files=files, sheet_rows=fetched_rows)

    sales_df = queries.load_workbook_sales(spark, data_dir)
    assert dict(sales_df.dtypes) == deliveries.WORKBOOK_SALES
    _, expected = run_sql(
        data_dir, f"SELECT * EXCLUDE sheet FROM ({load_expected_sql('clean_sales')})"
    )
    assert_same_rows(
        sales_df.filter("path LIKE '2/%'").drop("path", "sheet").collect(), expected
    )
    assert sales_df.count() == len(expected) > 100


def test_reloading_a_workbook_replaces_its_rows(spark, tmp_path):
    def load(contents: dict) -> list:
        files = [
            (f"book{book_id}", book_id, 1, content)
            for book_id, content in contents.items()
        ]
        sales = deliveries.load_workbook_sales(
            make_dataframe(spark, schemas.WORKBOOK_FILES, files),
            str(tmp_path),
            DEFAULTS,
        )
        return sorted(sales.rows.select("book_id", "contract_no").collect())

    load(
        {
            1: make_travel_workbook("a", "b"),
            2: make_travel_workbook("c"),
            3: make_travel_workbook("d"),
            4: make_travel_workbook("e"),
        }
    )
    updated_contents = {
        1: make_travel_workbook("f"),
        2: workbook({TRAVEL_LAYOUT.sheet: MALFORMED_SHEET_XML}),
        3: None,
    }
    assert load(updated_contents) == [(1, "f"), (3, "d"), (4, "e")]
    assert spark.read.parquet(f"{tmp_path}/findings/load=1/broken_tabs").collect() == [
        (2, "book2", TRAVEL_LAYOUT.sheet)
    ]


def test_selected_sample_workbooks_are_all_readable(spark, sample_dir):
    status_counts = (
        queries.read_workbooks(spark, sample_dir)
        .groupBy("path", "status")
        .count()
        .collect()
    )
    unreadable_paths = {row.path for row in status_counts if row.status == "bad_file"}
    selected_paths = {
        row.path for row in queries.first_available_source(spark, sample_dir).collect()
    } - {None}
    assert selected_paths and not selected_paths & unreadable_paths
    assert selected_paths <= {row.path for row in status_counts if row.status == "ok"}
