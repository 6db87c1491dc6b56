"""Tests for reading staff lists and rate cards from workbooks. All people, invalid cells and corrupt files are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import groupby
from operator import itemgetter

from coverledger import schemas
from coverledger.config import DEFAULTS
from coverledger.functions.numbers import parse_decimal, parse_integer
from coverledger.plans.intake import lists
from coverledger.plans.publishing.queries import workbook_report_run
from coverledger.sources import xlsx
from tests.builders import make_dataframe, make_grid_with_header, workbook
from tests.test_workbooks import MALFORMED_SHEET_XML, SIGN_IN_PAGE


def reference_parse_number(text: str | None) -> tuple[Decimal | None, int | None]:
    """Parse the text as both a decimal rate and an integer, using None where it is invalid."""
    if not (
        match := re.fullmatch(
            r"(-?[0-9]+(?:[.,][0-9]+)?(?:[eE][-+]?[0-9]+)?)( *%)?", text or ""
        )
    ):
        return None, None
    with localcontext(prec=500):
        value = Decimal(match[1].replace(",", ".")) / (100 if match[2] else 1)
        rate = (
            value.quantize(Decimal("1e-6"), ROUND_HALF_UP)
            if abs(value) < Decimal("999.9999995")
            else None
        )
        return rate, (
            int(value)
            if not match[2] and -(2**31) <= value < 2**31 and value == int(value)
            else None
        )


def reference_rows(
    files: list[dict], tab: str, headings: list[str], num_optional: int
) -> list[tuple]:
    """Return each book's rows from the first priority level whose files are all readable.

    The last ``num_optional`` headings may be absent.
    """

    def parse_file(file: dict) -> list[tuple]:
        (header_index, header), *rows = xlsx.Workbook(file["content"]).rows(tab)
        if header_index or set(headings[: len(headings) - num_optional]) - set(header):
            raise ValueError("a heading is missing")
        records = [
            (index, dict(reversed(list(zip(header, cells + [None] * len(header))))))
            for index, cells in rows
        ]
        fields = [(index, [*map(row.get, headings)]) for index, row in records]
        return [
            (file["book_id"], file["path"], index, *values)
            for index, values in fields
            if any(values)
        ]

    rows_by_book: dict[int, list] = {}
    source_key = itemgetter("book_id", "priority")
    for (book_id, _), source_files in groupby(
        sorted(files, key=source_key), source_key
    ):
        try:
            rows_by_book.setdefault(
                book_id, [row for file in source_files for row in parse_file(file)]
            )
        except xlsx.CORRUPT_FILE_ERRORS:
            continue
    return [row for rows in rows_by_book.values() for row in rows]


def test_number_parsing_matches_reference(spark):
    rng = random.Random(0)
    parts = (
        ["", "-", "+"],
        ["", "0", "1", "999", "2147483648", "0" * 50 + "7"],
        ["", ".", ",5", ".0000005", ".99999951"],
        ["", "0" * 45, "4" + "9" * 45],
        ["", "e", "E-2", "e+3", "E60", "E-60"],
        ["", "", "%", "  %", " ", "%%", "\n"],
    )
    texts = {"".join(map(rng.choice, parts)) for _ in range(6000)} | {
        None,
        "7.0000000000000007E-2",
        "١",
        "NaN",
    }
    extreme_exponents = {
        f"1E-{'9' * 20}": (0, None),
        f"0E{'9' * 20}": (0, 0),
        f"1E{'9' * 20}": (None, None),
    }
    cells_df = make_dataframe(
        spark, {"cell": "string"}, zip([*texts, *extreme_exponents])
    )
    rows = cells_df.select(
        "cell", parse_decimal("cell", "decimal(9,6)"), parse_integer("cell")
    ).collect()
    assert {row[0]: row[1:] for row in rows} == {
        text: reference_parse_number(text) for text in texts
    } | extreme_exponents


def test_reads_each_book_from_first_source_with_all_files_valid(spark, tmp_path):
    def make_staff_workbook(*codes: str) -> bytes:
        grid = [["x", "Code", "Code"], ["note"], *(["-", code, "8"] for code in codes)]
        return workbook({"other": MALFORMED_SHEET_XML, "people": grid})

    files = [("1a", 1, 1, make_staff_workbook("new")), ("1b", 1, 1, b"")]
    files += [
        ("1c", 1, 2, make_staff_workbook("007", "007")),
        ("1d", 1, 2, make_staff_workbook(" nan")),
    ]
    files += [
        ("1e", 1, 3, SIGN_IN_PAGE),
        ("2a", 2, 1, None),
        ("2b", 2, 2, workbook({"people": MALFORMED_SHEET_XML})),
    ]
    files += [
        ("2c", 2, 3, workbook({"renamed": [["Code"]]})),
        ("2d", 2, 4, workbook({"people": [[], ["Code"]]})),
    ]
    files += [
        ("3a", 3, 1, workbook({"people": [["Code"]]})),
        ("3b", 3, 2, make_staff_workbook("older")),
    ]
    headings = {"code": "Code", "phone": "Phone"}
    files_df = make_dataframe(spark, schemas.WORKBOOK_FILES, files)
    rows = lists.read_sheet_table(
        files_df, "people", headings, str(tmp_path), ["phone"]
    ).rows.collect()
    assert sorted(rows) == [
        (1, "1c", 2, "007", None),
        (1, "1c", 3, "007", None),
        (1, "1d", 2, " nan", None),
    ]
    assert sorted(
        row.path for row in spark.read.parquet(f"{tmp_path}/files_used").collect()
    ) == ["1c", "1d", "3a"]
    assert spark.read.parquet(f"{tmp_path}/missing_inputs").collect() == [(2, 4)]
    assert dict(
        spark.read.parquet(f"{tmp_path}/failed_files")
        .select("path", "problem")
        .collect()
    ) == {
        "1b": "empty_file",
        "2a": "not_found",
        "2b": "bad_tab",
        "2c": "missing_tab",
        "2d": "missing_headings: Code",
    }


def test_bad_rate_cells_become_null_and_are_quarantined(spark, tmp_path):
    valid_row = {
        "provider": " A ",
        "valid_from": "\xa02026-3-1 00:00:00",
        "valid_to": date(2026, 4, 1),
        "contest": "1.0",
    }
    valid_row |= {"bonus_rate": "10 %", "sm_or_rate": "0,05", "sd_or_rate": " "}
    invalid_row = {
        "valid_from": "01/03/2026",
        "valid_to": "2026-02-30",
        "bonus_rate": " ten ",
        "contest": "100%",
    }
    content = workbook(
        {
            DEFAULTS.rates_tab: make_grid_with_header(
                lists.RATE_HEADINGS, [valid_row, invalid_row]
            )
        }
    )
    files_df = make_dataframe(spark, schemas.WORKBOOK_FILES, [("card", 1, 1, content)])
    rate_card = lists.read_rate_cards(files_df, str(tmp_path), DEFAULTS)
    assert [row[3:] for row in sorted(rate_card.rows.collect())] == [
        (
            " A ",
            None,
            date(2026, 3, 1),
            date(2026, 4, 1),
            Decimal("0.1"),
            Decimal("0.05"),
            None,
            None,
            None,
            1,
            "",
        ),
        (*[None] * 10, "bonus_rate,contest,valid_from,valid_to"),
    ]
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert sorted(quarantined) == [
        (1, "card", 2, *cell) for cell in sorted(invalid_row.items())
    ]
