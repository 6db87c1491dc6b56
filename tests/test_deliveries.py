"""Test how delivered files are grouped into books and inventoried. People, sales and corrupt files are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from coverledger.cli import main
from coverledger.plans.intake import lists, queries
from coverledger.plans.intake.inventory import run_inventory_check
from coverledger.plans.publishing.queries import workbook_report_run
from coverledger.schemas import SchemaError
from coverledger.sources.folders import MANIFEST, read_deliveries, read_manifest
from tests import scenario
from tests.builders import (
    make_dataframe,
    make_grid_with_header,
    make_sales_grid,
    workbook,
    write_files,
)
from tests.scenario import CAR_LAYOUT, RATE, SALES, SETTINGS
from tests.test_workbooks import SIGN_IN_PAGE, make_travel_workbook

RATE_CARD_WORKBOOK = workbook(
    {SETTINGS.rates_tab: make_grid_with_header(lists.RATE_HEADINGS, [RATE])}
)


def make_staff_workbook(*people: str | dict) -> bytes:
    rows = [
        {"agent_code": person} if isinstance(person, str) else person
        for person in people
    ]
    return workbook(
        {SETTINGS.staff_tab: make_grid_with_header(lists.STAFF_HEADINGS, rows)}
    )


def read_quality_issues(
    spark, folder: Path | str, root: Path, *columns: str
) -> list[tuple]:
    rows = spark.read.parquet(str(folder)).select("path", *columns).collect()
    return sorted((row.path.removeprefix(f"{root}/"), *row[1:]) for row in rows)


STAFF_LIST_CASES = {
    "a renamed fallback is not needed": (
        {
            "today/staff_v2.xlsx": make_staff_workbook("new"),
            "backup/staff.xlsx": make_staff_workbook("old"),
        },
        None,
        ["new"],
    ),
    "a renamed fallback stands in": (
        {
            "today/staff_v2.xlsx": SIGN_IN_PAGE,
            "backup/_staff 16:11.xlsx": make_staff_workbook("old"),
        },
        None,
        ["old"],
    ),
    "one empty part sends the whole list to the fallback": (
        {"today/1.xlsx": make_staff_workbook("new a"), "today/2.xlsx": b""}
        | {
            "backup/1.xlsx": make_staff_workbook("old a"),
            "backup/2.xlsx": make_staff_workbook("old b"),
        },
        None,
        ["old a", "old b"],
    ),
    "each subfolder falls back by itself, and lock files are no parts": (
        {
            "today/north/a.xlsx": make_staff_workbook("new n"),
            "today/north/~$a.xlsx": b"lock",
            "today/south/a.xlsx": b"",
        }
        | {
            "backup/north/b.xlsx": make_staff_workbook("old n"),
            "backup/south/b.xlsx": make_staff_workbook("old s"),
        },
        None,
        ["new n", "old s"],
    ),
    "a whole location is one list": (
        {
            "today/03-16/a.xlsx": make_staff_workbook("new"),
            "backup/03-15/a.xlsx": make_staff_workbook("old"),
        },
        "location",
        ["new"],
    ),
    "a pattern names the list": (
        {
            "today/north_1.xlsx": make_staff_workbook("new n"),
            "today/south_1.xlsx": make_staff_workbook("new s"),
        }
        | {"today/south_2.xlsx": b"", "today/draft.xlsx": make_staff_workbook("draft")}
        | {
            "backup/Copy of north.xlsx": make_staff_workbook("old n"),
            "backup/x/south.xlsx": make_staff_workbook("old s"),
        },
        "(north|south)",
        ["new n", "old s"],
    ),
}


@pytest.mark.parametrize("case", STAFF_LIST_CASES)
def test_each_staff_member_is_loaded_once(spark, tmp_path, case):
    files, identity, expected = STAFF_LIST_CASES[case]
    write_files(tmp_path, files)
    locations = [f"{tmp_path}/today", f"{tmp_path}/backup"]
    staff_df = queries.read_staff_workbook(
        spark, "", locations=locations, identity=identity
    )
    assert sorted(row.agent_code for row in staff_df.collect()) == expected


def test_skipped_workbooks_are_reported(spark, tmp_path):
    names = [
        "_north.xlsx",
        "[2026]/{a}*.xlsx",
        ".north.xlsx",
        "~$north.xlsx",
        "_old/north.xlsx",
        "notes.txt",
    ]
    write_files(tmp_path / "in", {name: make_travel_workbook(name) for name in names})
    sales_df = queries.load_workbook_sales(
        spark, "", output_dir=f"{tmp_path}/out", locations=[f"{tmp_path}/in"]
    )
    assert {row.contract_no for row in sales_df.collect()} == set(names[:2])
    assert read_quality_issues(
        spark, f"{tmp_path}/out/findings/*/unlisted_files", tmp_path / "in"
    ) == sorted(zip(names[2:5]))


def test_renamed_copies_are_not_double_counted(spark, tmp_path):
    staff_rows = scenario.make_raw_staff_rows()
    book = workbook({CAR_LAYOUT.sheet: make_sales_grid(CAR_LAYOUT, SALES)})
    write_files(
        tmp_path / "books", {"1/hanoi 16-03.xlsx": book, "2/hanoi 15-03.xlsx": book}
    )
    staff_files = {
        "1/a.xlsx": make_staff_workbook(*staff_rows[:2]),
        "1/b.xlsx": b"",
        "2/all staff.xlsx": make_staff_workbook(*staff_rows),
    }
    write_files(tmp_path / "staff", staff_files)
    write_files(
        tmp_path / "rates",
        {
            "1/Copy of rates.xlsx": RATE_CARD_WORKBOOK,
            "2/rates.xlsx": RATE_CARD_WORKBOOK,
        },
    )
    locations = {
        name: [f"{tmp_path}/{name}/1", f"{tmp_path}/{name}/2"]
        for name in ("books", "staff", "rates")
    }
    totals_df = workbook_report_run(
        spark, "", settings=SETTINGS, identities={"sales": r"(\w+) "}, **locations
    )
    totals = {row[:2]: row[2:] for row in totals_df.collect()}
    assert totals["director_tracker", "amount"] == (1, 3_300_000)
    assert totals["director_tracker", "ag_bonus"] == (1, 300_000)
    assert [totals[name, "rows"][0] for name in ("sales", "roster", "rates")] == [
        4,
        4,
        1,
    ]
    assert [
        totals[name, "fallback_books"][0] for name in ("sales", "roster", "rates")
    ] == [0, 1, 0]


def test_inventory_reports_all_listed_and_unlisted_files(spark, tmp_path):
    listed_files = [
        ("sales", 1, 1, "a.xlsx", b"", "broken", False, 2, 0),
        (
            "sales",
            1,
            2,
            ".kept/copy.bin",
            make_travel_workbook("x", "y"),
            "ok",
            True,
            2,
            2,
        ),
        ("sales", 2, 1, "b.xlsx", make_travel_workbook(), "ok", True, 1, 0),
        ("sales", 2, 2, "a.xlsx", SIGN_IN_PAGE, "broken", False, 1, 0),
        ("sales", 3, 1, "c.xlsx", None, "absent", False, None, 0),
        ("roster", 1, 1, "first.xlsx", make_staff_workbook("new"), "ok", False, 2, 0),
        ("roster", 1, 1, "second.xlsx", None, "absent", False, 2, 0),
        (
            "roster",
            1,
            2,
            "whole.xlsx",
            make_staff_workbook("a", "b", "b"),
            "ok",
            True,
            2,
            3,
        ),
        (
            "rates",
            9,
            1,
            "card.xlsx",
            make_staff_workbook("wrong tab"),
            "broken",
            False,
            None,
            0,
        ),
        ("rates", 9, 2, "card.xlsx", None, "absent", False, None, 0),
    ]
    unlisted_paths = [
        "roster/1/.hidden",
        "roster/1/_third.xlsx",
        "roster/1/sub/folder/a:b 1%.txt",
        "roster/2/first.xlsx",
    ]
    paths = [
        f"{name}/{priority}/{file}" for name, _, priority, file, *_ in listed_files
    ]
    write_files(
        tmp_path,
        {path: row[4] for path, row in zip(paths, listed_files) if row[4] is not None},
    )
    write_files(tmp_path, dict.fromkeys(unlisted_paths, make_staff_workbook("stray")))
    locations = {
        name: [f"{tmp_path}/{name}/1", f"{tmp_path}/{name}/2"]
        for name in ("sales", "roster", "rates")
    }

    inventory_df = run_inventory_check(
        locations,
        make_dataframe(spark, MANIFEST, [*listed_files, listed_files[0]]),
        f"{tmp_path}/out",
        SETTINGS,
    )
    expected = [
        (row[0], f"{tmp_path}/{path}", *row[1:3], *row[5:])
        for path, row in zip(paths, listed_files)
    ]
    assert sorted(inventory_df.collect()) == sorted(expected)
    assert read_quality_issues(
        spark, tmp_path / "out/staff_lists/unlisted_files", tmp_path
    ) == list(zip(unlisted_paths))
    failed_files = read_quality_issues(
        spark, tmp_path / "out/staff_lists/failed_files", tmp_path, "problem"
    )
    assert failed_files == [("roster/1/second.xlsx", "not_found")]
    assert spark.read.parquet(
        f"{tmp_path}/out/rate_cards/missing_inputs"
    ).collect() == [(9, 2)]
    assert spark.read.parquet(
        f"{tmp_path}/out/sales_books/findings/*/missing_inputs"
    ).collect() == [(3, 1)]


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([("sales", 1, 1, "a"), ("sales", 2, 1, "a")], "more than one way"),
        ([("sales", 1, 3, "a")], "a priority's location"),
        ([("sales", None, 1, "a")], "needs a book"),
    ],
)
def test_invalid_manifest_raises_schema_error(spark, tmp_path, rows, complaint):
    with pytest.raises(SchemaError, match=complaint):
        read_deliveries(spark, [str(tmp_path)], make_dataframe(spark, MANIFEST, rows))


def test_cli_builds_inventory_from_csv_manifest(spark, tmp_path):
    manifest = b"input,book_id,priority,file\r\nrates,1,1,new.xlsx\r\nrates,1,2,\r\n"
    write_files(
        tmp_path,
        {
            "old.xlsx": RATE_CARD_WORKBOOK,
            "expected.csv": manifest,
            "typo.csv": manifest.replace(b"rates", b"rate"),
        },
    )
    command = f"inventory --rates {tmp_path}/gone --rates {tmp_path}/old.xlsx --out {tmp_path}/out --manifest".split()
    assert main([*command, f"{tmp_path}/expected.csv"]) == 0
    inventory_rows = read_quality_issues(
        spark, tmp_path / "out/inventory", tmp_path, "state", "loaded_rows"
    )
    assert inventory_rows == [("gone/new.xlsx", "absent", 0), ("old.xlsx", "ok", 1)]
    assert main([*command, f"{tmp_path}/none.csv"]) == 2
    with pytest.raises(SchemaError, match="must be one of"):
        read_manifest(spark, f"{tmp_path}/typo.csv")


def test_repeated_downloads_are_deduplicated(spark, tmp_path, like_a_cluster):
    # Placeholder contents are enough because this test never parses the files.
    unique_files = {
        "today/staff.xlsx": b"a",
        "today/south.xlsx": b"b",
        "today/east/staff.xlsx": b"a",
        "old/staff.xlsx": b"a",
    }
    empty_files = {"old/one.xlsx": b"", "old/two.xlsx": b""}
    duplicate_files = {"today/staff (1).xlsx": b"a", "today/Copy of staff.xlsx": b"a"}
    for name, content in (unique_files | empty_files | duplicate_files).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    rows = read_deliveries(
        spark, [f"{tmp_path}/today", f"{tmp_path}/old"], "folder"
    ).collect()
    files = {row.path.removeprefix(f"{tmp_path}/"): row for row in rows}
    assert {
        name: row.content for name, row in files.items() if row.content is not None
    } == unique_files | empty_files
    assert {name for name, row in files.items() if row.book_id is None} == set(
        duplicate_files
    )
