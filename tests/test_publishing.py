"""Tests for the output layout and for overwrite behavior on reruns."""

from __future__ import annotations

import csv
import re
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from coverledger import schemas
from coverledger.cli import main
from coverledger.expected_sql import load_expected_sql
from coverledger.plans.commissions.pricing import filter_report_month
from coverledger.plans.intake import fetches, lists, loading, sheets, staging
from coverledger.plans.intake.queries import clean_sales
from coverledger.plans.publishing import bundle, queries, snapshots
from coverledger.plans.publishing.editions import find_current_edition, read_published
from coverledger.plans.publishing.presentation import REPORT_STYLES
from coverledger.sources.tables import Tables
from tests import scenario
from tests.builders import (
    make_dataframe,
    make_grid_with_header,
    add_row_numbers,
    sheet_rows,
    make_sales_grid,
    workbook,
    write_files,
    write_rows,
    write_tables,
)
from tests.comparison import assert_matches_sql
from tests.rough_tables import FETCH_TIMESTAMPS
from tests.scenario import CAR_LAYOUT, RATE, SALES, SETTINGS, inputs

RUN_DATE_PARTITION = "report_year=2026/report_month=3/run_date=2026-03-15"
NOON = datetime(2026, 3, 15, 12)


def read_stored_totals(spark, root: Path) -> dict:
    rows = read_published(spark, str(root), "totals").collect()
    return {(row.report, row.measure): (row.row_count, row.total) for row in rows}


def get_published_dir(spark, root: Path) -> Path:
    return Path(find_current_edition(spark, str(root), SETTINGS).removeprefix("file:"))


def write_raw_tables(data_dir: Path, sales: list = SALES) -> str:
    tables = {
        "sheet_rows": scenario.make_snapshot_rows(NOON, sales),
        "staff_sheet": scenario.make_raw_staff_rows(),
    }
    return write_tables(
        data_dir, **tables, rate_card=add_row_numbers("rate_row", [RATE])
    )


def read_csv_rows(csv_dir: Path) -> list[dict]:
    files = sorted(csv_dir.glob("*.csv"))
    return [
        row
        for path in files
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]


def test_csv_bundle_preserves_order_and_includes_empty_reports(spark, tmp_path):
    totals = bundle.write_bundle(
        inputs(spark, sales=SALES[1:3]), str(tmp_path), SETTINGS, "csv"
    ).collect()
    assert {path.name for path in tmp_path.iterdir()} == {*REPORT_STYLES, "totals"}
    assert ("sales_detail", "ag_bonus", 2, 300_000) in totals
    assert ("renewal_detail", "amount", 0, None) in totals

    rows = read_csv_rows(tmp_path / "sales_detail")
    assert [row["contract_no"] for row in rows] == ["C3", "C2"]
    assert list(rows[0])[:5] == [
        "agent_code",
        "agent_name",
        "title",
        "channel",
        "paid_date",
    ]


def test_rerun_overwrites_only_its_run_date_partition(spark, tmp_path):
    def publish(day: int, *values: int) -> list:
        report_df = make_dataframe(spark, {"value": "int"}, zip(values))
        snapshots_df = snapshots.publish_snapshot(
            report_df, str(tmp_path), replace(SETTINGS, run_date=date(2026, 3, day))
        )
        return sorted((row.run_date.day, row.value) for row in snapshots_df.collect())

    publish(15, 1)
    assert (tmp_path / RUN_DATE_PARTITION).is_dir()
    assert publish(16, 2, 3) == [(15, 1), (16, 2), (16, 3)]
    assert publish(16, 4) == [(15, 1), (16, 4)]
    assert publish(16) == [(15, 1)]


def test_backfill_overwrites_only_requested_months(spark, tmp_path):
    def backfill(sales: list, months: list | None) -> list:
        backfilled_df = snapshots.backfill_months(
            inputs(spark, sales=sales), str(tmp_path), SETTINGS, months
        )
        return sorted(
            backfilled_df.select("report_year", "agent_code", "amount").collect()
        )

    assert backfill(SALES[:2], None) == [
        (2025, "A1", 1_000_000),
        (2026, "A1", 1_100_000),
    ]
    assert backfill(SALES[2:], [date(2026, 3, 9)]) == [
        (2025, "A1", 1_000_000),
        (2026, "M1", 2_200_000),
    ]
    assert backfill(SALES[3:], None) == [(2025, "A2", 3_000_000)]


def test_restaging_overwrites_landing_table(spark, tmp_path):
    def stage(sheet: str, grid: list) -> list:
        staged = staging.stage_tabs(
            make_dataframe(spark, schemas.SHEET_ROWS, sheet_rows(1, sheet, NOON, grid)),
            str(tmp_path),
        )
        return [
            (row.safe_name, row.column_name, row.value)
            for row in staging.explode_staged_cells(staged).collect()
        ]

    stage("old", [["x"], ["1"]])
    cells = stage("Sổ [1]", [["a", "a", None, None], ["1", ""]])
    assert cells == [
        ("Sổ 1", "a", "1"),
        ("Sổ 1", "a_1", ""),
        ("Sổ 1", "", None),
        ("Sổ 1", "_1", None),
    ]
    assert [path.name.partition("-")[0] for path in tmp_path.glob("landing/tab=*")] == [
        "tab=So_1"
    ]


def test_rejected_tabs_are_reported(spark, tmp_path):
    header, *rows = make_sales_grid(CAR_LAYOUT, [{"amount": "5"}] * 2)
    raw_df = make_dataframe(
        spark,
        schemas.SHEET_ROWS,
        sheet_rows(7, CAR_LAYOUT.sheet, NOON, [header[1:-1], *rows]),
    )
    assert sheets.conform_sales(
        raw_df, sheets.validate_tabs(raw_df, str(tmp_path))
    ).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/rejected_tabs").collect() == [
        (7, CAR_LAYOUT.sheet, "paid_date,plate", 2)
    ]


def test_incremental_merge_matches_batch_merge(spark, rough_dir, tmp_path):
    raw_df = Tables(spark, rough_dir).sheet_rows
    for fetched_at in [*FETCH_TIMESTAMPS, FETCH_TIMESTAMPS[-1]]:
        merged_df = fetches.merge_fetches(
            raw_df.filter(f"fetched_at <= TIMESTAMP_NTZ '{fetched_at}'"), str(tmp_path)
        )
    assert fetches.current_rows_table(spark, str(tmp_path)).next_number() == len(
        FETCH_TIMESTAMPS
    )
    row_text_expr = "array_join(cells, '|', '') AS row_text"
    result_df = merged_df.selectExpr(
        *sheets.ROW_KEY, row_text_expr, "inserted_at", "updated_at", "updates"
    )
    assert_matches_sql(result_df, rough_dir, load_expected_sql("merge_sheet_fetches"))


def test_cleaned_sales_are_counted_and_partitioned_by_month(spark, tmp_path, capsys):
    head_office_sale = {"seller_ref": "cd0001", "sale_channel": "h.o"}
    data_dir = write_raw_tables(tmp_path / "in", [*SALES, head_office_sale])
    assert (
        dict(clean_sales(spark, data_dir, output_dir=f"{tmp_path}/out").dtypes)
        == schemas.CLEAN_SALES
    )
    assert dict(spark.read.parquet(f"{tmp_path}/out/sales_counts").collect()) == {
        "sales": 5,
        "reassigned": 1,
    }

    sales_df = loading.load_sales(
        Tables(spark, data_dir).sheet_rows, f"{tmp_path}/again", SETTINGS
    )
    month_df = filter_report_month(sales_df, SETTINGS)
    assert sorted(row.contract_no for row in month_df.collect()) == ["C2", "C3"]
    month_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*\(paid_month#\d+ = 2026-03-01\)", capsys.readouterr().out
    )


def test_failed_rerun_preserves_published_reports(spark, tmp_path, monkeypatch):
    def run_reports(name: str, sales: list) -> None:
        data_dir = write_raw_tables(tmp_path / name, sales)
        queries.full_report_run(
            spark, data_dir, settings=SETTINGS, output_dir=f"{tmp_path}/out"
        )

    def read_results() -> tuple:
        detail_rows = read_published(spark, f"{tmp_path}/out", "sales_detail").collect()
        totals = read_stored_totals(spark, tmp_path / "out")
        return (
            sorted(row.contract_no for row in detail_rows),
            totals["agent_tracker", "amount"],
        )

    def fail_on_director_tracker(name, report, original_totals=bundle.report_totals):
        if name == "director_tracker":
            raise OSError("stopped for the test")
        return original_totals(name, report)

    run_reports("first", SALES)
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patched.setattr(bundle, "report_totals", fail_on_director_tracker)
        run_reports("second", SALES[2:])
    assert read_results() == (["C2", "C3"], (2, 1_100_000))
    run_reports("third", SALES[2:])
    assert read_results() == (["C3"], (2, 0))


def test_cli_publishes_from_workbooks(spark, tmp_path, capsys):
    staff_grids = (
        make_grid_with_header(
            lists.STAFF_HEADINGS, scenario.make_raw_staff_rows()[part::2]
        )
        for part in (0, 1)
    )
    staff = [workbook({"people": grid}) for grid in staff_grids]
    rate_card = workbook(
        {
            "card": make_grid_with_header(
                lists.RATE_HEADINGS, [{**RATE, "sm_io_rate": "1%", "sd_io_rate": "?"}]
            )
        }
    )
    books = {
        "books/branch.xlsx": workbook(
            {CAR_LAYOUT.sheet: make_sales_grid(CAR_LAYOUT, SALES)}
        ),
        "books/lost.xlsx": b"",
    }
    write_files(
        tmp_path,
        {
            **books,
            "staff/a/list.xlsx": staff[0],
            "staff/b/list.xlsx": staff[1],
            "rates.xlsx": rate_card,
        },
    )
    command = f"""run-workbooks --books {tmp_path}/gone --books {tmp_path}/books --staff {tmp_path}/staff
        --rates {tmp_path}/rates.xlsx --rates-tab card --out {tmp_path}/out --run-date 2026-03-15 --staff-tab"""
    assert main([*command.split(), "people"]) == 0
    assert main([*command.split(), "another tab"]) == 2
    assert "input roster has no working book" in capsys.readouterr().err

    edition_dir = get_published_dir(spark, tmp_path / "out")
    assert edition_dir.parent == tmp_path / "out" / RUN_DATE_PARTITION
    assert all(
        (edition_dir / name).is_dir()
        for name in (
            *REPORT_STYLES,
            "totals",
            "run_counts",
            "intake/rate_cards/quarantine",
        )
    )
    totals = read_stored_totals(spark, tmp_path / "out")
    assert totals["director_tracker", "sm_io"] == (1, 30_000)
    assert totals["agent_tracker", "today_amount"] == (2, 1_100_000)
    assert totals["renewal_by_manager", "premium_renewed"] == (1, 1_100_000)
    read_command = f"published run_counts --out {tmp_path}/out --run-date 2026-03-15 --save {tmp_path}/counts"
    assert main(read_command.split()) == 0
    counts_df = (
        spark.read.parquet(f"{tmp_path}/counts")
        .groupBy("report")
        .pivot("measure")
        .sum("row_count")
    )
    assert sorted(
        counts_df.select(
            "report", "rows", "missing_books", "fallback_books", "bad_cells"
        ).collect()
    ) == [
        ("rates", 1, 0, 0, 1),
        ("roster", 4, 0, 0, None),
        ("sales", 4, 1, 1, None),
    ]


def test_cli_publishes_display_format_and_reruns_with_custom_labels(spark, tmp_path):
    command = f"run --data {write_raw_tables(tmp_path / 'in')} --out {tmp_path}/out --run-date 2026-03-15 --format display"

    def read_columns(report_name: str, *headings: str) -> list:
        rows = read_csv_rows(get_published_dir(spark, tmp_path / "out") / report_name)
        return [tuple(row[heading] for heading in headings) for row in rows]

    assert main(command.split()) == 0
    assert read_columns(
        "renewal_by_director", "Họ tên SD", "Tổng phí BH cần tái tục", "Tỉ lệ tái tục"
    ) == [
        ("Dana", "4,000,000", "27.50%"),
        ("TỔNG CỘNG", "4,000,000", "27.50%"),
    ]
    labels_toml = 'total = "All"\nstatuses = {renewed = "Kept"}\nheadings = {insured_name = "Ins. person"}'
    (tmp_path / "words.toml").write_text(f"[labels]\n{labels_toml}")
    assert main([*command.split(), "--settings", f"{tmp_path}/words.toml"]) == 0
    expected = [("TÔ LAN", "Gần đến hạn"), ("LÊ HÀ", "Kept"), ("All", "")]
    assert read_columns("renewal_detail", "Ins. person", "Trạng thái") == expected


def test_cli_runs_and_lists_queries(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "in", policy_ledger=add_row_numbers("entry_id", SALES)
    )
    assert (
        main(
            f"query first_renewals --data {data_dir} --run-date 2027-03-01 --save {tmp_path}/out".split()
        )
        == 0
    )
    assert sorted(
        row.entry_id for row in spark.read.parquet(f"{tmp_path}/out").collect()
    ) == [2, 3]
    assert main(["list"]) == 0
    assert "agent_tracker" in capsys.readouterr().out


def test_cli_runs_sql_and_streaming_queries(spark, tmp_path):
    ledger = add_row_numbers("entry_id", SALES)
    data_dir = write_tables(tmp_path / "in", policy_ledger=ledger)
    sql = "SELECT amount FROM policy_ledger WHERE contract_no = :number"
    assert (
        main(
            [
                "sql",
                sql,
                "--param",
                "number=C3",
                "--data",
                data_dir,
                "--save",
                f"{tmp_path}/answer",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/answer").collect() == [(2_200_000,)]

    write_rows(tmp_path / "arrivals/first.parquet", schemas.LEDGER, ledger)
    command = f"stream daily-sales --arrivals {tmp_path}/arrivals --out {tmp_path}/job --save {tmp_path}/days"
    assert main(command.split()) == 0
    assert (
        sum(row.amount for row in spark.read.parquet(f"{tmp_path}/days").collect())
        == 7_300_000
    )


def test_missing_input_fails_run_before_writing_output(spark, tmp_path, capsys):
    assert main(f"run --data {tmp_path} --out {tmp_path}/out".split()) == 2
    assert "input sheet_rows is missing" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
