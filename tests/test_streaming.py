"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from coverledger import schemas
from coverledger.config import DEFAULTS
from coverledger.expected_sql import load_expected_sql
from coverledger.plans.publishing.editions import read_published
from coverledger.sources.incremental import FOLD_AFTER, BatchLog
from coverledger.sources.tables import Inputs, Tables
from coverledger.streaming import refresh, renewals, sales
from coverledger.streaming.arrivals import read_parquet_stream
from tests import scenario
from tests.builders import make_dataframe, add_row_numbers, read_rows, write_rows
from tests.comparison import assert_matches_sql

JOBS = {
    "daily_sales": lambda inputs, root: sales.update_daily_sales(
        inputs.sales, root, DEFAULTS
    ),
    "seller_totals": lambda inputs, root: sales.update_seller_totals(
        inputs, root, DEFAULTS
    ),
    "sales_detail": lambda inputs, root: sales.append_sales_detail(
        inputs, root, DEFAULTS
    ),
    "renewal_statuses": lambda inputs, root: renewals.update_renewal_statuses(
        inputs.sales, root, DEFAULTS
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_crash_after_write_does_not_lose_or_duplicate_rows(
    spark, rough_dir, tmp_path, monkeypatch, job
):
    ledger = read_rows(rough_dir, "policy_ledger")
    tables = Tables(spark, rough_dir)

    def write_input_and_run(part: int):
        write_rows(
            tmp_path / f"arrivals/{part}.parquet", schemas.LEDGER, ledger[part::3]
        )
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/arrivals", schemas.LEDGER, files_per_batch=1
        )
        return JOBS[job](
            Inputs(stream_df, tables.roster, tables.rates), f"{tmp_path}/job"
        )

    def write_then_crash(log, batch_df, batch_id, original_append=BatchLog.append):
        original_append(log, batch_df, batch_id)
        raise OSError("stopped for the test")

    write_input_and_run(2)
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patcher.setattr(BatchLog, "append", write_then_crash)
        write_input_and_run(0)
    assert_matches_sql(write_input_and_run(1), rough_dir, load_expected_sql(job))


@pytest.mark.parametrize(
    ("job", "log"), [("sales_detail", "sales_detail"), ("renewal_statuses", "facts")]
)
def test_long_running_stream_compacts_batches_and_resumes_after_restart(
    spark, configure, rough_dir, tmp_path, job, log
):
    configure({"spark.sql.shuffle.partitions": "2"})
    ledger = read_rows(rough_dir, "policy_ledger")
    tables = Tables(spark, rough_dir)
    num_batches = FOLD_AFTER + 2
    for parts in (range(FOLD_AFTER - 3), range(FOLD_AFTER - 3, num_batches)):
        for part in parts:
            write_rows(
                tmp_path / f"arrivals/{part}.parquet",
                schemas.LEDGER,
                ledger[part::num_batches],
            )
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/arrivals", schemas.LEDGER, files_per_batch=1
        )
        result_df = JOBS[job](
            Inputs(stream_df, tables.roster, tables.rates), f"{tmp_path}/job"
        )
    assert_matches_sql(result_df, rough_dir, load_expected_sql(job))

    log_dir = f"{tmp_path}/job/report_year=2026/report_month=3/{log}"
    assert BatchLog(spark, log_dir, {}).batch_numbers() == [
        FOLD_AFTER - 1,
        FOLD_AFTER,
        FOLD_AFTER + 1,
    ]
    if log == "facts":
        uncompacted_paths = sorted(map(str, Path(log_dir).glob("*-level0-*")))[
            :FOLD_AFTER
        ]
        reader = spark.read.option("recursiveFileLookup", True)
        assert (
            reader.parquet(f"{log_dir}/*-level1-*").count()
            < reader.parquet(*uncompacted_paths).count()
        )


def test_renewal_matching_prunes_fact_partitions_for_other_years(spark, tmp_path):
    old_renewal = scenario.sale(
        "C0", "0903", "Lê Hà", "Renew", date(2023, 3, 15), 900_000
    )
    *history, renewal = add_row_numbers(
        "entry_id", [scenario.SALES[0], old_renewal, scenario.SALES[1]]
    )

    def write_input_and_run(name: str, rows: list[dict]) -> list:
        write_rows(tmp_path / f"arrivals/{name}.parquet", schemas.LEDGER, rows)
        stream_df = read_parquet_stream(spark, f"{tmp_path}/arrivals", schemas.LEDGER)
        statuses_df = renewals.update_renewal_statuses(
            stream_df, f"{tmp_path}/job", DEFAULTS
        )
        return statuses_df.select("entry_id", "renewal_status").collect()

    assert write_input_and_run("history", history) == [(1, "overdue")]
    # Corrupt the 2023 partition so that any attempt to read it fails.
    (old_facts_path,) = tmp_path.glob("job/**/facts/*/renewal_year=2023/*.parquet")
    old_facts_path.write_bytes(b"unreadable")
    assert write_input_and_run("renewal", [renewal]) == [(1, "renewed")]


def test_results_update_with_run_date_without_new_input(spark, tmp_path):
    write_rows(
        tmp_path / "arrivals/all.parquet",
        schemas.LEDGER,
        add_row_numbers("entry_id", scenario.SALES),
    )
    inputs = scenario.inputs(spark)._replace(
        sales=read_parquet_stream(spark, f"{tmp_path}/arrivals", schemas.LEDGER)
    )

    def compute_daily_totals(run_date: date) -> dict:
        totals_df = sales.update_seller_totals(
            inputs, f"{tmp_path}/totals", DEFAULTS.on_day(run_date)
        )
        return dict(totals_df.select("agent_code", "today_amount").collect())

    def compute_statuses(run_date: date) -> dict:
        statuses_df = renewals.update_renewal_statuses(
            inputs.sales, f"{tmp_path}/statuses", DEFAULTS.on_day(run_date)
        )
        return dict(statuses_df.select("entry_id", "renewal_status").collect())

    assert compute_daily_totals(date(2026, 3, 15)) == {"A1": 1_100_000, "M1": 0}
    assert compute_daily_totals(date(2026, 3, 16)) == {"A1": 0, "M1": 0}
    assert compute_daily_totals(date(2026, 4, 1)) == {}
    assert compute_statuses(date(2026, 3, 9)) == {1: "renewed", 4: "not_due"}
    assert compute_statuses(date(2026, 3, 10)) == {1: "renewed", 4: "due_soon"}
    assert compute_statuses(date(2026, 3, 21)) == {1: "renewed", 4: "overdue"}


def test_refresh_uses_latest_snapshot_and_preserves_other_run_dates(spark, tmp_path):
    staff_df = make_dataframe(
        spark, schemas.STAFF_SHEET, scenario.make_raw_staff_rows()
    )
    rates_df = scenario.inputs(spark).rates

    def run_refresh(day: int, **files: list) -> dict:
        for name, rows in files.items():
            write_rows(tmp_path / f"arrivals/{name}.parquet", schemas.SHEET_ROWS, rows)
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/arrivals", schemas.SHEET_ROWS, files_per_batch=1
        )
        settings = replace(DEFAULTS, run_date=date(2026, 3, day))
        totals = refresh.refresh_reports(
            stream_df, staff_df, rates_df, f"{tmp_path}/out", settings
        ).collect()
        return {(row.report, row.measure): (row.row_count, row.total) for row in totals}

    assert run_refresh(
        15, first=scenario.make_snapshot_rows(datetime(2026, 3, 15, 17))
    )["inputs", "sales"] == (4, None)
    corrected_snapshot = scenario.make_snapshot_rows(
        datetime(2026, 3, 16, 16),
        [scenario.SALES[0], {**scenario.SALES[1], "amount": 5000}],
    )
    stale_snapshot = scenario.make_snapshot_rows(
        datetime(2026, 3, 16, 7), scenario.SALES * 2
    )
    totals = run_refresh(
        16,
        tail=corrected_snapshot[2:],
        head=corrected_snapshot[:2],
        late=stale_snapshot,
    )
    assert totals["inputs", "sales"] == (2, None)
    assert totals["renewal_detail", "renewed_amount"] == (1, 5000)

    published = read_published(spark, f"{tmp_path}/out", "sales_detail").collect()
    assert sorted((row.run_date.day, row.amount) for row in published) == [
        (15, 1_100_000),
        (15, 2_200_000),
        (16, 5000),
    ]
