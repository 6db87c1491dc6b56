"""Test which data is visible to readers across failed, concurrent and sequential runs."""

from __future__ import annotations

import random
from collections import Counter
from contextlib import ExitStack
from datetime import date, datetime

import pytest

from coverledger.cli import main
from coverledger.plans.publishing import bundle, editions, snapshots
from coverledger.plans.publishing.changes import (
    diff_rows,
    get_changes_since,
    write_change_tables,
)
from coverledger.plans.publishing.presentation import REPORT_STYLES
from coverledger.sources.tables import MissingInputError
from tests.builders import make_dataframe, add_row_numbers, write_tables
from tests.scenario import RATE, ROSTER, SALES, SETTINGS


def at(hour: int) -> datetime:
    return datetime(2026, 3, 15, hour)


def test_failed_run_preserves_previous_snapshot_and_next_run_succeeds(spark, tmp_path):
    def publish(report_df, hour: int) -> None:
        snapshots.publish_snapshot(report_df, str(tmp_path), SETTINGS, at(hour))

    def read_published_ids():
        return snapshots.read_snapshots(spark, str(tmp_path)).select("id")

    publish(spark.range(3), 7)
    with pytest.raises(Exception, match="stopped for the test"):
        publish(
            spark.range(10, 18, 1, 4).filter(
                "id < 17 OR raise_error('stopped for the test') IS NULL"
            ),
            16,
        )
    assert sorted(read_published_ids().collect()) == [(0,), (1,), (2,)]
    publish(read_published_ids().filter("id > 0"), 17)
    assert sorted(read_published_ids().collect()) == [(1,), (2,)]

    runs = editions.read_runs(spark, str(tmp_path)).collect()
    assert [(row.run_at, row.published, row.is_current) for row in runs] == [
        (at(7), True, False),
        (at(16), False, False),
        (at(17), True, True),
    ]
    assert [row.error and "stopped for the test" in row.error for row in runs] == [
        None,
        True,
        None,
    ]


def test_slow_run_does_not_replace_newer_edition(spark, tmp_path):
    root = str(tmp_path)
    with editions.new_edition(spark, root, SETTINGS, at(7)):
        assert editions.read_runs(spark, root).select(
            "error", "published"
        ).collect() == [(None, False)]
        with pytest.raises(MissingInputError):
            get_changes_since(spark, root, SETTINGS, None)
        with editions.new_edition(spark, root, SETTINGS, at(8)):
            assert editions.find_current_edition(spark, root, SETTINGS) is None
    assert editions.read_edition_timestamp(
        spark, editions.find_current_edition(spark, root, SETTINGS)
    ) == at(8)


def test_diff_rows_matches_multiset_difference(spark, like_a_cluster):
    rng = random.Random(0)
    schema = {"name": "string", "_sign": "int"}
    rows = [
        (rng.choice([None, "", "a", "A"]), rng.choice([None, 0, 1])) for _ in range(120)
    ]
    before = Counter(rows[:70])
    after = Counter(rows[50:])
    actual = diff_rows(
        make_dataframe(spark, schema, rows[:70]),
        make_dataframe(spark, schema, rows[50:]),
    ).collect()
    assert {
        row[2:]: row.copies for row in actual if row.change == "added"
    } == after - before
    assert {
        row[2:]: row.copies for row in actual if row.change == "removed"
    } == before - after


def test_reports_changes_since_last_seen_edition(spark, tmp_path, monkeypatch):
    ledger = [
        SALES[0],
        {**SALES[1], "entered_at": at(9)},
        {**SALES[2], "entered_at": at(12)},
        SALES[3],
    ]
    tables = {
        "policy_ledger": add_row_numbers("entry_id", ledger),
        "roster": add_row_numbers("staff_row", ROSTER),
    }
    data_dir = write_tables(
        tmp_path / "in", **tables, rate_card=add_row_numbers("rate_row", [RATE])
    )
    output_dir = f"{tmp_path}/out"
    common_args = f"--out {output_dir} --run-date 2026-03-15"

    def run_ledger(run_time: str) -> str:
        assert (
            main(f"run-ledger --data {data_dir} {common_args} --at {run_time}".split())
            == 0
        )
        return editions.find_current_edition(spark, output_dir, SETTINGS)

    def get_change_counts(summary_df) -> list[tuple]:
        rows = {row.report: row[1:] for row in summary_df.collect()}
        return [rows[name] for name in ("sales_detail", "renewal_detail")]

    first_edition = run_ledger("07:00")
    second_edition = run_ledger("10:00")
    changes_df = editions.read_published(
        spark, output_dir, "changes/renewal_detail"
    ).select("change", "renewal_status")
    assert sorted(changes_df.collect()) == [
        ("added", "renewed"),
        ("removed", "overdue"),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(bundle, "report_totals", lambda name, report: 1 / 0)
        run_ledger("12:30")
    assert get_change_counts(
        get_changes_since(spark, output_dir, SETTINGS, second_edition)
    ) == [(at(10), 1, 0, 0), (at(10), 2, 0, 0)]

    run_ledger("13:00")
    assert get_change_counts(
        get_changes_since(spark, output_dir, SETTINGS, first_edition)
    ) == [(at(13), 2, 2, 0), (at(13), 2, 1, 1)]
    assert (
        main(f"changes {common_args} --save {tmp_path}/changes".split())
        == main(f"runs {common_args}".split())
        == 0
    )
    assert get_change_counts(spark.read.parquet(f"{tmp_path}/changes")) == [
        (at(13), 2, 1, 0),
        (at(13), 2, 0, 0),
    ]


def test_withdrawal_rolls_back_to_previous_edition(spark, tmp_path):
    root = str(tmp_path)

    def withdraw(edition_number: int, reason: str) -> int:
        return main(
            f"withdraw {edition_number} --reason {reason} --out {root} --run-date {SETTINGS.run_date}".split()
        )

    for hour in (7, 8):
        snapshots.publish_snapshot(
            spark.range(hour, hour + 1), root, SETTINGS, at(hour)
        )
    in_flight_df = snapshots.read_snapshots(spark, root).select("id")
    assert [withdraw(2, "rates"), withdraw(2, "again"), withdraw(3, "unknown")] == [
        0,
        0,
        2,
    ]
    assert snapshots.read_snapshots(spark, root).select("id").collect() == [(7,)]
    assert in_flight_df.collect() == [(8,)]
    runs_df = editions.read_runs(spark, root).select(
        "published", "is_current", "withdrawn"
    )
    assert runs_df.collect() == [(True, True, None), (True, False, "rates")]

    editions.withdraw_edition(spark, root, SETTINGS, 1, "roster")
    assert editions.find_current_edition(spark, root, SETTINGS) is None
    assert snapshots.publish_snapshot(spark.range(9, 10), root, SETTINGS, at(9)).select(
        "id"
    ).collect() == [(9,)]


def test_snapshot_schemas_are_merged_across_run_dates(spark, tmp_path):
    snapshots.publish_snapshot(spark.range(1), str(tmp_path), SETTINGS)
    evolved_df = spark.range(1, 2).selectExpr("id", "'new' AS note")
    snapshots_df = snapshots.publish_snapshot(
        evolved_df, str(tmp_path), SETTINGS.on_day(date(2026, 3, 16))
    )
    assert snapshots_df.orderBy("run_date").select("id", "note").collect() == [
        (0, None),
        (1, "new"),
    ]


def test_changes_use_last_seen_edition_when_runs_overlap(spark, tmp_path):
    root = str(tmp_path)

    def write_reports(edition: str, row_count: int) -> None:
        for name in REPORT_STYLES:
            spark.range(0, row_count, 1, 1).write.parquet(f"{edition}/{name}")

    with ExitStack() as slow_run:
        write_reports(
            slow_run.enter_context(editions.new_edition(spark, root, SETTINGS, at(7))),
            2,
        )
        with editions.new_edition(spark, root, SETTINGS, at(8)) as newer_edition:
            write_reports(newer_edition, 3)
            write_change_tables(spark, newer_edition)
            slow_run.close()
            last_seen_edition = editions.find_current_edition(spark, root, SETTINGS)
    assert {
        row[1:]
        for row in get_changes_since(spark, root, SETTINGS, last_seen_edition).collect()
    } == {(at(8), 3, 1, 0)}
