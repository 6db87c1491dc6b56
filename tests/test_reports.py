"""Tests comparing the daily reports with manually calculated values."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from coverledger.catalog import discover_queries
from coverledger.config import DEFAULTS, ConversionRule, Settings, TaxRule
from coverledger.expected_sql import load_expected_sql
from coverledger.plans.commissions import queries
from coverledger.plans.publishing import presentation, views
from coverledger.plans.publishing.reports import Reports
from coverledger.plans.renewals.follow_up import renewal_detail
from coverledger.plans.trackers import directors
from coverledger.plans.trackers.managers import manager_tracker
from coverledger.sources.storage import materialize
from tests.comparison import assert_matches_sql
from tests.scenario import RATE, ROSTER, SALES, SETTINGS, inputs, person, sale

C1, C2, C3, C4 = SALES


def report(
    spark, name: str, columns: str, settings: Settings = SETTINGS, **tables
) -> list[tuple]:
    rows = presentation.prepare_for_export(
        name, Reports(inputs(spark, **tables), settings)[name]
    ).collect()
    return [tuple(row[column] for column in columns.split()) for row in rows]


def test_sales_detail(spark):
    assert report(
        spark,
        "sales_detail",
        "contract_no net_revenue ag_bonus sm_or sd_or sm_io sd_io",
    ) == [
        ("C3", 2_000_000, 200_000, 100_000, 40_000, 20_000, 10_000),
        ("C2", 1_000_000, 100_000, 50_000, 20_000, 10_000, 5_000),
    ]


def test_agents_without_sales_are_listed(spark):
    assert report(
        spark,
        "agent_tracker",
        "agent_name amount today_amount converted_sales ag_bonus referrals",
    ) == [
        ("An", 1_100_000, 1_100_000, 0, 100_000, 1),
        ("Binh", 0, 0, 0, 0, 0),
    ]


def test_manager_tracker_requires_team_and_counts_only_team_sales(spark):
    roster = [*ROSTER, person("M2", "Oanh", "905", "SM", "11")]
    columns = "agent_name amount sm_or agents new_agents active_agents sm_io"
    assert report(spark, "manager_tracker", columns, roster=roster) == [
        ("Minh", 1_100_000, 50_000, 2, 1, 1, 10_000)
    ]
    assert manager_tracker(
        inputs(spark), SETTINGS, legacy_incentive=True
    ).first().sm_io == Decimal("0.01")


def test_regional_totals_include_manager_sales(spark):
    columns = "cd_code sd_name amount net_revenue ag_bonus sm_or sd_or new_agents agents active_agents sm_io sd_io"
    assert report(spark, "channel_tracker", columns) == [
        (
            "CD0001",
            "Dana",
            3_300_000,
            3_000_000,
            300_000,
            150_000,
            60_000,
            1,
            2,
            1,
            30_000,
            15_000,
        )
    ]


def test_renewal_matches_one_policy_and_urgent_policies_sort_first(spark):
    sales = [*SALES, {**C1, "contract_no": "C5"}]
    columns = "contract_no renewal_status renewal_contract_no payment_due"
    assert report(spark, "renewal_detail", columns, sales=sales) == [
        ("C4", "due_soon", None, date(2026, 3, 17)),
        ("C5", "overdue", None, date(2026, 3, 11)),
        ("C1", "renewed", "C2", date(2026, 3, 11)),
    ]


def test_renewal_ratio_is_premium_weighted_and_null_without_renewals(spark):
    columns = "expiry_month policies premium_due premium_renewed renewal_ratio"
    assert report(spark, "renewal_by_manager", columns) == [
        (3, 2, 4_000_000, 1_100_000, 0.275)
    ]
    unrenewed_sales = [C1, {**C2, "sale_channel": "RENEW"}, C4]
    assert report(spark, "renewal_by_director", columns, sales=unrenewed_sales) == [
        (3, 2, 4_000_000, None, None)
    ]


def make_three_region_tables() -> dict:
    """Build a roster and sales for three directors who sort differently by name, sales and expiring premium."""
    roster, sales = [], []
    regions = [("X", "Mb", 2, 9), ("Z", "Mc", 3, None), ("Y", "Ma", 1, 5)]
    for team, (director, manager, sales_multiplier, premium_due) in enumerate(
        regions, start=1
    ):
        roster.append(
            person(f"M{team}", manager, f"8{team}", "SM", str(team), sd_name=director)
        )
        roster.append(
            person(
                f"A{team}", [None, "Ab", "Aa"][team - 1], f"9{team}", "AG", str(team)
            )
        )
        roster[-1] |= {"sm_name": manager, "sd_name": director}
        sales.append(
            sale(
                f"N{team}",
                f"9{team}",
                "new",
                "Direct",
                date(2026, 3, 5 - team),
                sales_multiplier * 1100,
            )
        )
        sales.append(
            sale(
                f"D{team}", f"9{team}", "due", "Direct", date(2025, 3, 20), premium_due
            )
        )
    sales.append(sale("April", "93", "due", "Direct", date(2025, 4, 20), 100))
    return {"roster": roster, "sales": sales}


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("sales_detail", "contract_no", [("N3",), ("N2",), ("N1",)]),
        ("agent_tracker", "agent_name", [("Aa",), ("Ab",), (None,)]),
        (
            "manager_tracker",
            "agent_name amount",
            [("Ma", 1100), ("Mb", 2200), ("Mc", 3300)],
        ),
        ("director_tracker", "sd_name amount", [("Z", 3300), ("X", 2200), ("Y", 1100)]),
        ("channel_tracker", "sd_name active_agents", [("Z", 1), ("X", 1), ("Y", 1)]),
        (
            "renewal_by_manager",
            "agent_name premium_due",
            [("Mb", 9), ("Ma", 5), ("Mc", None), ("Ma", 100)],
        ),
        (
            "renewal_by_director",
            "expiry_month sd_name",
            [(3, "X"), (3, "Y"), (3, "Z"), (4, "Y")],
        ),
    ],
)
def test_report_sort_order(spark, name, columns, expected):
    assert report(spark, name, columns, **make_three_region_tables()) == expected


def test_double_lookup_duplicates_policy_with_null_seller(spark):
    sales_df, roster_df, _ = inputs(spark, sales=[{**C4, "sale_channel": "DIRECT"}])
    result_df = renewal_detail(
        sales_df, roster_df, SETTINGS, double_lookup=True
    ).select("matched_by", "agent_name")
    assert sorted(result_df.collect()) == [("name", None), ("phone", "Binh")]


def test_duplicates_count_in_trackers_but_not_in_sales_detail(spark):
    duplicated_inputs = {"sales": [C2, C2], "rates": [RATE, RATE]}
    assert report(spark, "sales_detail", "amount", **duplicated_inputs) == [
        (1_100_000,)
    ]
    assert report(spark, "agent_tracker", "amount", **duplicated_inputs) == [
        (4_400_000,),
        (0,),
    ]


def test_rate_with_null_end_date_is_not_applied(spark):
    rates = [{**RATE, "valid_to": None}]
    assert report(
        spark, "sales_detail", "net_revenue ag_bonus", sales=[C2], rates=rates
    ) == [(1_000_000, None)]


def test_period_channel_and_rules_are_configurable(spark):
    settings = replace(
        DEFAULTS.on_day(date(2025, 3, 21)),
        channel="Elite",
        tax_rules=(TaxRule(Decimal("0.5"), lines=("BHOTO",)),),
        conversion_rules=(
            ConversionRule(product_fragments=("oto",), providers=("alpha",)),
        ),
    )
    roster = [
        {**row, "channel": "Elite"} if row["agent_name"] == "Binh" else row
        for row in ROSTER
    ]
    columns = "agent_name today_amount net_revenue converted_sales"
    rows = report(spark, "agent_tracker", columns, settings, roster=roster)
    assert rows == [("Binh", 3_000_000, 2_000_000, 2_000_000)]


def test_total_row_respects_filter_and_sorts_last(spark):
    detail_df = Reports(inputs(spark), SETTINGS)["sales_detail"]

    def get_display_rows(condition: str) -> list:
        display_df = presentation.format_for_display(
            "sales_detail",
            presentation.filter_with_total("sales_detail", detail_df, condition),
        )
        return [
            (row.agent_name, row.paid_date, row.amount) for row in display_df.collect()
        ]

    assert get_display_rows("title = 'AG'") == [
        ("An", "2026-03-15", "1,100,000"),
        ("TỔNG CỘNG", "", "1,100,000"),
    ]
    assert get_display_rows("title = 'CD'") == []


def test_sql_can_query_inputs_and_reports(spark):
    sql = "SELECT phone, amount FROM agent_tracker JOIN roster USING (staff_row) WHERE roster.agent_name = :name"
    assert views.run_sql(inputs(spark), SETTINGS, sql, {"name": "An"}).collect() == [
        ("903", 1_100_000)
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    queries.sales_detail(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(paid_date,2026-03-01), LessThan(paid_date,2026-04-01)"
        in plan
    )
    assert "EqualTo(channel,Direct)" in plan
    assert "customer_phone" not in plan


def test_director_tracker_scans_ledger_once(spark, sample_dir, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return materialize(df)

    monkeypatch.setattr(directors, "materialize", materialize_spy)
    materialize_spy(discover_queries()["director_tracker"](spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*seller_ref", "".join(plans))) == 1


def test_large_inputs_use_renewal_prefilter_and_salted_seller_join(
    spark, sample_dir, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    renewals_df = discover_queries()["renewal_detail"](spark, sample_dir)
    assert_matches_sql(renewals_df, sample_dir, load_expected_sql("renewal_detail"))
    plan = renewals_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        re.search(r"min\(event#\d+\).*\n(.* Project .*\n)*.* Join LeftSemi", plan)
        and "_salt" in plan
    )


@pytest.mark.parametrize("name", ["contest_standings", "column_widths"])
def test_top_n_uses_partial_window_group_limit_before_shuffle(
    spark, rough_dir, capsys, name
):
    discover_queries()[name](spark, rough_dir).explain()
    assert re.search(r"WindowGroupLimit .*, Partial", capsys.readouterr().out)


def test_settings_files(tmp_path):
    assert (
        DEFAULTS.with_file(Path(__file__).parents[1] / "settings.example.toml")
        == DEFAULTS
    )
    (tmp_path / "own.toml").write_text("month = 12\n[renewals]\ndue_soon_days = 5\n")
    settings = DEFAULTS.with_file(tmp_path / "own.toml")
    assert settings.renewals == replace(DEFAULTS.renewals, due_soon_days=5)
    assert (settings.month_start(1), settings.month_start(-12)) == (
        date(2027, 1, 1),
        date(2025, 12, 1),
    )
    with pytest.raises(ValueError, match="month"):
        Settings(month=13)
