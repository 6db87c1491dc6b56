"""Test audit and analysis queries against hand-calculated results. All people, plates and contracts are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from coverledger.catalog import discover_queries
from coverledger.sources.layouts import SALES_LAYOUTS
from tests import scenario
from tests.builders import add_row_numbers, sheet_rows, make_sales_grid, write_tables
from tests.scenario import RATE, ROSTER, SALES, as_typed, person, sale

C1, C2, C3, C4 = SALES
MORNING = datetime(2026, 3, 15, 7)
EVENING = datetime(2026, 3, 15, 17)
LIABILITY_LAYOUT = next(layout for layout in SALES_LAYOUTS if layout.line == "TNDS")


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query and collects the given columns, sorted. Inputs default to the scenario."""

    def run_query(
        query_name: str,
        columns: str,
        sales=SALES,
        roster=ROSTER,
        rates=(RATE,),
        raw_rows=(),
    ) -> list[tuple]:
        data_dir = write_tables(
            tmp_path,
            policy_ledger=add_row_numbers("entry_id", sales),
            roster=add_row_numbers("staff_row", roster),
            rate_card=add_row_numbers("rate_row", rates),
            staff_sheet=scenario.make_raw_staff_rows(),
            sheet_rows=raw_rows,
        )
        return (
            discover_queries()[query_name](spark, data_dir)
            .select(columns.split())
            .sort(columns.split())
            .collect()
        )

    return run_query


def test_overlapping_covers(answer):
    def make_policy(
        contract: str, plate: str, start: str, end: str, **overrides
    ) -> dict:
        dates = {
            "start_date": date.fromisoformat(start),
            "end_date": date.fromisoformat(end),
        }
        return C1 | {"contract_no": contract, "plate": plate} | dates | overrides

    sales = [
        make_policy("year", "29A-111", "2025-01-01", "2025-12-31"),
        make_policy(
            "other insurer", "29a 111", "2025-01-01", "2025-12-31", provider="Beta"
        ),
        make_policy("inside", "29A.111", "2025-06-01", "2025-06-30"),
        make_policy("renewed early", "29A-111", "2025-12-31", "2026-12-30"),
        make_policy("renewed in time", "29A-111", "2026-12-31", "2027-12-30"),
        make_policy(
            "other product", "29A-111", "2025-01-01", "2025-12-31", product="Liability"
        ),
        make_policy("in parts", "30B-2", "2025-01-01", "2025-01-10"),
        make_policy("in parts", "30B-2", "2025-01-01", "2025-12-31"),
    ]
    assert answer(
        "overlapping_covers", "entry_id earlier_entry_id overlap_days kind", sales
    ) == [
        (2, 1, 365, "double_cover"),
        (3, 1, 30, "double_cover"),
        (4, 1, 1, "early_renewal"),
        (7, 8, 10, "same_contract"),
    ]


def test_book_scorecard(answer):
    invalid_sales = [
        C2 | {"seller_ref": "555"},
        C2 | {"amount": "?"},
        C2 | {"paid_date": "?"},
        C2 | {"provider": "Beta"},
    ]
    raw_rows = scenario.make_snapshot_rows(
        MORNING, [C2, C3, C1, *invalid_sales, {"amount": 99}]
    )
    columns = "sales without_seller without_amount without_date without_rate usable usable_share"
    assert answer("book_scorecard", columns, rates=[RATE, RATE], raw_rows=raw_rows) == [
        (7, 1, 1, 1, 3, 2, 2 / 7)
    ]


def test_corrected_sales(answer):
    def make_shared_sales(*sellers: str) -> list[dict]:
        return [
            C1 | {"contract_no": "shared", "seller_ref": seller, "amount": 5000}
            for seller in sellers
        ]

    def make_liability_rows(
        fetched_at: datetime, *sales: tuple[int, str, int]
    ) -> list[dict]:
        fields = ("paid_date", "seller_ref", "amount", "product")
        rows = [
            dict(zip(fields, (date(2026, 3, day), seller, amount, "P")))
            for day, seller, amount in sales
        ]
        return sheet_rows(
            1,
            LIABILITY_LAYOUT.sheet,
            fetched_at,
            make_sales_grid(LIABILITY_LAYOUT, map(as_typed, rows)),
        )

    raw_rows = [
        *scenario.make_snapshot_rows(
            MORNING, [*make_shared_sales("901", "902"), C1, C2, C3]
        ),
        *scenario.make_snapshot_rows(
            EVENING,
            [
                C4,
                C2 | {"amount": 7000},
                C1 | {"seller_ref": "903"},
                *make_shared_sales("901", "903"),
            ],
        ),
        *make_liability_rows(MORNING, (1, "901", 2000), (2, "901", 3000)),
        *make_liability_rows(
            EVENING,
            (1, "901", 2500),
            (2, "901", 3000),
            (2, "901", 4000),
            (2, "902", 4000),
        ),
    ]
    assert answer(
        "corrected_sales",
        "sale seller amount_before amount_after change",
        raw_rows=raw_rows,
    ) == [
        ("2026-03-01 | P | ", "901", 2000, 2500, "amount"),
        ("C2", "903", 1_100_000, 7000, "amount"),
        ("C3", "902", 2_200_000, None, "removed"),
        ("shared", "902", 5000, None, "seller"),
        ("shared", "903", None, 5000, "seller"),
    ]


def test_orphan_policies_are_assigned_to_first_active_leader(answer):
    leaders = [("MINH", "Dana"), ("Gone", "Dana"), ("An", "Nobody"), (None, None)]
    terminated_agents = [
        person(
            f"L{index}",
            f"L{index}",
            f"7{index}",
            "AG",
            "10",
            status="T",
            sm_name=manager,
            sd_name=director,
        )
        for index, (manager, director) in enumerate(leaders)
    ]
    roster = [
        *ROSTER,
        person("M2", "Gone", "905", "SM", "11", status="T"),
        *terminated_agents,
    ]
    sellers = ("70", "71", "72", "73", "5", "903")
    sales = [
        sale(seller, seller, f"insured {seller}", "DIRECT", date(2025, 3, 20), 1)
        for seller in sellers
    ]
    assert answer("orphan_policies", "entry_id reason hand_to", sales, roster) == [
        (1, "seller_inactive", "MINH"),
        (2, "seller_inactive", "Dana"),
        (3, "seller_inactive", "ĐÀO THỬ MẪU"),
        (4, "seller_inactive", "ĐÀO THỬ MẪU"),
        (5, "unknown_seller", "ĐÀO THỬ MẪU"),
    ]


def test_rate_gaps(answer):
    rates = [
        RATE | {"valid_to": date(2026, 2, 28)},
        RATE | {"valid_from": date(2026, 3, 10), "valid_to": date(2026, 4, 5)},
    ]
    assert answer("rate_gaps", "gap_from gap_to sales amount", rates=rates) == [
        (date(2023, 3, 1), date(2025, 12, 31), 2, 4_000_000),
        (date(2026, 3, 1), date(2026, 3, 9), 1, 2_200_000),
        (date(2026, 4, 6), date(2026, 4, 30), 0, 0),
    ]


def test_rate_change_impact(answer):
    rates = [
        RATE | {"valid_to": date(2026, 3, 8)},
        RATE | {"valid_from": date(2026, 3, 9), "bonus_rate": Decimal("0.2")},
    ]
    actual = answer(
        "rate_change_impact", "commission at_earlier_rates difference", rates=rates
    )
    assert actual == [(655_000, 555_000, 100_000)]


def test_director_mismatches(answer):
    roster = [
        *ROSTER[:2],
        ROSTER[2] | {"sd_name": "Other"},
        ROSTER[3] | {"sd_name": "DANA"},
    ]
    actual = answer(
        "director_mismatches",
        "agent_code sd_name manager_sd_name amount",
        roster=roster,
    )
    assert actual == [("A1", "Other", "Dana", 1_100_000)]


def test_commission_statements(answer):
    january = date(2026, 1, 1)
    march = date(2026, 3, 1)
    sales = [C2, C3, C2 | {"paid_date": date(2026, 1, 9)}]
    assert answer(
        "commission_statements",
        "role payee month commission incentive year_to_date",
        sales,
    ) == [
        ("AG", "A1", january, 100_000, 0, 100_000),
        ("AG", "A1", march, 100_000, 0, 200_000),
        ("AG", "M1", march, 200_000, 0, 200_000),
        ("SD", "DANA", january, 20_000, 0, 20_000),
        ("SD", "DANA", march, 60_000, 15_000, 95_000),
        ("SM", "", march, 100_000, 20_000, 120_000),
        ("SM", "MINH", january, 50_000, 0, 50_000),
        ("SM", "MINH", march, 50_000, 10_000, 110_000),
    ]


def test_unlabelled_renewals(answer):
    start_dates = {"near": date(2026, 3, 18), "farther": date(2026, 3, 30)}
    renewals = [
        sale(contract, "904", "TO LAN", "RENEW", start, 5)
        for contract, start in start_dates.items()
    ]
    outside_window = [
        sale(str(start), "904", "Hồ Vy", "Direct", start, 1)
        for start in (date(2025, 1, 1), date(2026, 2, 15))
    ]
    sales = [*SALES, *renewals, C2 | {"sale_channel": "Direct"}, *outside_window]
    assert answer(
        "unlabelled_renewals", "entry_id successor_entry_id days_apart", sales
    ) == [(4, 5, -2)]


def test_renewal_chains(answer):
    sales = [
        sale(str(year), "903", "Lê Hà", "Renew", date(year, 5, 1), year % 10)
        for year in (2021, 2023, 2024, 2025)
    ]
    actual = answer(
        "renewal_chains", "entry_id renewals last_entry_id chain_amount", sales
    )
    assert actual == [(1, 0, 1, 1), (2, 2, 4, 12), (3, 1, 4, 9), (4, 0, 4, 5)]


def test_roster_conflicts(answer):
    roster = [
        *ROSTER,
        person("M2", "AN", "0902", "Pre-sm", " 10"),
        person("A2", "Chi", "000", "AG", "11", sm_name="Minh", referrer_phone="777"),
    ]
    assert answer("roster_conflicts", "staff_row problem", roster=roster) == [
        *(
            (2, "repeated_phone"),
            (2, "shared_team"),
            (3, "namesake"),
            (4, "repeated_code"),
        ),
        *((5, "namesake"), (5, "repeated_phone"), (5, "shared_team")),
        *(
            (6, "no_phone"),
            (6, "repeated_code"),
            (6, "unknown_manager"),
            (6, "unknown_referrer"),
        ),
    ]
