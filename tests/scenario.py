"""Test data for a single branch, small enough to verify its reports by hand. All people are fictional."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession

from coverledger import schemas
from coverledger.config import Settings
from coverledger.sources.layouts import SALES_LAYOUTS
from coverledger.sources.tables import Inputs
from tests.builders import make_dataframe, add_row_numbers, sheet_rows, make_sales_grid

SETTINGS = Settings(run_date=date(2026, 3, 15))
CAR_LAYOUT = next(layout for layout in SALES_LAYOUTS if layout.line == "BHOTO")


def person(
    code: str, name: str, phone: str, title: str, team: str, **overrides
) -> dict:
    defaults = {
        "status": "A",
        "channel": "Direct",
        "sd_name": "Dana",
        "hire_date": date(2024, 1, 1),
    }
    return (
        {
            "agent_code": code,
            "agent_name": name,
            "phone": phone,
            "title": title,
            "team_code": team,
        }
        | defaults
        | overrides
    )


def sale(
    contract: str, seller: str, insured: str, channel: str, paid_date: date, amount: int
) -> dict:
    coverage_fields = {
        "paid_date": paid_date,
        "start_date": paid_date,
        "end_date": paid_date + timedelta(days=364),
        "amount": amount,
    }
    contract_fields = {
        "contract_no": contract,
        "seller_ref": seller,
        "insured_name": insured,
        "sale_channel": channel,
    }
    return (
        {"product": "VCOTO", "provider": "Alpha", "line": "BHOTO"}
        | coverage_fields
        | contract_fields
    )


ROSTER = [
    person("D1", "Dana", "901", "SD", "1"),
    person("M1", "Minh", "902", "SM", "10"),
    person("A1", "An", "903", "AG", "10", sm_name="Minh"),
    person(
        "A2",
        "Binh",
        "904",
        "AG",
        "10",
        sm_name="Minh",
        referrer_phone="903",
        hire_date=date(2026, 3, 2),
    ),
]
SALES = [
    sale("C1", "0903", "Lê Hà", "Direct", date(2025, 3, 15), 1_000_000),
    sale("C2", "0903", "LE HA", "Renew", date(2026, 3, 15), 1_100_000),
    sale("C3", "0902", "Vũ Nam", "Direct", date(2026, 3, 2), 2_200_000),
    sale("C4", "0904", "Tô Lan", "Direct", date(2025, 3, 21), 3_000_000),
]
RATE = {
    "provider": "Alpha",
    "product": "VCOTO",
    "valid_from": date(2026, 1, 1),
    "valid_to": date(2026, 12, 31),
    "bonus_rate": Decimal("0.10"),
    "sm_or_rate": Decimal("0.05"),
    "sd_or_rate": Decimal("0.02"),
    "sm_io_rate": Decimal("0.01"),
    "sd_io_rate": Decimal("0.005"),
    "contest": 1,
}


def inputs(spark: SparkSession, sales=SALES, roster=ROSTER, rates=(RATE,)) -> Inputs:
    return Inputs(
        make_dataframe(spark, schemas.LEDGER, add_row_numbers("entry_id", sales)),
        make_dataframe(spark, schemas.ROSTER, add_row_numbers("staff_row", roster)),
        make_dataframe(spark, schemas.RATE_CARD, add_row_numbers("rate_row", rates)),
    )


def as_typed(row: dict) -> dict:
    return {
        name: f"{value:%d/%m/%Y}" if isinstance(value, date) else str(value)
        for name, value in row.items()
    }


def make_raw_staff_rows() -> list[dict]:
    return add_row_numbers(
        "row_no", [as_typed({**row, "channel_raw": "kênh direct"}) for row in ROSTER]
    )


def make_snapshot_rows(fetched_at: datetime, sales=SALES) -> list[dict]:
    return sheet_rows(
        1,
        CAR_LAYOUT.sheet,
        fetched_at,
        make_sales_grid(CAR_LAYOUT, map(as_typed, sales)),
    )
