"""Generate random tables from low-cardinality value pools to produce frequent key collisions, ties and nulls.

All people, phone numbers and corrupted cells are synthetic test data.
"""

from __future__ import annotations

import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal

from coverledger import schemas
from coverledger.sources.layouts import SALES_LAYOUTS
from tests.builders import add_row_numbers, sheet_rows, make_sales_grid

STAFF = [
    "Lê An",
    "LÊ AN",
    " Lê An",
    "Vũ Bình",
    "Tô Chi",
    "ĐÀO THỬ MẪU",
    "901",
    "",
    None,
]
PHONES = [
    *(f"{zeros}9{number:02d}" for number in range(1, 25) for zeros in ("", "0")),
    "000",
    "",
    " 901",
    None,
]
CODES = [*(f"A{number}" for number in range(12)), " A1", "a2", "", None]
INSURED = [
    "Đỗ Hà",
    "ĐỖ HÀ",
    unicodedata.normalize("NFD", "Đỗ  Hà"),
    "Do Ha",
    "Đỗ Hào",
    "Hà",
    "A",
    "B",
    " ",
    None,
]
PRODUCTS = [
    "VCOTO",
    "vcoto",
    "Care_New",
    "Xe máy",
    "Trách nhiệm sản phẩm",
    "Trách nhiệm Dân sự ô tô",
    "",
    None,
]
PROVIDERS = ["Alpha", " ALPHA ", "alpha", "Kappa", "", None]
CHANNELS = [
    "Renew",
    "Renew",
    "DIRECT renew",
    "RENEW",
    "Direct",
    "DIRECT",
    "CD",
    "HO",
    "h.o",
    None,
]
LINES = ["BHSK", "BHSK", "BHOTO", "BHXM", "BHRR", "", None]
AMOUNTS = [
    0,
    5,
    50,
    1100,
    1100,
    21_000,
    1_234_567,
    2_500_000,
    9_000_000_000,
    -3350,
    None,
]
RATES = [Decimal(rate) for rate in ("0.145", "0.03125", "0.00755", "0.01", "0")] + [
    None
]
DAYS = [
    *(date(2026, 3, day) for day in (1, 2, 15, 16, 16, 17, 26, 27, 31)),
    *(date(year, 3, day) for year in (2023, 2024, 2025, 2025, 2027) for day in (1, 16)),
    *(
        date(2026, 2, 28),
        date(2026, 4, 30),
        date(2026, 5, 1),
        date(2025, 8, 31),
        date(2025, 9, 1),
    ),
    *(date(1926, 3, 2), date(2062, 3, 9), None, None),
]
DATE_TEXTS = [
    *(
        "16/03/2026",
        "1/3/26",
        "2026-03-16 10:30:00",
        "2026-16-3",
        " 03/20/2026\n",
        "2026/3/5",
        "5 / 3 / 6",
    ),
    *(
        "16/3/2025",
        "16-03-25",
        "20.04.2026",
        "20250301",
        "5 mar 2026",
        "MARCH 31, 2026",
        "9/3/026 7:05",
    ),
    *("31/02/2026", "1900-01-01", "45721", "13.13.2026", "nan", "#REF!", " ", "", None),
]
MONEY_TEXTS = [
    "1.100.000 đ",
    "1,234.56",
    "66,5",
    "1.234,50",
    "-500.000",
    "(7,000)",
    "0",
    "9" * 25,
    "...",
    "",
    None,
]
FETCH_TIMESTAMPS = [
    datetime(2026, 3, 15, 17, 28),
    datetime(2026, 3, 16, 7, 22),
    datetime(2026, 3, 16, 16, 11),
]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "policy_ledger": add_row_numbers(
            "entry_id", _add_duplicates(rng, [_generate_sale(rng) for _ in range(900)])
        ),
        "roster": add_row_numbers(
            "staff_row",
            _add_duplicates(rng, [_generate_person(rng) for _ in range(90)]),
        ),
        "rate_card": add_row_numbers(
            "rate_row", _add_duplicates(rng, [_generate_rate(rng) for _ in range(60)])
        ),
        "sheet_rows": [
            row for book_id in range(4) for row in _generate_workbook_rows(rng, book_id)
        ],
        "staff_sheet": add_row_numbers(
            "row_no", [_generate_raw_person(rng) for _ in range(90)]
        ),
    }


def _sample_fields(rng: random.Random, **pools: list) -> dict:
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_sale(rng: random.Random) -> dict:
    sale = _sample_fields(
        rng,
        paid_date=DAYS,
        seller_ref=["0901"] * 35 + PHONES + STAFF + ["a1", "9 02", "991", "9x1"],
        product=PRODUCTS,
        provider=PROVIDERS,
        amount=AMOUNTS,
        sale_channel=CHANNELS,
        line=LINES,
        contract_no=[f"C{number}" for number in range(900)] + ["", None] * 100,
        insured_name=["Khách lẻ"] * 20
        + INSURED
        + [f"Lý {number}" for number in range(30)],
        insured_dob=[date(1990, 1, 2), date(1985, 7, 8), None, None, None],
        buyer_name=["Lê An", None],
        start_date=DAYS,
        end_date=DAYS,
        customer_phone=[f"0{number}" for number in range(200)] + [None] * 400,
        plate=[str(number) for number in range(200)] + ["", None] * 200,
    )
    delay = timedelta(hours=rng.choice([0, 9, 17, 24 * 16, 24 * 50]))
    paid_date = sale["paid_date"]
    return {
        **sale,
        "entered_at": rng.choice(
            [None, *[paid_date and datetime(*paid_date.timetuple()[:3]) + delay] * 5]
        ),
    }


def _generate_person(rng: random.Random) -> dict:
    return _sample_fields(
        rng,
        agent_code=CODES,
        agent_name=STAFF,
        phone=PHONES,
        title=["AG", "AG", "AG", "ag", "SM", "SM", "sm", "Pre-SM", "SD", "CTV", None],
        status=["A", "A", "P", "T", "a", None],
        channel=["Direct"] * 4 + ["direct", "Elite", None],
        team_code=["1", "1", " 1", "2", "", None],
        sm_name=STAFF,
        sd_name=STAFF,
        sd_code=CODES,
        referrer_phone=PHONES,
        hire_date=DAYS,
    )


def _generate_rate(rng: random.Random) -> dict:
    return _sample_fields(
        rng,
        provider=PROVIDERS,
        product=PRODUCTS,
        valid_from=[date(2023, 1, 1), date(2025, 9, 1), date(2026, 3, 16), None],
        valid_to=[
            date(2025, 8, 31),
            date(2026, 3, 16),
            date(2026, 12, 31),
            date(2026, 12, 31),
            None,
        ],
        contest=[1, 1, 0, None],
        **dict.fromkeys(schemas.columns_of_type(schemas.RATE_CARD, "decimal"), RATES),
    )


def _add_string_noise(rng: random.Random, row: dict) -> dict:
    templates = ["{}"] * 8 + [
        " {}\t",
        "\xa0{}\r\n",
        "{}  x",
        "{}\xa0x",
        "{}\N{EN DASH}1\N{FRACTION SLASH}2",
    ]
    return {
        name: rng.choice(templates).format(text) if isinstance(text, str) else text
        for name, text in row.items()
    }


def _generate_raw_person(rng: random.Random) -> dict:
    channels = [
        "Direct",
        "kênh direct 2",
        "DIRECT",
        "Elite",
        "CTV_TSA (TSA2)",
        "Standard",
        None,
    ]
    person = _add_string_noise(
        rng, {**_generate_person(rng), "channel_raw": rng.choice(channels)}
    )
    return {
        **person,
        **_sample_fields(
            rng, hire_date=DATE_TEXTS, title_date=DATE_TEXTS, dob=DATE_TEXTS
        ),
    }


def generate_raw_sale(rng: random.Random) -> dict:
    """Generate a sale with unparsed string values, simulating manual entry in a sales workbook."""
    date_pools = dict.fromkeys(
        schemas.columns_of_type(schemas.SALE, "date"), DATE_TEXTS
    )
    return {
        **_add_string_noise(rng, _generate_sale(rng)),
        **_sample_fields(rng, amount=MONEY_TEXTS, **date_pools),
    }


def _generate_workbook_rows(rng: random.Random, book_id: int) -> list[dict]:
    rows = sheet_rows(
        book_id,
        "[?]",
        rng.choice(FETCH_TIMESTAMPS),
        [["a", "a", None, None, "a_1"], [], list("abcdefg")],
    )
    for layout in rng.sample(SALES_LAYOUTS, 6):
        header, *sales = make_sales_grid(
            layout, [generate_raw_sale(rng) for _ in range(25)]
        )
        title_rows = (
            [["Sổ cấp đơn"]] * rng.choice([0, 1, 2, 6]) if layout.header_words else []
        )
        for fetched_at in rng.sample(FETCH_TIMESTAMPS, rng.randint(1, 3)):
            snapshot_header = rng.choice(
                [header] * 5 + [header + header[:1], header[:-1], None]
            )
            snapshot_sales = [
                rng.choice([sale] * 8 + [None, [], sale[:5], sale + [""], sales[0]])
                for sale in sales
            ]
            rows += sheet_rows(
                book_id,
                layout.sheet,
                fetched_at,
                [*title_rows, snapshot_header, *snapshot_sales],
            )
    return rows
