"""Tests for customer entity resolution. All names, phone numbers and license plates are synthetic."""

from __future__ import annotations

import random
import string
from collections import Counter
from datetime import date

from coverledger import schemas
from coverledger.config import DEFAULTS
from coverledger.plans.customers import resolution
from tests.builders import make_dataframe, add_row_numbers
from tests.scenario import sale

FATHER, SON = date(1960, 1, 1), date(1990, 5, 5)


def policy(
    who: str,
    name: str | None,
    born: date | None = None,
    phone: str | None = None,
    plate: str | None = None,
):
    return {
        "who": who,
        "insured_name": name,
        "insured_dob": born,
        "customer_phone": phone,
        "plate": plate,
    }


def resolve(spark, policies: list[dict]) -> list:
    sales_df = make_dataframe(
        spark, schemas.LEDGER, add_row_numbers("entry_id", policies)
    )
    return sorted(resolution.resolve_customers(sales_df, DEFAULTS).collect())


def test_resolves_customers_by_each_match_rule(spark):
    policies = [
        policy("spelling", "Trần Thị Hoa", SON),
        policy("spelling", "TRAN THI  HOA", SON),
        policy("spelling", "Trần Thị Hoaa", SON),
        policy("spelling", "Trần Thị Hoa", plate="29A-111"),
        policy("spelling", "Trần Thị Ho", plate="29a 111"),
        policy("spelling", "Khách lẻ", plate="29A-111"),
        policy("father", "Lê Văn Nam", FATHER, phone="0911"),
        policy("father", "Lê Văn Nam", phone="911"),
        policy("father", "Lê Văn Nam", FATHER, phone="0933"),
        policy("son", "Lê Văn Nam", SON, phone="0933"),
        policy("either of them", "Lê Văn Nam", phone="0933"),
        policy("any namesake", "Lê Văn Nam"),
        policy("relative", "Phạm Thu Lan", phone="0911"),
        policy("walk-in", "Khách lẻ", plate="30B-222"),
        policy("walk-in", "KHACH LE", plate="30B-222"),
        policy("other walk-in", "Khách lẻ", plate="30B-333"),
        policy("walk-in without a vehicle", "Khách lẻ"),
        policy("nameless", None, SON),
        policy("also nameless", None, SON),
        policy("blank", " ", phone="000", plate=""),
    ]
    true_labels = [row["who"] for row in policies]
    actual = [(row.customer_id, row.policies) for row in resolve(spark, policies)]
    assert actual == [
        (true_labels.index(label) + 1, true_labels.count(label))
        for label in true_labels
    ]


def test_same_name_customers_stay_distinct_regardless_of_unrelated_sales(spark):
    policies = [
        *(policy(plate, "Đỗ Minh Anh", plate=plate) for plate in ("1A", "2B", "2B")),
        *(policy(phone, "Vũ Thu Hà", phone=phone) for phone in ("091", "092")),
        *(policy("fleet owner", "Hồ Gia Bảo", SON, plate=f"9C{i}") for i in range(70)),
        policy("fleet owner", "Hồ Gia Bảo", plate="9c-7"),
    ]
    unique_name_policies = [
        policy("", f"Khác {letter * 3}", FATHER) for letter in string.ascii_lowercase
    ]
    shared_name_policies = [
        *unique_name_policies,
        *({**row, "insured_dob": date(1970, 1, 1)} for row in unique_name_policies),
    ]
    true_labels = [row["who"] for row in policies]
    for unrelated_policies in ([], unique_name_policies, shared_name_policies):
        customer_ids = [
            row.customer_id for row in resolve(spark, policies + unrelated_policies)
        ]
        assert customer_ids[: len(true_labels)] == [
            true_labels.index(label) + 1 for label in true_labels
        ]


def test_pairwise_precision_and_recall_with_typos_nulls_and_shared_names(spark):
    rng, policies = random.Random(1), []
    names = ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(3000)]
    for person_id in range(600):
        name = rng.choice(names)
        dob = date.fromordinal(rng.randrange(715_000, 730_000))
        for _ in range(rng.randint(1, 6)):
            typo_pos = rng.randrange(len(name))
            entered_name = rng.choices(
                [name, name[:typo_pos] + name[typo_pos + 1 :], "Khách lẻ"], [85, 8, 7]
            )[0]
            identifiers = rng.choices(
                [
                    {"born": dob, "phone": f"09{person_id}"},
                    {"plate": f"P{person_id}"},
                    {},
                ],
                [5, 4, 1],
            )[0]
            policies.append(policy(str(person_id), entered_name, **identifiers))

    def count_pairs(labels) -> int:
        return sum(size * (size - 1) // 2 for size in Counter(labels).values())

    true_labels = [row["who"] for row in policies]
    customer_ids = [row.customer_id for row in resolve(spark, policies)]
    assert count_pairs(zip(true_labels, customer_ids)) > 0.97 * count_pairs(
        customer_ids
    )
    assert count_pairs(zip(true_labels, customer_ids)) > 0.80 * count_pairs(true_labels)


def test_renewals_are_reassigned_to_resolved_customers(spark):
    sale_date = date(2025, 3, 1)
    renewal_date = date(2026, 3, 1)
    sales = [
        {**sale("typo", "1", "Trần Thị Hoa", "Direct", sale_date, 10), "plate": "A"},
        {
            **sale("its renewal", "1", "Trần Thị Hoaa", "Renew", renewal_date, 20),
            "plate": "A",
        },
        {**sale("walk-in", "1", "Khách lẻ", "Direct", sale_date, 30), "plate": "B"},
        {
            **sale(
                "someone else's renewal", "1", "Khách lẻ", "Renew", renewal_date, 40
            ),
            "plate": "C",
        },
        {
            **sale("other walk-in", "1", "Khách lẻ", "Direct", sale_date, 50),
            "plate": "D",
        },
        {
            **sale("their own renewal", "1", "Khách lẻ", "Renew", renewal_date, 60),
            "plate": "D",
        },
        sale("plain", "1", "Vũ Nam", "Direct", sale_date, 70),
        sale("plain renewal", "1", "VU NAM", "Renew", renewal_date, 80),
    ]
    changes_df = resolution.resolved_renewals(
        make_dataframe(spark, schemas.LEDGER, add_row_numbers("entry_id", sales)),
        DEFAULTS,
    )
    assert sorted(
        changes_df.select(
            "entry_id", "keyed_entry_id", "renewal_entry_id", "change"
        ).collect()
    ) == [
        (1, None, 2, "found"),
        (3, 4, None, "dropped"),
        (5, 4, 6, "replaced"),
    ]
