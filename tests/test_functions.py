"""Test parsers, keys and display formats. All names and malformed strings are synthetic."""

from __future__ import annotations

import sys
import unicodedata
from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coverledger.config import DEFAULTS
from coverledger.functions import text
from coverledger.functions.columns import list_position
from coverledger.functions.dates import parse_date
from coverledger.functions.display import grouped_digits, percent_text
from coverledger.functions.keys import customer_key, without_zeros
from coverledger.functions.money import rounded_ratio, parse_money
from coverledger.plans.intake.cleaning import canonical_channel
from tests.builders import make_dataframe

few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)


def apply_to_cells(spark, function, cells) -> dict:
    df = make_dataframe(
        spark, {"cell": "string"}, [(cell,) for cell in cells]
    ).repartition(1)
    return dict(df.select("cell", function("cell")).collect())


def assert_outputs_equal(spark, function, expected: dict) -> None:
    assert apply_to_cells(spark, function, expected) == expected


def test_parse_date_handles_all_supported_formats(spark):
    date_strings = [
        *(
            "2025-3-5",
            "2025-03-05 10:30:00",
            "2025-03-05T10:30",
            "05/03/2025",
            "2025/03/05",
            "5 / 3 / 2025",
        ),
        *(
            "5/3/25",
            "5/3/025",
            "5/3/5",
            "05-03-2025",
            "05-03-25",
            "05.03.2025",
            "20250305",
            "5 Mar 2025",
        ),
        *(
            "5 MAR 2025",
            "March 5, 2025",
            "05/03/2025 10:30",
            "\xa0 05/03/2025\n",
            "5.3.2025 7:05:59",
        ),
    ]
    assert_outputs_equal(
        spark, parse_date, dict.fromkeys(date_strings, date(2025, 3, 5))
    )


def test_parse_date_handles_short_years_and_swapped_fields(spark):
    expected = {
        "2025-25-03": date(2025, 3, 25),
        "03/25/2025": date(2025, 3, 25),
        "2025/25/03": date(2025, 3, 25),
        "5/3/30": date(2030, 3, 5),
        "5/3/31": date(1931, 3, 5),
        "98/3/5": date(1998, 3, 5),
        "31/3/5": date(2025, 3, 31),
        "29/2/24": date(2024, 2, 29),
        "1/1/1901": date(1901, 1, 1),
    }
    assert_outputs_equal(spark, parse_date, expected)


def test_parse_date_returns_null_for_invalid_input(spark):
    invalid_values = [
        *(
            None,
            "",
            "nan",
            "NaT",
            "abc",
            "45721",
            "12/03",
            "2025-02-30",
            "31/02/2025",
            "31/02/25",
            "29/2/25",
        ),
        *(
            "13/13/2025",
            "0/3/2025",
            "03-25-2025",
            "03.25.2025",
            "20252503",
            "31.12.1900",
            "1900-12-31",
        ),
        *("1/1/10000", "5 Foo 2025", "Smarch 5, 2025", "٥/٣/٢٠٢٥", "9" * 50 + "/1/1"),
    ]
    assert_outputs_equal(spark, parse_date, dict.fromkeys(invalid_values))


@few_examples
@given(days=st.lists(st.dates(date(1901, 1, 1)), min_size=40, max_size=40))
def test_parse_date_round_trips_formatted_dates(spark, days):
    formats = (
        "%d/%m/%Y",
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%Y%m%d",
        "%d-%m-%Y 08:15",
    )
    assert_outputs_equal(
        spark, parse_date, {day.strftime(fmt): day for day in days for fmt in formats}
    )


def test_parse_money_formats(spark):
    expected = {
        **dict.fromkeys(
            ["1.234.567 đ", "1,234,567", "1234567", "1 234 567 VND", "1.234.567."],
            1_234_567,
        ),
        **dict.fromkeys(["66.000", "66000.0", "66", "0" * 60 + "66"], 66_000),
        **dict.fromkeys(
            [None, "", "abc", "...", ",", "9223372036854775808", "9" * 400]
        ),
        "1.234,50": 1234,
        "1.235,50": 1236,
        "1.234.56": 1235,
        "66,5": 66_500,
        ".5": 500,
        "12..34": 1234,
        ".12.34": 1234,
        "999": 999_000,
        "1000": 1000,
        "0": 0,
        "-500.000": 500_000,
        "1,234.56": 123_456,
        "9223372036854775807": 2**63 - 1,
    }
    assert_outputs_equal(spark, parse_money, expected)


def test_parse_money_thousands_scaling_can_be_disabled(spark):
    assert_outputs_equal(
        spark, lambda cell: parse_money(cell, thousands_below=0), {"66": 66, "66,5": 66}
    )


@few_examples
@given(amounts=st.lists(st.integers(1000, 2**63 - 1), min_size=40, max_size=40))
def test_parse_money_round_trips_formatted_amounts(spark, amounts):
    expected = {
        f"{amount:,} đ".replace(",", separator): amount
        for amount in amounts
        for separator in (".", ",", " ", "")
    }
    assert_outputs_equal(spark, parse_money, expected)


@few_examples
@given(
    cells=st.lists(
        st.text("0123456789/.,-: \nMar", max_size=14), min_size=100, max_size=100
    )
)
def test_parsers_never_raise(spark, cells):
    assert set(
        apply_to_cells(
            spark, lambda cell: F.struct(parse_date(cell), parse_money(cell)), cells
        )
    ) == set(cells)


def test_whitespace_matches_unicode_definition():
    spaces = {chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_squeeze_trims_and_collapses_whitespace(spark):
    expected = {
        " a\n\tb   c ": "a b c",
        "a\xa0b": "a\xa0b",
        "\xa0a \xa0b\n": "a b",
        " \t": "",
        None: None,
    }
    assert_outputs_equal(spark, text.squeeze, expected)
    assert_outputs_equal(spark, lambda cell: text.squeeze(text.squeeze(cell)), expected)


def test_contract_numbers_are_normalized(spark):
    expected = {
        " HD\N{EN DASH}01\N{FRACTION SLASH}25  A ": "HD-01/25 A",
        "e\N{COMBINING ACUTE ACCENT}\xa0\N{MINUS SIGN}1": "é -1",
        "\n": "",
        None: None,
    }
    assert_outputs_equal(spark, text.normalize_contract, expected)


def test_fold_accents_matches_unicode_decomposition(spark):
    def strip_accents(word: str) -> str:
        decomposed = unicodedata.normalize("NFD", word)
        return unicodedata.normalize(
            "NFC", "".join(c for c in decomposed if unicodedata.category(c)[0] != "M")
        )

    words = ["Đặng Thị Ánh", "Ưu Ơn", "Ærø Ångström", "Ελένη", "Йошкар", "김민준"]
    variants = [
        unicodedata.normalize(form, word) for word in words for form in ("NFC", "NFD")
    ]
    assert_outputs_equal(
        spark, text.fold_accents, {word: strip_accents(word) for word in variants}
    )


def test_customer_key_skips_missing_parts(spark):
    birth_date = date(1990, 1, 2)
    customers = [
        (birth_date, "Đặng Thị Ánh"),
        (None, "LÊ  AN"),
        (birth_date, None),
        (None, " "),
        (None, None),
    ]
    keys_df = make_dataframe(
        spark, {"insured_dob": "date", "insured_name": "string"}, customers
    ).select(customer_key())
    assert [key for (key,) in keys_df.collect()] == [
        "19900102đangthianh",
        "lean",
        "19900102",
        None,
        None,
    ]


def test_key_sheet_name_and_list_position_helpers(spark):
    assert_outputs_equal(
        spark,
        without_zeros,
        {"00901": "901", " 0901": " 0901", "000": None, "": None, None: None},
    )
    assert_outputs_equal(
        spark,
        text.safe_sheet_name,
        {"BHYT/BHXH": "BHYTBHXH", "[a]:\\?*" + "b" * 40: "a" + "b" * 30},
    )
    assert_outputs_equal(
        spark,
        lambda cell: list_position(cell, ["x", "y"]),
        {"x": 1, "y": 2, "z": None, None: None},
    )


def test_configured_values_are_matched_literally(spark):
    values = ["it's", "a\\b", "${spark.app.name}", "50%", "x' OR '1"]
    assert_outputs_equal(
        spark,
        lambda cell: text.matches(cell, values),
        {**dict.fromkeys(values, True), "x": False},
    )


def test_channels_map_to_canonical_names(spark):
    expected = {
        **dict.fromkeys(["Standard", "HO", "elite", None], "Core Agency"),
        "H.O": "H.O",
        "CTV_TSA (TSA2)": "CTV_TSA (TSA 2)",
        "direct team": "Direct",
    }
    assert_outputs_equal(
        spark, lambda cell: canonical_channel(cell, DEFAULTS), expected
    )


def test_ratios_round_half_away_from_zero(spark):
    expected = {
        (3, 20_000): Decimal("0.0002"),
        (-3, 20_000): Decimal("-0.0002"),
        (3 * 10**14 - 1, 2 * 10**18): Decimal("0.0001"),
        (11, 40): Decimal("0.275"),
        (None, 5): None,
        (5, 0): 0,
        (5, None): 0,
    }
    pairs_df = make_dataframe(spark, {"part": "bigint", "whole": "bigint"}, expected)
    rows = pairs_df.select("*", rounded_ratio("part", "whole")).collect()
    assert {
        (numerator, denominator): ratio for numerator, denominator, ratio in rows
    } == expected


def test_display_formats(spark):
    def to_decimal(cell):
        return F.col(cell).cast("decimal(20,6)")

    expected_grouped = {
        "1234567.5": "1,234,568",
        "2.5": "3",
        "-1000.5": "-1,001",
        "-0.4": "0",
        None: "0",
    }
    assert_outputs_equal(
        spark, lambda cell: grouped_digits(to_decimal(cell)), expected_grouped
    )
    assert_outputs_equal(
        spark,
        lambda cell: percent_text(to_decimal(cell)),
        {"0.275": "27.50%", "12": "1200.00%", None: ""},
    )
