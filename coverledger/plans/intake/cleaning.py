"""Parse and normalize raw sales and staff rows into typed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger import schemas
from coverledger.config import Settings
from coverledger.functions.columns import first_match
from coverledger.functions.dates import parse_date
from coverledger.functions.keys import without_zeros
from coverledger.functions.money import parse_money
from coverledger.functions.text import (
    matches,
    normalize_contract,
    squeeze,
    strip_whitespace,
)
from coverledger.plans.intake.sheets import ROW_KEY

SALE_DATES = schemas.columns_of_type(schemas.SALE, "date")
STAFF_DATES = schemas.columns_of_type(schemas.CLEAN_ROSTER, "date")

# Placeholder strings that export tools write for empty cells.
NULL_TOKENS = ("", "None", "nan", "NaT")


def clean_sales(conformed: DataFrame, settings: Settings) -> DataFrame:
    """Parse and normalize the columns of conformed sales. Unparseable values become null.

    The channel director's head-office sales are moved to the director's own channel and flagged as ``reassigned``.
    """
    parsed = conformed.withColumns(
        {
            **{
                name: squeeze(name)
                for name in schemas.columns_of_type(schemas.SALE, "string")
            },
            **{name: parse_date(name) for name in SALE_DATES},
            "amount": parse_money("amount", settings.thousands_below),
            "contract_no": normalize_contract("contract_no"),
        }
    )
    director = settings.director
    matches_name_or_code = matches(
        "upper(seller_ref)", containing=[director.name.upper(), director.code.upper()]
    )
    is_director_sale = matches_name_or_code | (
        without_zeros("seller_ref") == director.phone.lstrip("0")
    )
    is_head_office = matches(
        "upper(sale_channel)", exactly=settings.channels.head_office
    )
    flagged = parsed.withColumn(
        "reassigned", F.coalesce(is_head_office & is_director_sale, F.lit(False))
    )
    channel = F.when(F.col("reassigned"), director.title).otherwise(
        F.col("sale_channel")
    )
    return flagged.withColumn("sale_channel", channel)


def clean_roster(staff: DataFrame, settings: Settings) -> DataFrame:
    """Build the typed roster: drop unnamed rows, normalize channels and join keys, and apply director overrides."""
    schemas.validate_schema(staff, schemas.STAFF_SHEET, "staff_sheet")
    string_cols = schemas.columns_of_type(schemas.STAFF_SHEET, "string")
    normalized = staff.filter("agent_name IS NOT NULL").withColumns(
        {name: squeeze(name) for name in string_cols}
    )
    parsed = normalized.withColumns(
        {
            **{name: parse_date(name) for name in STAFF_DATES},
            **{
                name: without_zeros(name)
                for name in ("phone", "referrer_phone", "team_code")
            },
            "channel": canonical_channel("channel_raw", settings),
        }
    )
    director = settings.director
    is_director = F.upper("agent_name").contains(director.name.upper())
    overrides = {
        "channel": settings.channel,
        "title": director.title,
        "sm_name": director.name,
        "sd_name": director.name,
    }
    override_cols = {
        name: F.when(is_director, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    return parsed.withColumns(override_cols).select(*schemas.CLEAN_ROSTER)


def canonical_channel(column: str, settings: Settings) -> Column:
    """Map a raw channel value from the staff list to its canonical name."""
    rules = settings.channels
    return first_match(
        [
            (matches(column, rules.known), F.col(column)),
            *((matches(column, [alias]), name) for alias, name in rules.aliases),
            (
                matches(f"upper({column})", containing=[settings.channel.upper()]),
                settings.channel,
            ),
        ],
        rules.fallback,
    )


def parse_staff_dates(staff: DataFrame) -> DataFrame:
    """Return the raw and parsed value of each non-null date cell in the staff list."""
    cells = staff.unpivot("row_no", STAFF_DATES, "field", "raw").filter(
        "raw IS NOT NULL"
    )
    return cells.withColumn("parsed", parse_date("raw"))


def find_rejected_cells(conformed: DataFrame, settings: Settings) -> DataFrame:
    """Return non-empty date and amount cells that fail to parse, and refunds that parse as positive amounts."""
    cells = conformed.unpivot(ROW_KEY, [*SALE_DATES, "amount"], "field", "raw")
    stripped = strip_whitespace("raw")
    amount = parse_money("raw", settings.thousands_below)
    rejection_reason = first_match(
        [
            (
                F.col("field") != "amount",
                F.when(F.isnull(parse_date("raw")), "bad_date"),
            ),
            (F.isnull(amount), "bad_amount"),
            (stripped.rlike("^[-(]") & (amount > 0), "sign_lost"),
        ]
    )
    non_empty_cells = cells.filter(~stripped.isin(*NULL_TOKENS))
    return non_empty_cells.withColumn("problem", rejection_reason).filter(
        "problem IS NOT NULL"
    )
