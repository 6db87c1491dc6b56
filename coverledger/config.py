"""Run parameters and business rules. Jobs derive all dates from these settings, never from the system clock."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from typing import Any

from coverledger.labels import Labels


@dataclass(frozen=True)
class Director:
    """The head of the reported channel. The default values are fictitious."""

    name: str = "ĐÀO THỬ MẪU"
    code: str = "CD0001"
    phone: str = "30000000001"
    title: str = "CD"


@dataclass(frozen=True)
class TaxRule:
    """Tax rate included in the premium of the listed lines or products. Matching is case-sensitive."""

    rate: Decimal
    lines: tuple[str, ...] = ()
    products: tuple[str, ...] = ()
    product_fragments: tuple[str, ...] = ()


@dataclass(frozen=True)
class ConversionRule:
    """Products that count as converted sales, optionally restricted by insurer or earliest payment date."""

    products: tuple[str, ...] = ()
    product_fragments: tuple[str, ...] = ()
    providers: tuple[str, ...] = ()
    paid_from: date | None = None


@dataclass(frozen=True)
class RenewalRules:
    """Rules for renewal eligibility, identifying renewals, and due dates."""

    lines: tuple[str, ...] = ("BHSK", "BHOTO", "BHXM")
    channel_mark: str = "enew"
    horizon_months: int = 2
    due_soon_days: int = 10
    payment_lead_days: int = 3


@dataclass(frozen=True)
class ChannelRules:
    """Canonical names and aliases for channels other than the reported one."""

    known: tuple[str, ...] = ("Elite", "H.O", "TSA", "CTV_TSA (TSA 2)")
    aliases: tuple[tuple[str, str], ...] = (("CTV_TSA (TSA2)", "CTV_TSA (TSA 2)"),)
    fallback: str = "Core Agency"
    head_office: tuple[str, ...] = ("HO", "H.O")


@dataclass(frozen=True)
class IdentityRules:
    """Normalized placeholder names, meaning "walk-in customer" or "unknown", that do not identify a customer."""

    placeholder_names: tuple[str, ...] = (
        "khachle",
        "khachhang",
        "khachvanglai",
        "chuaro",
    )


# Tax rates by insurance line and product name. The first matching rule applies.
TAX_RULES = (
    TaxRule(
        Decimal("0.10"),
        lines=("BHRR",),
        product_fragments=(
            "Trách nhiệm Dân sự",
            "VCOTO",
            "vật chất ô tô",
            "Lái phụ xe và người ngồi trên xe",
        ),
    ),
    TaxRule(Decimal("0.05"), products=("Trách nhiệm sản phẩm",)),
)

# Products and insurers whose sales count towards an agent's target, compared in upper case.
CONVERSION_RULES = (
    ConversionRule(products=("CARE_NEW", "CARE_RENEW", "FAMILY_NEW", "FAMILY_RENEW")),
    ConversionRule(
        product_fragments=("XE MÁY",),
        providers=("ALPHA", "BETA", "GAMMA"),
        paid_from=date(2025, 9, 1),
    ),
    ConversionRule(
        product_fragments=(
            "LÁI PHỤ XE VÀ NGƯỜI NGỒI TRÊN XE",
            "TRÁCH NHIỆM DÂN SỰ Ô TÔ",
        ),
        providers=("ALPHA", "BETA", "GAMMA", "DELTA", "KAPPA", "SIGMA"),
        paid_from=date(2025, 9, 1),
    ),
)


@dataclass(frozen=True)
class Settings:
    """Complete configuration for a run, excluding its input tables.

    Sales reports cover ``year`` and ``month``; today's sales and renewals use ``run_date``.
    Manually entered amounts below ``thousands_below`` are interpreted as thousands. ``staff_tab`` and ``rates_tab``
    name the worksheets that hold the staff list and the rate card in the input workbooks.
    """

    year: int = 2026
    month: int = 3
    run_date: date = date(2026, 3, 16)
    channel: str = "Direct"
    history_start: date = date(2023, 3, 1)
    contest_months: tuple[int, ...] = (2, 3, 4, 5, 6)
    thousands_below: int = 1000
    staff_tab: str = "DSNS AGENCY 2025"
    rates_tab: str = "Updating"
    director: Director = Director()
    renewals: RenewalRules = RenewalRules()
    channels: ChannelRules = ChannelRules()
    identity: IdentityRules = IdentityRules()
    labels: Labels = Labels()
    tax_rules: tuple[TaxRule, ...] = TAX_RULES
    conversion_rules: tuple[ConversionRule, ...] = CONVERSION_RULES

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be from 1 to 12, not {self.month}")

    def month_start(self, offset: int = 0) -> date:
        """Return the first day of the month ``offset`` months after the report month."""
        return first_of_month(date(self.year, self.month, 1), offset)

    def on_day(self, day: date) -> Settings:
        """Return a copy with the run date, report year and report month set from ``day``."""
        return replace(self, year=day.year, month=day.month, run_date=day)

    def with_file(self, path: str | Path) -> Settings:
        """Return a copy with overrides from a TOML file. Omitted settings keep their current values."""
        overrides = _lists_to_tuples(
            tomllib.loads(Path(path).read_text(encoding="utf-8"), parse_float=Decimal)
        )
        for name in ("director", "renewals", "channels", "identity", "labels"):
            if name in overrides:
                overrides[name] = replace(getattr(self, name), **overrides[name])
        for name, rule_cls in (
            ("tax_rules", TaxRule),
            ("conversion_rules", ConversionRule),
        ):
            if name in overrides:
                overrides[name] = tuple(rule_cls(**entry) for entry in overrides[name])
        return replace(self, **overrides)


DEFAULTS = Settings()


def first_of_month(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after the month containing ``day``."""
    year_offset, month_index = divmod(day.month - 1 + offset, 12)
    return date(day.year + year_offset, month_index + 1, 1)


def _lists_to_tuples(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _lists_to_tuples(item) for key, item in value.items()}
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
