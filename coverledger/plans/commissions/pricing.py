"""Sale pricing: net revenue, effective rates and the five commissions.

Amounts are integers and rates are decimals, so every product and sum is exact and independent of
partitioning. Pricing does not depend on the roster, so aggregate-only reports price sales first and
pre-aggregate to one row per seller before any large shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.config import ConversionRule, Settings, TaxRule
from coverledger.functions.dates import in_period
from coverledger.functions.keys import match_key
from coverledger.functions.sql_text import case, either, literal, text_match
from coverledger.operators.joins import skew_join
from coverledger.schemas import PAID_MONTH

# Maps each commission column to its rate column: the seller's bonus, then overrides (or) and contest
# incentives (io) for the sales manager (sm) and the regional director (sd).
COMMISSION_RATES = {
    "ag_bonus": "bonus_rate",
    "sm_or": "sm_or_rate",
    "sd_or": "sd_or_rate",
    "sm_io": "sm_io_rate",
    "sd_io": "sd_io_rate",
}
COMMISSIONS = tuple(COMMISSION_RATES)
RATES = tuple(COMMISSION_RATES.values())
CONTEST_RATES = ("sm_io_rate", "sd_io_rate")
RATE_KEY = ["provider_key", "product_key"]
_RATE_TERMS = ("valid_from", "valid_to", "contest")


def filter_report_month(sales: DataFrame, settings: Settings) -> DataFrame:
    """Filter to sales paid in the report month, pruning partitions if the table is partitioned by month."""
    if PAID_MONTH in sales.columns:
        sales = sales.filter(f"{PAID_MONTH} = {literal(settings.month_start())}")
    return sales.filter(
        in_period("paid_date", settings.month_start(), settings.month_start(1))
    )


def with_revenue(sales: DataFrame, settings: Settings) -> DataFrame:
    """Add ``net_revenue``, ``converted_sales`` and ``today_amount`` (the amount if paid on the run date)."""
    net_revenue_expr = case(
        [(_is_taxed(rule), _net_of_tax_expr(rule)) for rule in settings.tax_rules],
        "amount",
    )
    is_converted = either(map(_is_converted, settings.conversion_rules))
    return (
        with_rate_key(sales)
        .selectExpr("*", f"{net_revenue_expr} AS net_revenue")
        .selectExpr(
            "*",
            f"net_revenue * if({is_converted}, 1, 0) AS converted_sales",
            f"{today_amount(settings)} AS today_amount",
        )
    )


def with_rate_key(df: DataFrame) -> DataFrame:
    """Add the normalized insurer and product keys for joining sales to rates, unless already present."""
    if "product_key" in df.columns:
        return df
    return df.withColumns(
        {"provider_key": match_key("provider"), "product_key": F.upper("product")}
    )


def with_rates(
    sales: DataFrame, rates: DataFrame, settings: Settings, day: str = "paid_date"
) -> DataFrame:
    """Left join each sale to every rate effective on the date in column ``day``. Unmatched sales get null rates.

    Contest incentives apply only to contest products paid in the contest months.
    """
    rate_lookup = with_rate_key(rates).selectExpr(
        "provider_key AS rated_provider",
        "product_key AS rated_product",
        "rate_row",
        *_RATE_TERMS,
        *RATES,
    )
    keys_match = "provider_key = rated_provider AND product_key = rated_product"
    join_condition = F.expr(
        f"{keys_match} AND {day} >= valid_from AND {day} <= valid_to"
    )
    rated_sales = with_rate_key(sales).join(rate_lookup, join_condition, "left")
    in_contest = f"contest = 1 AND {in_contest_season(settings)}"
    masked_sales = rated_sales.withColumns(
        {name: F.expr(f"if({in_contest}, {name}, NULL)") for name in CONTEST_RATES}
    )
    return masked_sales.drop("rated_provider", "rated_product", *_RATE_TERMS)


def with_has_rate(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``has_rate``: whether any commission rate was effective on the payment date. Preserves the row count."""
    non_null_rates = with_rate_key(rates).dropna(how="all", subset=RATES)
    rate_periods = non_null_rates.groupBy(*RATE_KEY).agg(
        F.expr("collect_set(struct(valid_from, valid_to)) AS periods")
    )
    has_rate = "exists(periods, period -> paid_date >= period.valid_from AND paid_date <= period.valid_to) IS TRUE"
    sales_with_periods = skew_join(with_rate_key(sales), rate_periods, RATE_KEY, "left")
    return sales_with_periods.withColumn("has_rate", F.expr(has_rate)).drop("periods")


def with_commissions(rated_sales: DataFrame) -> DataFrame:
    """Add the five unrounded commission columns. Each is null if the revenue or its rate is null."""
    return rated_sales.selectExpr(
        "*",
        *(f"net_revenue * {rate} AS {name}" for name, rate in COMMISSION_RATES.items()),
    )


def price(sales: DataFrame, rates: DataFrame, settings: Settings) -> DataFrame:
    """Add revenue, rates and commissions, returning one row per sale and effective rate."""
    return with_commissions(with_rates(with_revenue(sales, settings), rates, settings))


def today_amount(settings: Settings) -> str:
    """Return a SQL expression for the amount if paid on the run date, and null otherwise."""
    return f"if(paid_date = {literal(settings.run_date)}, amount, NULL)"


def in_contest_season(settings: Settings) -> str:
    """Return a SQL predicate matching sales paid in a contest month of any year."""
    months = ", ".join(map(str, settings.contest_months))
    return f"month(paid_date) IN ({months})" if months else "false"


def _is_taxed(rule: TaxRule) -> str:
    return either(
        [
            text_match("line", rule.lines),
            text_match("product", rule.products, rule.product_fragments),
        ]
    )


def _net_of_tax_expr(rule: TaxRule) -> str:
    """Return a SQL expression for ``amount / (1 + rate)``, rounded to the nearest integer.

    Scaling the quotient and remainder separately keeps the integer arithmetic exact and avoids overflow.
    """
    gross, net = (1 + rule.rate).as_integer_ratio()
    remainder_expr = f"amount % {gross} * {2 * net} + if(amount < 0, -{gross}, {gross})"
    return f"amount div {gross} * {net} + ({remainder_expr}) div {2 * gross}"


def _is_converted(rule: ConversionRule) -> str:
    conditions = [
        text_match(
            "product_key",
            map(str.upper, rule.products),
            map(str.upper, rule.product_fragments),
        )
    ]
    if rule.paid_from:
        conditions.append(f"paid_date >= {literal(rule.paid_from)}")
    if rule.providers:
        conditions.append(text_match("upper(provider)", map(str.upper, rule.providers)))
    return " AND ".join(conditions)
