"""Monthly sales and commission aggregates over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.columns import null_to_blank, total, totals
from coverledger.functions.dates import month_of
from coverledger.functions.keys import match_key
from coverledger.functions.money import share
from coverledger.plans.commissions.attribution import (
    SELLER_KEY,
    select_sellers,
    filter_channel_staff,
    deduplicate_sellers,
    join_sellers,
    with_seller_key,
)
from coverledger.plans.commissions.pricing import (
    COMMISSIONS,
    RATE_KEY,
    RATES,
    filter_report_month,
    price,
    with_rates,
    with_revenue,
)
from coverledger.sources.tables import Inputs

# (role, roster payee column, commission column, incentive expression)
_ROLES = (
    ("AG", "agent_code", "ag_bonus", "NULL"),
    ("SM", "sm_name", "sm_or", "sm_io"),
    ("SD", "sd_name", "sd_or", "sd_io"),
)

_TOTAL_RATE_EXPR = " + ".join(f"coalesce({rate}, 0BD)" for rate in RATES)
_TOTAL_COMMISSION_EXPR = f"net_revenue * ({_TOTAL_RATE_EXPR})"


def with_month(sales: DataFrame) -> DataFrame:
    """Filter to sales with a payment date and a seller, and add ``month``, the first day of the payment month."""
    return with_seller_key(sales.filter("paid_date IS NOT NULL")).withColumn(
        "month", month_of("paid_date")
    )


def commission_statements(inputs: Inputs, settings: Settings) -> DataFrame:
    """Compute monthly and year-to-date amounts payable to each seller, manager and director in the channel."""
    seller_commissions = (
        price(with_month(inputs.sales), inputs.rates, settings)
        .groupBy(SELLER_KEY, "month")
        .agg(F.count("*").alias("entries"), *totals(*COMMISSIONS))
    )
    payee_cols = [
        null_to_blank(match_key(column)).alias(column) for _, column, _, _ in _ROLES
    ]
    stack_args = ", ".join(
        f"'{role}', {payee}, {commission}, {bonus}"
        for role, payee, commission, bonus in _ROLES
    )
    statements = (
        join_sellers(
            seller_commissions,
            select_sellers(filter_channel_staff(inputs.roster, settings), *payee_cols),
        )
        .selectExpr(
            "month",
            "entries",
            f"stack({len(_ROLES)}, {stack_args}) AS (role, payee, commission, incentive)",
        )
        .groupBy("month", "role", "payee")
        .agg(
            F.sum("entries").alias("entries"),
            *(
                F.round(total(name)).cast("bigint").alias(name)
                for name in ("commission", "incentive")
            ),
        )
        .withColumn("payable", F.expr("commission + incentive"))
    )
    ytd_window = Window.partitionBy("role", "payee", F.year("month")).orderBy("month")
    return statements.withColumn("year_to_date", F.sum("payable").over(ytd_window))


def provider_commission_cost(inputs: Inputs, settings: Settings) -> DataFrame:
    """Compute revenue, tax and the commission cost ratio per month, insurer and line, across all channels."""
    attributed_sales = join_sellers(
        with_month(inputs.sales), deduplicate_sellers(inputs.roster)
    )
    rated_sales = with_rates(
        with_revenue(attributed_sales, settings), inputs.rates, settings
    )
    group_cols = [
        "month",
        null_to_blank(match_key("provider")).alias("provider"),
        null_to_blank("line").alias("line"),
    ]
    # Weight each sale by its seller's roster row count. Sum revenue per rate before applying the rate.
    totals_by_rate = rated_sales.groupBy(*group_cols, "rate_row", *RATES).agg(
        F.sum("listings").alias("sales"),
        *(
            total(F.expr(f"{name} * listings")).alias(name)
            for name in ("amount", "net_revenue")
        ),
    )
    costs = totals_by_rate.groupBy("month", "provider", "line").agg(
        *totals("sales"),
        total(F.expr("if(rate_row IS NULL, sales, 0)")).alias("unpriced"),
        *totals("amount", "net_revenue"),
        total(F.expr("amount - net_revenue")).alias("tax"),
        total(F.expr(_TOTAL_COMMISSION_EXPR)).alias("commission"),
    )
    return costs.withColumn("cost_ratio", share("commission", "net_revenue"))


def rate_change_impact(inputs: Inputs, settings: Settings) -> DataFrame:
    """Compare the channel's report-month commissions at actual rates and at the previous month-end rates."""
    sellers = deduplicate_sellers(filter_channel_staff(inputs.roster, settings))
    daily_revenue = (
        with_revenue(
            join_sellers(
                with_seller_key(filter_report_month(inputs.sales, settings)), sellers
            ),
            settings,
        )
        .groupBy(*RATE_KEY, "paid_date")
        .agg(total(F.expr("net_revenue * listings")).alias("net_revenue"))
        .withColumn(
            "rate_day",
            F.expr("explode(array(paid_date, date_sub(trunc(paid_date, 'month'), 1)))"),
        )
    )
    return (
        with_rates(daily_revenue, inputs.rates, settings, day="rate_day")
        .filter("rate_row IS NOT NULL")
        .groupBy(
            F.col("provider_key").alias("provider"),
            F.col("product_key").alias("product"),
        )
        .agg(
            total(
                F.expr(f"if(rate_day = paid_date, {_TOTAL_COMMISSION_EXPR}, 0)")
            ).alias("commission"),
            total(
                F.expr(f"if(rate_day < paid_date, {_TOTAL_COMMISSION_EXPR}, 0)")
            ).alias("at_earlier_rates"),
        )
        .withColumn("difference", F.expr("commission - at_earlier_rates"))
    )


def effective_manager_sales(
    sales: DataFrame, roster: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate the channel's monthly sales by manager, falling back to the director for sellers without one."""
    seller_totals = (
        with_month(sales)
        .groupBy(SELLER_KEY, "month")
        .agg(F.count("*").alias("sales"), *totals("amount"))
    )
    sellers = select_sellers(
        filter_channel_staff(roster, settings),
        "agent_code",
        F.when(F.isnotnull("sm_name"), "SM")
        .when(F.isnotnull("sd_name"), "SD")
        .otherwise("none")
        .alias("level"),
        null_to_blank(F.coalesce("sm_name", "sd_name")).alias("leader"),
    )
    return (
        join_sellers(seller_totals, sellers)
        .groupBy("month", "level", "leader")
        .agg(
            *totals("sales"),
            F.count_distinct("agent_code").alias("sellers"),
            *totals("amount"),
        )
    )


def seller_months(inputs: Inputs, settings: Settings) -> DataFrame:
    """Aggregate contracts, selling days, revenue and bonus per roster row and month with sales, across all channels."""
    measures = ("amount", "net_revenue", "converted_sales", "ag_bonus")
    # A day-of-month bitmask avoids a second distinct count, which would double the shuffled rows.
    monthly_metrics = (
        price(with_month(inputs.sales), inputs.rates, settings)
        .groupBy(SELLER_KEY, "month")
        .agg(
            F.count_distinct("contract_no").alias("contracts"),
            F.expr(
                "bigint(bit_count(bit_or(shiftleft(1L, day(paid_date))))) AS selling_days"
            ),
            *totals(*measures),
        )
    )
    return join_sellers(
        monthly_metrics,
        select_sellers(inputs.roster, "staff_row", "agent_code", "channel"),
    ).selectExpr(
        "bigint(year(month)) AS report_year",
        "bigint(month(month)) AS report_month",
        "staff_row",
        "agent_code",
        "channel",
        "contracts",
        "selling_days",
        *measures,
    )
