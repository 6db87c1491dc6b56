"""Attribution and commission queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverledger.config import DEFAULTS, Settings
from coverledger.operators.summaries import cast_decimals_to_double
from coverledger.plans.commissions import attribution, detail, monthly, pricing
from coverledger.plans.publishing.presentation import prepare_for_export
from coverledger.sources.tables import Tables


def attribute_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to the roster on the seller's phone number to determine who earns the commission."""
    tables = Tables(spark, data_dir)
    seller_cols = [
        "agent_code",
        "agent_name",
        "title",
        "channel",
        "team_code",
        "sm_name",
        "sd_name",
    ]
    sellers = attribution.select_sellers(tables.roster, "staff_row", *seller_cols)
    attributed_sales = attribution.join_sellers(
        attribution.with_seller_key(tables.sales), sellers
    )
    return attributed_sales.select(
        "entry_id", "staff_row", "paid_date", "amount", *seller_cols
    )


def effective_rates(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up the rates effective on each sale's payment date."""
    tables = Tables(spark, data_dir)
    return pricing.with_rates(tables.sales, tables.rates, settings).select(
        "entry_id", "rate_row", *pricing.RATES
    )


def net_and_converted_sales(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each sale's revenue net of tax and the amount that counts towards targets."""
    revenue = pricing.with_revenue(Tables(spark, data_dir).sales, settings)
    return revenue.select("entry_id", "amount", "net_revenue", "converted_sales")


def sale_commissions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute commissions at each level for every attributed sale, across all months and channels."""
    return cast_decimals_to_double(
        detail.sale_commissions(Tables(spark, data_dir).inputs, settings)
    )


def sales_detail(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the daily sales report: the channel's sales and commissions for the report month, by payment date."""
    return prepare_for_export(
        "sales_detail", detail.sales_detail(Tables(spark, data_dir).inputs, settings)
    )


def contract_commissions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the report month's commissions at contract grain, the basis for the regional metrics."""
    return cast_decimals_to_double(
        detail.contract_commissions(Tables(spark, data_dir).inputs, settings)
    )


def commission_statements(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the monthly and year-to-date amounts payable to each payee, used for payouts."""
    return monthly.commission_statements(Tables(spark, data_dir).inputs, settings)


def provider_commission_cost(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare insurers and lines by commission cost as a share of monthly revenue."""
    return cast_decimals_to_double(
        monthly.provider_commission_cost(Tables(spark, data_dir).inputs, settings)
    )


def rate_change_impact(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the impact of the report month's rate changes on commissions, per insurer and product."""
    return cast_decimals_to_double(
        monthly.rate_change_impact(Tables(spark, data_dir).inputs, settings)
    )


def effective_manager_sales(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate monthly sales by manager, falling back to the director for sellers without one."""
    tables = Tables(spark, data_dir)
    return monthly.effective_manager_sales(tables.sales, tables.roster, settings)
