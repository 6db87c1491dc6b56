"""Data quality metrics and detection of retroactive corrections for each branch's sales book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.columns import blank_to_null, totals
from coverledger.functions.keys import seller_key, without_zeros
from coverledger.functions.money import share
from coverledger.operators.joins import skew_join
from coverledger.plans.commissions.attribution import SELLER_KEY, distinct_seller_keys
from coverledger.plans.commissions.pricing import with_has_rate
from coverledger.plans.intake.cleaning import clean_roster, clean_sales
from coverledger.plans.intake.sheets import (
    SNAPSHOT_KEY,
    TAB_KEY,
    conform_sales,
    describe_tabs,
)
from coverledger.sources.storage import materialize

# Excludes blank and subtotal rows, where all of these columns are null.
_SALE_ROW_CONDITION = "coalesce(seller_ref, product, contract_no) IS NOT NULL"
# Fallback key for sales without a contract number.
_DESCRIPTIVE_COLUMNS = ("paid_date", "product", "insured_name")


def book_scorecard(
    grid: DataFrame, staff: DataFrame, rates: DataFrame, settings: Settings
) -> DataFrame:
    """Count each book's commission-eligible sales, and its ineligible sales by reason.

    A sale without a date also has no rate. ``usable_share`` counts rows in rejected tabs as unusable.
    """
    tabs = materialize(describe_tabs(grid))
    raw_sales = conform_sales(grid, tabs).filter(_SALE_ROW_CONDITION)
    sales = clean_sales(raw_sales, settings).withColumn(
        SELLER_KEY, without_zeros("seller_ref")
    )
    known_sellers = distinct_seller_keys(clean_roster(staff, settings)).withColumn(
        "is_known", F.lit(True)
    )
    quality_flags = skew_join(
        with_has_rate(sales, rates), known_sellers, SELLER_KEY, "left"
    ).selectExpr(
        "book_id",
        "1 AS sales",
        "int(paid_date IS NULL) AS without_date",
        "int(amount IS NULL) AS without_amount",
        "int(is_known IS NULL) AS without_seller",
        "int(NOT has_rate) AS without_rate",
        "int(has_rate AND amount IS NOT NULL AND is_known IS NOT NULL) AS usable",
    )
    rejection_counts = tabs.selectExpr(
        "book_id",
        "int(rejected) AS rejected_tabs",
        "if(rejected, data_rows, 0) AS rejected_rows",
    )
    counts = quality_flags.unionByName(rejection_counts, allowMissingColumns=True)
    book_totals = counts.groupBy("book_id").agg(*totals(*counts.columns[1:]))
    return book_totals.withColumn(
        "usable_share", share("usable", F.expr("sales + rejected_rows"))
    )


def corrected_sales(grid: DataFrame, settings: Settings) -> DataFrame:
    """Return before and after totals per seller for sales that changed between a tab's last two snapshots.

    A ``sale`` is keyed by its cleaned contract number, falling back to payment date, product and insured name, so
    moving or reformatting a row is not a change. An added row with an existing number corrects that contract; an
    added row without one is a new sale. ``change`` is ``seller`` if rows moved between sellers, ``removed`` if they
    were deleted, and ``amount`` otherwise. Tabs with a single snapshot, or with either snapshot rejected, are skipped.
    """
    latest_tabs = materialize(describe_tabs(grid))
    previous_tabs = materialize(
        describe_tabs(skew_join(grid, latest_tabs, SNAPSHOT_KEY, "left_anti"))
    )
    comparable_tabs = previous_tabs.join(
        latest_tabs.filter("NOT rejected"), TAB_KEY, "left_semi"
    )
    tabs = latest_tabs.withColumn("is_newest", F.lit(True)).unionByName(
        comparable_tabs.withColumn("is_newest", F.lit(False))
    )
    raw_sales = conform_sales(grid, tabs, keep=["is_newest"]).filter(
        _SALE_ROW_CONDITION
    )
    fallback_key = F.array_join(
        F.array(*(F.col(name).cast("string") for name in _DESCRIPTIVE_COLUMNS)),
        " | ",
        "",
    )
    contract_no = blank_to_null("contract_no")
    sale_key = [*TAB_KEY, "sale", "is_numbered"]
    key_exprs = {
        "sale": F.coalesce(contract_no, fallback_key),
        "is_numbered": F.isnotnull(contract_no),
        "seller": seller_key("seller_ref"),
    }
    seller_totals = materialize(
        clean_sales(raw_sales, settings)
        .withColumns(key_exprs)
        .groupBy(*sale_key, "seller", "amount")
        .agg(
            F.expr("count_if(NOT is_newest) AS before"),
            F.expr("count_if(is_newest) AS after"),
        )
        .groupBy(*sale_key, "seller")
        .agg(
            F.expr("bool_or(after < before) AS lost_version"),
            *(F.expr(f"sum({side}) AS rows_{side}") for side in ("before", "after")),
            *(
                F.expr(f"sum(amount * nullif({side}, 0)) AS amount_{side}")
                for side in ("before", "after")
            ),
        )
    )
    correction_flags = seller_totals.groupBy(*sale_key).agg(
        F.expr(
            "bool_or(lost_version OR is_numbered AND rows_before > 0) AS is_correction"
        ),
        F.expr(
            "bool_or(rows_after < rows_before) AND bool_or(rows_after > rows_before) AS changed_hands"
        ),
    )
    change = """CASE WHEN changed_hands AND rows_before <> rows_after THEN 'seller'
                     WHEN rows_after < rows_before THEN 'removed' ELSE 'amount' END AS change"""
    changed_totals = seller_totals.filter(
        "rows_after <> rows_before OR amount_before IS DISTINCT FROM amount_after"
    )
    metric_cols = ["rows_before", "amount_before", "rows_after", "amount_after"]
    return skew_join(
        changed_totals, correction_flags.filter("is_correction"), sale_key
    ).selectExpr(*sale_key, "seller", *metric_cols, change)
