"""Clean the fetched sales books and load them into a table partitioned by payment month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from coverledger import schemas
from coverledger.config import Settings
from coverledger.functions.dates import month_of, parse_date
from coverledger.plans.intake import cleaning, sheets
from coverledger.session import run_concurrently
from coverledger.sources.storage import (
    fits_single_partition,
    repartition_for_write,
    materialize,
    repartition_if_few_files,
)

_COUNT_EXPRS = ("count(*) AS sales", "count_if(reassigned) AS reassigned")


def load_sales(grid: DataFrame, root: str, settings: Settings) -> DataFrame:
    """Write the cleaned ``sales``, ``sales_counts`` and ``rejected_tabs`` under ``root``, and return the sales.

    A single shuffle both partitions the sales by month and parallelizes cleaning. Counts are observed during the write.
    """
    spark = grid.sparkSession
    path = f"{root}/sales"
    tabs = materialize(sheets.describe_tabs(grid))

    def write_sales() -> None:
        raw_sales = sheets.conform_sales(grid, tabs).withColumn(
            schemas.PAID_MONTH, month_of(parse_date("paid_date"))
        )
        sales = cleaning.clean_sales(
            repartition_for_write(
                raw_sales, schemas.PAID_MONTH, fits_single_partition(grid)
            ),
            settings,
        )
        observed_sales = sales.select(*schemas.STORED_SALES).observe(
            observation := Observation(), *map(F.expr, _COUNT_EXPRS)
        )
        observed_sales.write.partitionBy(schemas.PAID_MONTH).parquet(path)
        counts_query = "SELECT stack(2, 'sales', bigint(:sales), 'reassigned', bigint(:reassigned)) AS (measure, row_count)"
        spark.sql(counts_query, observation.get).write.parquet(f"{root}/sales_counts")

    run_concurrently(
        spark,
        write_sales,
        lambda: sheets.write_rejected_tabs(sheets.rejected_tabs(tabs), root),
    )
    return spark.read.schema(schemas.to_ddl(schemas.STORED_SALES)).parquet(path)


def extract_sales(grid: DataFrame, tabs: DataFrame, settings: Settings) -> DataFrame:
    """Extract and clean the sales in ``tabs``, adding the payment month partition column."""
    cleaned_sales = cleaning.clean_sales(
        repartition_if_few_files(sheets.conform_sales(grid, tabs), *sheets.ROW_KEY),
        settings,
    )
    return cleaned_sales.select(
        *schemas.CLEAN_SALES, month_of("paid_date").alias(schemas.PAID_MONTH)
    )


def count_sales(sales: DataFrame) -> DataFrame:
    """Count all cleaned ``sales`` and the ``reassigned`` ones, returning ``measure`` and ``row_count`` columns."""
    counts = sales.selectExpr("count(*) AS sales", "count_if(reassigned) AS reassigned")
    return counts.unpivot([], counts.columns, "measure", "row_count")
