"""Expose inputs and reports as Spark SQL temporary views."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame

from coverledger.config import Settings
from coverledger.plans.publishing.presentation import REPORT_STYLES
from coverledger.plans.publishing.reports import Reports
from coverledger.sources.tables import Inputs

INPUT_VIEWS = ("policy_ledger", "roster", "rate_card")
VIEWS = (*INPUT_VIEWS, *REPORT_STYLES)

# Sales and open renewals per regional director.
SOLD_AND_OPEN_BY_DIRECTOR = """
SELECT sd_name,
       count_if(is_sale) AS sales,
       coalesce(sum(amount) FILTER (WHERE is_sale), 0) AS amount,
       count_if(is_open) AS open_policies,
       coalesce(sum(amount) FILTER (WHERE is_open), 0) AS open_premium
FROM (
    SELECT upper(sd_name) AS sd_name, amount, true AS is_sale, false AS is_open FROM sales_detail
    UNION ALL
    SELECT upper(sd_name), amount, false, renewal_status IN (:late, :soon) FROM renewal_detail
)
WHERE sd_name IS NOT NULL
GROUP BY sd_name
"""


def register_views(
    inputs: Inputs, settings: Settings, names: Iterable[str] = VIEWS
) -> None:
    """Register the named inputs and reports (all by default) as session-scoped temporary views."""
    tables = ChainMap(dict(zip(INPUT_VIEWS, inputs)), Reports(inputs, settings))
    for name in names:
        tables[name].createOrReplaceTempView(name)


def run_sql(
    inputs: Inputs,
    settings: Settings,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL query against :data:`VIEWS`, binding ``:name`` markers to ``parameters``.

    Only views whose names appear in the query text are registered.
    """
    register_views(inputs, settings, [name for name in VIEWS if name in sql.lower()])
    return inputs.sales.sparkSession.sql(sql, args=dict(parameters or {}))
