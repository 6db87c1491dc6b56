"""Household grouping for policies linked by a shared person, phone, vehicle or contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.functions.columns import totals
from coverledger.functions.keys import normalize_name, without_zeros
from coverledger.operators.components import connected_components, star_edges
from coverledger.operators.joins import skew_join
from coverledger.sources.storage import materialize


def group_households(sales: DataFrame) -> DataFrame:
    """Return each sale with its household's ID (the minimum ``entry_id``), policy count and total amount.

    A name alone is too weak a match key, so matching on a person also requires a birth date.
    """
    birth_date = F.col("insured_dob").cast("string")
    sales_with_name = sales.withColumn(
        "name", F.when(F.isnotnull("insured_dob"), normalize_name("insured_name"))
    )
    person_key = F.when(F.col("name") != "", F.concat(birth_date, "name"))
    match_keys = F.array(
        person_key, without_zeros("customer_phone"), "plate", "contract_no"
    )
    node_keys = sales_with_name.select(
        F.col("entry_id").alias("node"), F.posexplode(match_keys).alias("kind", "value")
    )
    components = connected_components(
        star_edges(materialize(node_keys.filter("value <> ''")))
    )

    # Unlinked sales are single-policy households and skip the aggregation.
    entries = sales.selectExpr("entry_id AS node", "coalesce(amount, 0) AS amount")
    labelled = materialize(entries.join(components, "node", "left"))
    unlinked = labelled.filter("component IS NULL").selectExpr(
        "node", "node AS household_id", "1L AS policies", "amount"
    )
    linked = labelled.filter("component IS NOT NULL")
    households = linked.groupBy("component").agg(
        F.min("node").alias("household_id"),
        F.count("*").alias("policies"),
        *totals("amount"),
    )
    linked_with_totals = skew_join(linked.drop("amount"), households, "component").drop(
        "component"
    )
    return unlinked.unionByName(linked_with_totals).withColumnRenamed(
        "node", "entry_id"
    )
