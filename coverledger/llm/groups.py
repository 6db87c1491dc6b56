"""Group the edges found by the near-duplicate operators into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.operators.components import connected_components
from coverledger.operators.joins import skew_join
from coverledger.sources.storage import materialize


def assign_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add each node's connected component as ``group``, and the component's minimum id as ``component_id``.

    ``nodes_df`` has one row per ``node`` with ``least_id``, the minimum id of the rows that the node represents.
    ``edges_df`` has the endpoint columns ``a`` and ``b``.
    """
    components_df = materialize(
        connected_components(edges_df).join(nodes_df.select("node", "least_id"), "node")
    )
    min_ids_df = components_df.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    assignments_df = skew_join(components_df.drop("least_id"), min_ids_df, "component")
    return nodes_df.join(assignments_df, "node", "left").select(
        *nodes_df.columns,
        F.coalesce("component", "node").alias("group"),
        F.coalesce("component_id", "least_id").alias("component_id"),
    )
