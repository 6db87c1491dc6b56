"""Find connected components by iterative graph contraction.

Implements the randomized contraction algorithm of Bögeholz, Brand and Todor, "In-database connected component
analysis" (ICDE 2020): every node merges into its lowest-ranked neighbor under a pseudorandom ordering. Each
new ordering removes a constant fraction of the nodes in expectation, even on long paths, and fully contracted
components are excluded from later iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.operators.joins import skew_join
from coverledger.sources.storage import materialize

_PASSES_PER_ORDER = 3


def star_edges(members: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) connecting all ``node`` values that match on the remaining columns.

    Each node is linked to its group's minimum node, so a group of n nodes produces n - 1 edges instead of all pairs.
    """
    group_columns = [name for name in members.columns if name != "node"]
    hubs_df = members.groupBy(*group_columns).agg(
        F.min("node").alias("a"), F.max("node").alias("last")
    )
    joined_df = skew_join(members, hubs_df.filter("a < last"), group_columns)
    return joined_df.filter("a < node").select("a", F.col("node").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the bigint edges (``a``, ``b``) with ``component``, its component's representative node.

    Nodes that have only self-loops are omitted.
    """
    mappings = []
    edges = materialize(_canonicalize_edges(edges))
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_choose_merges(edges, len(mappings))))
        contracted_df = edges
        for endpoint in ("a", "b"):
            contracted_df = skew_join(
                contracted_df,
                mappings[-1].withColumnRenamed("node", endpoint),
                endpoint,
            )
            contracted_df = contracted_df.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        edges = materialize(_canonicalize_edges(contracted_df), replacing=edges)

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = skew_join(
            mapping_df, labels_df.toDF("component", "final"), "component", "left"
        )
        labels_df = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels_df


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merges(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbors.

    Two iterations with the same ordering collapse any star, so each ordering is reused for a few iterations before
    reseeding. The initial ordering is by node id, which ranks the hubs from :func:`star_edges` first.
    """
    seed = iteration // _PASSES_PER_ORDER

    def rank(node_column: str) -> Column:
        return F.xxhash64(F.lit(seed), node_column) if seed else F.col(node_column)

    min_endpoint = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("offer", rank("offer")).alias("component")
    )
