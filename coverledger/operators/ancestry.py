"""Traverse ``node`` to ``parent`` hierarchies of any depth, including those with cycles.

Both operators use pointer jumping: each iteration multiplies the distance a pointer spans, so the number of
iterations is logarithmic in the depth and the state keeps one row per node. The transitive closure is never
materialized. Nodes must be unique, and each parent must be null or an existing node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.functions.columns import totals
from coverledger.operators.joins import skew_join
from coverledger.operators.running import bucket_by_value, with_preceding_max
from coverledger.sources.storage import materialize

# Pointer hops per iteration before the state is materialized. Three hops quadruple the distance a pointer spans.
_JOINS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth`` (both null if it leads into a cycle) and the cycle flag ``on_loop``."""
    state_df = materialize(
        edges.selectExpr(
            "node",
            "parent",
            "coalesce(parent, node) AS target",
            "if(parent IS NULL, 0L, 1L) AS steps",
            "parent IS NULL AS arrived",
        )
    )
    # Pointers that never reach a root eventually target exactly the cycle nodes, and both counts stop decreasing.
    previous_progress = None
    while True:
        next_hop_df = state_df.select("node", "target", "steps", "arrived").toDF(
            "target", "beyond", "more", "done"
        )
        unresolved_df = state_df.filter("NOT arrived")
        for _ in range(_JOINS_PER_PASS):
            unresolved_df = skew_join(unresolved_df, next_hop_df, "target").selectExpr(
                "node",
                "parent",
                "beyond AS target",
                "steps + more AS steps",
                "done AS arrived",
            )
        state_df = materialize(
            state_df.filter("arrived").unionByName(unresolved_df), replacing=state_df
        )
        progress = (
            state_df.filter("NOT arrived")
            .selectExpr("count(*)", "count(DISTINCT target)")
            .first()
        )
        if progress[0] == 0 or progress == previous_progress:
            break
        previous_progress = progress

    cycle_nodes_df = (
        state_df.filter("NOT arrived")
        .selectExpr("target AS node", "true AS on_loop")
        .distinct()
    )
    return state_df.join(cycle_nodes_df, "node", "left").selectExpr(
        "node",
        "parent",
        "if(arrived, target, NULL) AS root",
        "if(arrived, steps, NULL) AS depth",
        "on_loop IS NOT NULL AS on_loop",
    )


def sum_descendants(edges: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the bigint ``measures`` over each node's descendants, excluding the node itself.

    Each descendant is counted once, even in a cycle. ``levels`` is the distance from the farthest descendant,
    or 0 if the node has none.
    """
    edges = materialize(edges.select("node", "parent", *measures))
    propagated_df = _propagate_to_ancestors(edges, measures)
    acyclic_df = propagated_df.filter("loop IS NULL").select(
        "node", "levels", *measures
    )
    inclusive_totals_df = acyclic_df.unionByName(
        _compute_cycle_totals(edges, propagated_df, measures)
    )
    own_measures_df = edges.selectExpr(
        "node", *(f"{name} AS own_{name}" for name in measures)
    )
    return inclusive_totals_df.join(own_measures_df, "node").selectExpr(
        "node", "levels", *(f"{name} - own_{name} AS {name}" for name in measures)
    )


def _propagate_to_ancestors(edges: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Propagate each node's measures to all of its ancestors and detect cycles.

    Before each iteration, a row aggregates the nodes fewer than ``span`` steps below it, ``target`` is the ancestor
    ``span`` steps above it, and ``lowest`` is the minimum node on the path to ``target``. Sums overcount on cycles,
    so they are valid only where ``loop``, the minimum node of the row's cycle, is null.
    """
    state_df = edges.selectExpr(
        "node",
        "parent AS target",
        "struct(node, 0L AS steps) AS lowest",
        "0L AS levels",
        *measures,
    )
    span, previous_progress = 1, None
    while True:
        state_df = materialize(
            _pointer_jump(state_df, measures, span), replacing=state_df
        )
        span *= _JOINS_PER_PASS + 1
        progress = state_df.selectExpr(
            "count(target)", "count_if(is_target)", "sum(lowest.steps)"
        ).first()
        if progress[0] == 0 or progress == previous_progress:
            break
        previous_progress = progress
    return state_df.selectExpr(
        "node",
        "if(is_target, lowest.node, NULL) AS loop",
        "lowest.steps AS place",
        "levels",
        *measures,
    )


def _pointer_jump(state_df: DataFrame, measures: Sequence[str], span: int) -> DataFrame:
    """Run one iteration of :func:`_propagate_to_ancestors`: add each row's sums to ancestors ``span`` steps apart."""
    last_hop = _JOINS_PER_PASS + 1
    pointers_df = state_df.select("node", "target", "lowest")
    first_hop_df = state_df.withColumnsRenamed(
        {"node": "stop0", "target": "stop1", "lowest": "lowest0"}
    )
    paths_df = first_hop_df.filter("stop1 IS NOT NULL")
    for hop in range(1, last_hop):
        next_hop_df = pointers_df.toDF(f"stop{hop}", f"stop{hop + 1}", f"lowest{hop}")
        paths_df = skew_join(paths_df, next_hop_df, f"stop{hop}", "left")
    paths_df = paths_df.unionByName(
        first_hop_df.filter("stop1 IS NULL"), allowMissingColumns=True
    )
    path_nodes_sql = ", ".join(f"stop{hop}" for hop in range(last_hop + 1))
    min_nodes_sql = ", ".join(
        f"struct(lowest{hop}.node, lowest{hop}.steps + {hop * span}L AS steps)"
        for hop in range(last_hop)
    )
    contributions_df = paths_df.selectExpr(
        f"posexplode(array({path_nodes_sql})) AS (hop, node)",
        f"stop{last_hop} AS target",
        f"if(stop{last_hop} IS NULL, NULL, least({min_nodes_sql})) AS lowest",
        "levels",
        *measures,
    )
    return (
        contributions_df.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.expr("max(target) FILTER (WHERE hop = 0) AS target"),
            F.expr("max(lowest) FILTER (WHERE hop = 0) AS lowest"),
            F.expr(f"max(hop) = {last_hop} AS is_target"),
            F.expr(
                f"max(levels + hop * {span}L) FILTER (WHERE hop < {last_hop}) AS levels"
            ),
            *(
                F.expr(f"try_sum({name}) FILTER (WHERE hop < {last_hop}) AS {name}")
                for name in measures
            ),
        )
    )


def _compute_cycle_totals(
    edges: DataFrame, propagated_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute ``levels`` and measure totals, including the node's own values, for nodes on cycles.

    Every node attached to a cycle is a descendant of all nodes on it. ``place`` is the distance to the cycle's
    minimum node, so the distance from a higher ``place`` to a lower one is their difference. Going from a lower
    ``place`` to a higher one wraps around, which adds the cycle length.
    """
    cycle_nodes_df = propagated_df.filter("loop IS NOT NULL").select(
        "node", "loop", "place"
    )
    own_measures_df = edges.join(cycle_nodes_df, "node").selectExpr(
        "node", "loop", "place", "0L AS height", *measures
    )
    acyclic_df = propagated_df.filter("loop IS NULL").join(
        edges.select("node", "parent"), "node"
    )
    subtree_totals_df = acyclic_df.selectExpr(
        "parent AS node", "levels + 1 AS height", *measures
    )
    node_totals_df = materialize(
        own_measures_df.unionByName(
            skew_join(subtree_totals_df, cycle_nodes_df, "node")
        )
        .groupBy("node", "loop", "place")
        .agg(F.expr("max(height + place) AS reach"), *totals(*measures))
    )
    cycle_totals_df = node_totals_df.groupBy("loop").agg(
        F.count("*").alias("lap"), F.max("reach").alias("farthest"), *totals(*measures)
    )
    bucketed_df = bucket_by_value(node_totals_df.drop(*measures), "place")
    preceding_max_df = with_preceding_max(
        bucketed_df, "farthest_behind", "reach", ["place"], within=["loop"]
    )
    return skew_join(preceding_max_df, cycle_totals_df, "loop").selectExpr(
        "node", "greatest(farthest, farthest_behind + lap) - place AS levels", *measures
    )
