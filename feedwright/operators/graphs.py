"""Connected components and PageRank on edge lists with the columns ``source`` and ``target``."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from feedwright.operators.joins import lookup_join
from feedwright.workspace import stage, stage_and_measure

_STEPS_PER_STAGE = 7
_LAST_STEP_DECAY = "coalesce(try_divide(sum(mass), sum(previous)), 0d)"


def symmetrize_edges(edges: DataFrame, *columns: str) -> DataFrame:
    """Return each edge in both directions, keeping the additional ``columns``."""
    endpoints = "stack(2, source, target, target, source) AS (source, target)"
    return edges.selectExpr(endpoints, *columns)


def relabel_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with the ``leader`` of that ``node``."""
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        leader_lookup = leaders.selectExpr(f"node AS {endpoint}", "leader")
        edges = lookup_join(
            edges, leader_lookup, [endpoint], spread_by=[other_endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges


def resolve_final_leaders(levels: list[DataFrame]) -> DataFrame:
    """Resolve each ``node`` of the first level to its final ``leader`` through all later levels.

    Later levels are smaller, so they are joined in reverse order and the largest is joined once.
    """

    def merge_levels(later: DataFrame, earlier: DataFrame) -> DataFrame:
        final_leaders = later.selectExpr("node AS leader", "leader AS final")
        joined = lookup_join(
            earlier,
            final_leaders,
            ["leader"],
            "left",
            spread_by=["node"],
            sized_like=earlier,
        )
        return joined.selectExpr("node", "coalesce(final, leader) AS leader")

    return reduce(merge_levels, reversed(levels))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a ``leader`` that identifies its connected component.

    Pass isolated nodes as self-loops. Uses randomised contraction (Bögeholz, Brand and Todor,
    2020): nodes merge into a nearby node with a low hash, so the graph shrinks geometrically even
    if it is one long chain.
    """
    levels: list[DataFrame] = []
    edges = stage(edges, "edges")
    while True:
        levels.append(stage(_choose_local_leaders(edges, seed=len(levels)), "leaders"))
        contracted = (
            relabel_edges(edges, levels[-1]).filter("source != target").distinct()
        )
        edges, n_edges = stage_and_measure(contracted, "edges", "count(*)")
        if not n_edges:
            return resolve_final_leaders(levels)


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative ``tolerance``.

    ``edges`` holds the transition ``probability`` from source to target. The random walk teleports
    to a uniformly chosen node with probability ``1 - damping``, and always from dangling nodes.

    Each node starts with one unit of mass, which propagates along the edges; scores are
    proportional to a node's accumulated mass. Each step soon approaches a constant multiple of the
    previous one, so the tail is summed as a geometric series. The residual of that approximation
    bounds every node's error, and iteration stops once the bound is within the tolerance.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must lie between 0 and 1, and the tolerance must be positive"
        )
    # A null-weight self-loop on each node carries its running totals to the next step.
    transitions = stage(
        edges.select(
            "source", "target", (col("probability") * damping).alias("weight")
        ).union(nodes.selectExpr("node", "node", "NULL")),
        "routes",
    )
    state = nodes.selectExpr("node", "0d AS visits", "0d AS previous", "1d AS mass")
    error = math.inf
    while error > tolerance:
        staged_state = state
        for _ in range(_STEPS_PER_STAGE):
            state = _propagate_mass(transitions, state, sized_like=staged_state)
        state, decay = stage_and_measure(state, "walk", _LAST_STEP_DECAY)
        error = _relative_error_bound(state, decay)
    scores = state.select(
        "node", (col("visits") + col("mass") / (1 - decay)).alias("score")
    )
    return scores.withColumn(
        "score", col("score") / scores.selectExpr("sum(score)").scalar()
    )


def _choose_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's lowest-hash neighbour, or that neighbour's choice if its hash is lower.

    The second hop contracts a hub and all its spokes in a single iteration.
    """

    def priority_expr(column: str) -> str:
        return f"struct(xxhash64({column}, {seed}) AS priority, {column} AS name)"

    first_hop = (
        symmetrize_edges(edges)
        .groupBy(expr("source AS node"))
        .agg(
            expr(
                f"min_by(target, struct(source = target, {priority_expr('target')})) AS choice"
            )
        )
    )
    second_hop = first_hop.selectExpr("node AS choice", "choice AS onward")
    joined = lookup_join(
        first_hop, second_hop, ["choice"], spread_by=["node"], sized_like=edges
    )
    min_hash_node = f"least({priority_expr('choice')}, {priority_expr('onward')})"
    return joined.selectExpr("node", f"{min_hash_node}.name AS leader")


def _propagate_mass(
    transitions: DataFrame, state: DataFrame, sized_like: DataFrame
) -> DataFrame:
    sources = state.withColumnRenamed("node", "source")
    return (
        lookup_join(
            transitions,
            sources,
            ["source"],
            spread_by=["target"],
            sized_like=sized_like,
        )
        .groupBy(expr("target AS node"))
        .agg(
            expr("sum(if(weight IS NULL, visits + mass, 0)) AS visits"),
            expr("sum(if(weight IS NULL, mass, 0)) AS previous"),
            expr("sum(coalesce(weight, 0) * mass) AS mass"),
        )
    )


def _relative_error_bound(state: DataFrame, decay: float) -> float:
    """Bound the scores' relative error from assuming each later step scales mass by ``decay``."""
    residual = (col("mass") - col("previous") * decay) / (1 - decay)
    low, high = state.agg(F.min(residual), F.max(residual)).first()
    if high is None:
        return 0.0
    return (high - low) / (1 - high) if high < 1 else math.inf
