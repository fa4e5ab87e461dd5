"""Modularity-based community detection with a parallel Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from feedwright.operators.graphs import resolve_final_leaders, relabel_edges
from feedwright.operators.joins import lookup_join, with_group_totals
from feedwright.workspace import stage, stage_and_measure

ITERATIONS_PER_LEVEL = 3


def detect_communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Return each ``node`` with a ``leader`` that identifies its community.

    ``edges`` lists each undirected edge in both directions, with a positive ``weight``. Nodes move
    to the neighbouring community with the highest modularity gain; communities then become the
    nodes of the next level. Stops when the estimated gain of a level's first iteration is below
    ``min_gain``.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    edges, total_weight = stage_and_measure(edges, "edges", "coalesce(sum(weight), 1d)")
    levels = []
    while True:
        state = (
            edges.groupBy(expr("source AS node"))
            .agg(expr("sum(weight) AS degree"))
            .selectExpr("node", "degree", "node AS leader", "degree AS volume")
        )
        gains: list[float] = []
        while (
            len(gains) < ITERATIONS_PER_LEVEL
            and min(gains, default=min_gain) >= min_gain
        ):
            moves = _find_best_moves(edges, state, total_weight)
            assignments, gain = stage_and_measure(
                moves, "moves", "coalesce(sum(gain), 0d)"
            )
            gains.append(gain)
            state = _with_volumes(assignments)
        levels.append(assignments.select("node", "leader"))
        if len(gains) == 1:
            return resolve_final_leaders(levels)
        grouped_edges = relabel_edges(edges, levels[-1]).groupBy("source", "target")
        edges = stage(grouped_edges.agg(expr("sum(weight) AS weight")), "edges")


def _find_best_moves(
    edges: DataFrame, state: DataFrame, total_weight: float
) -> DataFrame:
    """Return each node's best community and the modularity ``gain`` if only that node moved.

    All nodes move simultaneously, so moves are limited to larger communities to avoid oscillation.
    """
    neighbours = state.selectExpr("node AS target", "leader", "volume")
    non_loop_edges = edges.filter("source != target")
    neighbour_edges = lookup_join(
        non_loop_edges, neighbours, ["target"], spread_by=["source"]
    )
    candidates = (
        neighbour_edges.selectExpr("source AS node", "leader", "volume", "weight")
        .union(state.selectExpr("node", "leader", "volume", "0d"))
        .groupBy("node", "leader")
        .agg(expr("max(volume) AS volume"), expr("sum(weight) AS weight"))
    )
    current_state = state.selectExpr(
        "node", "degree", "leader AS home", "volume AS home_volume"
    )
    expected_weight = (
        expr("degree * if(leader = home, volume - degree, volume)") / total_weight
    )
    return (
        lookup_join(candidates, current_state, ["node"], spread_by=["leader"])
        .filter(
            "leader = home OR volume > home_volume OR (volume = home_volume AND leader > home)"
        )
        .withColumn("merit", (col("weight") - expected_weight) * (2 / total_weight))
        .groupBy("node")
        .agg(
            expr("max(degree) AS degree"),
            expr("max_by(leader, struct(float(merit), leader)) AS leader"),
            expr("max(merit) - max(if(leader = home, merit, NULL)) AS gain"),
        )
    )


def _with_volumes(assignments: DataFrame) -> DataFrame:
    volume = [expr("sum(degree) AS volume")]
    return with_group_totals(assignments, ["leader"], volume, spread_by=["node"])
