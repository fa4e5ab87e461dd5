"""Helpers for grouping rows into connected components from links between deduplicated values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, inline, least, struct, transform

from feedwright.operators.joins import lookup_join
from feedwright.workspace import stage


def with_component_leader(df: DataFrame, leaders: DataFrame, id_col: str) -> DataFrame:
    """Add the component ``leader`` of each row's ``node``; an isolated node is its own leader."""
    joined = lookup_join(df, leaders, ["node"], "left", spread_by=[id_col])
    return stage(joined.withColumn("leader", coalesce("leader", "node")), "members")


def with_component_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``component_id``: the minimum id per ``leader``, or the row's id if it has no leader."""
    component_ids = df.groupBy("leader").agg(F.min(id_col).alias("component_id"))
    joined = lookup_join(df, component_ids, ["leader"], "left", spread_by=[id_col])
    return joined.withColumn("component_id", coalesce("component_id", id_col))


def explode_block_tiles(block: Column, paired_blocks: Column) -> Column:
    """Generate one (low, high) tile row for ``block`` paired with each of ``paired_blocks``."""
    return inline(
        transform(
            paired_blocks,
            lambda other: struct(
                least(block, other).alias("low"), greatest(block, other).alias("high")
            ),
        )
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the left-right edges into ``roots``; map each element to its component's minimum."""
    while True:
        left, right = roots[left], roots[right]
        unmerged = left != right
        if not unmerged.any():
            return roots
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
