"""Top-k selection, deduplication and row numbering."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, get, row_number

from feedwright.datatypes import BIGINT
from feedwright.operators.joins import with_group_totals
from feedwright.operators.literals import array_literal
from feedwright.workspace import stage

Order = Sequence[Column | str]


def top_k(df: DataFrame, keys: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based ``rank`` column.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default) each task
    keeps only ``k`` rows per key before the shuffle, so hot keys do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k:d}")


def first_row_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key. ``order_by`` should break all ties between distinct rows."""
    return top_k(df, keys, order_by, 1).drop("rank")


def with_rank(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add a 1-based bigint row number ``rank`` per non-null key, or globally if ``keys`` is empty.

    Unlike a window, this distributes the rows of one key across many tasks.
    """
    numbered = _with_global_row_number(df, [*keys, *order_by])
    if not keys:
        return numbered.withColumnRenamed("position", "rank")
    group_start = [expr("min(position) AS group_start")]
    return (
        with_group_totals(numbered, keys, group_start, spread_by=["position"])
        .withColumn("rank", expr("position - group_start + 1"))
        .drop("position", "group_start")
    )


def _with_global_row_number(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition, sort and number the rows. Only per-partition row counts are collected."""
    sorted_df = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS range_number",
            "monotonically_increasing_id() % shiftleft(1L, 33) AS place_in_range",
        ),
        "sorted",
    )
    counts = dict(sorted_df.groupBy("range_number").count().collect())
    offsets = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0))), initial=1
    )
    partition_offset = get(array_literal(offsets, BIGINT), "range_number")
    numbered = sorted_df.withColumn(
        "position", partition_offset + col("place_in_range")
    )
    return numbered.drop("range_number", "place_in_range")
