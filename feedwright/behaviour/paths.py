"""Click path analysis: item-to-item transitions and PageRank over the transition graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import array, explode, expr, lead, row_number, struct

from feedwright import rules
from feedwright.datasets.events import distinct_clicks
from feedwright.operators.graphs import pagerank
from feedwright.operators.joins import with_group_totals
from feedwright.operators.timeline import assign_time_slices
from feedwright.sources import Feeds
from feedwright.workspace import stage

# Bucket width: the longest span of a device's clicks that a single task sorts in full.
MOMENT_MS = 1_000


def build_click_transitions(
    clicks: DataFrame, max_steps: int = 1, gap_ms: int = rules.VISIT_GAP_MS
) -> DataFrame:
    """Pair each click with the device's next ``max_steps`` clicks, excluding same-item pairs.

    Clicks more than ``gap_ms`` apart are not paired. Simultaneous clicks are ordered by content id.

    Transitions within each ``MOMENT_MS`` bucket are computed first. Only a bucket's first and last
    ``max_steps`` clicks can form cross-bucket transitions, which bounds the size of a time slice
    regardless of how fast a device clicks.
    """
    bucket_window = Window.partitionBy("device", "moment").orderBy("time", "content_id")
    bucketed_clicks = clicks.withColumn(
        "moment", expr(f"time div {MOMENT_MS}")
    ).withColumns(
        {
            "place": row_number().over(bucket_window),
            "following": _next_clicks(bucket_window, max_steps),
        }
    )
    boundary_clicks = bucketed_clicks.filter(
        f"place <= {max_steps:d} OR following[{max_steps - 1:d}] IS NULL"
    )
    slice_window = Window.partitionBy("device", "slice").orderBy("time", "content_id")
    cross_bucket_pairs = (
        assign_time_slices(boundary_clicks, look_ahead_ms=gap_ms)
        .withColumn("following", _next_clicks(slice_window, max_steps))
        .withColumn("next", explode("following"))
        .filter(f"NOT is_copy AND next.time div {MOMENT_MS} > moment")
    )
    return (
        bucketed_clicks.withColumn("next", explode("following"))
        .unionByName(cross_bucket_pairs.drop("slice", "is_copy"))
        .filter(f"next.content_id != content_id AND next.time - time <= {gap_ms:d}")
        .selectExpr("device", "content_id", "next.content_id AS next_content_id")
    )


def count_transitions(clicks: DataFrame) -> DataFrame:
    """Compute the count, distinct devices and probability of each item-to-item transition."""
    counts = stage(
        build_click_transitions(clicks)
        .groupBy("content_id", "next_content_id")
        .agg(
            expr("count(*) AS transitions"), expr("count(DISTINCT device) AS devices")
        ),
        "transitions",
    )
    outgoing_aggs = [expr("sum(transitions) AS leaving")]
    return (
        with_group_totals(
            counts, ["content_id"], outgoing_aggs, spread_by=["next_content_id"]
        )
        .withColumn("probability", expr("transitions / leaving"))
        .drop("leaving")
    )


def compute_transition_pagerank(clicks: DataFrame) -> DataFrame:
    """Compute the PageRank ``score`` of every clicked item in the transition graph."""
    clicks = stage(clicks, "clicks")
    nodes = clicks.selectExpr("content_id AS node").distinct()
    edges = count_transitions(clicks).selectExpr(
        "content_id AS source", "next_content_id AS target", "probability"
    )
    return pagerank(nodes, edges).withColumnRenamed("node", "content_id")


def next_item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pair of items clicked consecutively within 30 minutes.

    An item's rows with the highest ``probability`` form its watch-next list.
    """
    return count_transitions(distinct_clicks(Feeds(spark, data_dir).log()))


def item_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clicked item's PageRank; items that click paths converge on score highest."""
    return compute_transition_pagerank(distinct_clicks(Feeds(spark, data_dir).log()))


def _next_clicks(window: WindowSpec, max_steps: int) -> Column:
    click = struct("time", "content_id")
    return array(
        *(lead(click, offset).over(window) for offset in range(1, max_steps + 1))
    )
