"""Engagement with recommendable items, grouped by author or tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, try_divide

from feedwright import rules
from feedwright.datasets.events import content_actions
from feedwright.datasets.items import get_listed_items, get_tag_sets
from feedwright.days import Day
from feedwright.functions.text import trim
from feedwright.operators.joins import lookup_join
from feedwright.reports.measures import click_rate, count_engagement, sum_counts
from feedwright.sources import Feeds
from feedwright.workspace import stage


def engagement_by_author(log: DataFrame, items: DataFrame) -> DataFrame:
    """Compute reach, clicks and the most clicked item for each author in ``items``."""
    memberships = items.filter("author_id IS NOT NULL").select(
        "content_id", array(trim("author_id")).alias("groups")
    )
    return _engagement_by_group(log, memberships).withColumnRenamed(
        "group", "author_id"
    )


def engagement_by_tag(log: DataFrame, items: DataFrame) -> DataFrame:
    """Compute engagement per tag in ``items``; ``lift`` is its CTR divided by that of all items."""
    # Also add every item to a null group, which yields the overall CTR in the same pass.
    memberships = get_tag_sets(items).selectExpr(
        "content_id", "array_append(tag_ids, NULL) AS groups"
    )
    metrics = _engagement_by_group(log, memberships).selectExpr(
        "group AS tag_id", "contents", "exposures", "clicks", "click_devices", "pv_ctr"
    )
    tags = stage(metrics, "tag-engagement")
    overall_ctr = tags.filter("tag_id IS NULL").select("pv_ctr").scalar()
    return tags.filter("tag_id IS NOT NULL").withColumn(
        "lift", try_divide("pv_ctr", overall_ctr)
    )


def author_engagement(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Report exposures and clicks of listed items per author.

    Authors who are never recommended are included with zero counts.
    """
    feeds = Feeds(spark, data_dir)
    return engagement_by_author(feeds.log(), get_listed_items(feeds, job_date))


def tag_engagement(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Report engagement with listed items per tag; ``lift`` above 1 means above-average CTR."""
    feeds = Feeds(spark, data_dir)
    return engagement_by_tag(feeds.log(), get_listed_items(feeds, job_date))


def _engagement_by_group(log: DataFrame, memberships: DataFrame) -> DataFrame:
    """Aggregate engagement for each group in the items' ``groups``, scanning the log once."""
    memberships = stage(memberships, "memberships")
    # Only clicks need the device ID, so all exposures of an item aggregate into one row.
    activity = (
        content_actions(log, rules.EXPOSURES_AND_CLICKS)
        .groupBy("content_id", expr("if(is_click, device, NULL) AS clicker"))
        .agg(*count_engagement())
    )
    per_content_or_clicker = (
        lookup_join(activity, memberships, ["content_id"], spread_by=["clicker"])
        .unionByName(memberships, allowMissingColumns=True)
        .withColumn("group", explode("groups"))
        .groupingSets(
            [["group", "content_id"], ["group", "clicker"]],
            "group",
            "content_id",
            "clicker",
        )
        .agg(*sum_counts("exposures", "clicks"))
    )
    item_filter = "FILTER (WHERE content_id IS NOT NULL)"
    return (
        per_content_or_clicker.groupBy("group")
        .agg(
            expr("count(content_id) AS contents"),
            expr(f"count_if(exposures > 0) {item_filter} AS exposed_contents"),
            expr(f"sum(exposures) {item_filter} AS exposures"),
            expr(f"sum(clicks) {item_filter} AS clicks"),
            expr("count(clicker) AS click_devices"),
            expr(f"min(struct(-clicks, content_id)) {item_filter} AS top"),
        )
        .withColumns(
            {
                "pv_ctr": click_rate(),
                "top_content_id": expr("if(clicks > 0, top.content_id, NULL)"),
            }
        )
        .drop("top")
    )
