"""Audits of the listing rules: withdrawn items that are still listed, and the impact of tag bans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, explode, expr

from feedwright import rules
from feedwright.datasets.items import (
    ONLINE,
    normalize_edits,
    has_hour_precision,
    get_listed_items,
    get_released_items,
)
from feedwright.days import Day
from feedwright.functions.tags import tag_ids
from feedwright.operators.joins import lookup_join
from feedwright.operators.ranking import first_row_per_key
from feedwright.sources import Feeds


def find_withdrawn_listings(items: DataFrame, item_info: DataFrame) -> DataFrame:
    """Return the ``items`` whose latest edit, by update time and then status, is not online.

    The item job ignores offline edits, so taking an item down does not unlist it.
    """
    valid_edits = normalize_edits(item_info).dropna(subset=["content_id", "status"])
    latest_edits = first_row_per_key(
        valid_edits.filter(has_hour_precision("update_time")),
        ["content_id"],
        [desc("update_time"), desc("status")],
    )
    withdrawn = latest_edits.filter(col("status") != ONLINE).selectExpr(
        "content_id", "status AS newest_status", "update_time AS newest_update_time"
    )
    listings = items.selectExpr(
        "content_id", "channel", "update_time AS listed_update_time"
    )
    return listings.join(withdrawn, "content_id")


def measure_tag_ban_impact(items: DataFrame, banned_tags: DataFrame) -> DataFrame:
    """For each banned tag, count tagged ``items``, their authors and items with no other banned tag."""
    banned_tag_ids = banned_tags.select("tag_id").distinct()
    item_tags = items.select(
        "content_id", "author_id", explode(tag_ids("tag")).alias("tag_id")
    )
    return (
        lookup_join(
            item_tags, banned_tag_ids, ["tag_id"], "left_semi", spread_by=["content_id"]
        )
        .withColumn("reasons", count("*").over(Window.partitionBy("content_id")))
        .unionByName(banned_tag_ids, allowMissingColumns=True)
        .groupBy("tag_id")
        .agg(
            expr("count(content_id) AS contents"),
            expr("count_if(reasons = 1) AS sole_reason"),
            expr("count(DISTINCT author_id) AS authors"),
        )
    )


def banned_tag_impact(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Count the otherwise recommendable items each banned tag excludes, for ban list review."""
    feeds = Feeds(spark, data_dir)
    return measure_tag_ban_impact(
        get_released_items(feeds, job_date), feeds.read("banned_tags")
    )


def withdrawn_items_still_listed(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Return listed items whose latest edit is in review or taken down, for moderators to check."""
    feeds = Feeds(spark, data_dir)
    return find_withdrawn_listings(
        get_listed_items(feeds, job_date), feeds.read("item_info")
    )
