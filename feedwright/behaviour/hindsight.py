"""Point-in-time joins of events to item and author state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from feedwright import rules
from feedwright.datasets.authors import build_ban_periods
from feedwright.datasets.events import distinct_clicks, timed_actions
from feedwright.datasets.items import normalize_edits, build_item_catalog
from feedwright.functions.dates import digits_to_ms
from feedwright.functions.text import trim
from feedwright.operators.hints import with_pushdown_barrier
from feedwright.operators.joins import lookup_join
from feedwright.operators.ranking import first_row_per_key
from feedwright.operators.timeline import as_of_join
from feedwright.sources import Feeds
from feedwright.workspace import stage


def join_clicks_to_edits_as_of(log: DataFrame, item_info: DataFrame) -> DataFrame:
    """Join each distinct click to the item's latest edit as of the click time, regardless of status."""
    edits = normalize_edits(item_info).withColumn("time", digits_to_ms("update_time"))
    valid_edits = with_pushdown_barrier(edits, "time").dropna(
        subset=["content_id", "time"]
    )
    tie_breakers = [
        desc(name) for name in ("stat_date", "status", "channel", "author_id")
    ]
    versions = first_row_per_key(
        valid_edits, ["content_id", "time"], tie_breakers
    ).selectExpr(
        "content_id", "time", "time AS version_time", "status", "channel", "author_id"
    )
    clicks = stage(distinct_clicks(log), "clicks")
    matched = as_of_join(
        clicks, stage(versions, "versions"), "content_id", spread_by=["device", "time"]
    )
    return matched.withColumnRenamed("time", "click_time")


def count_exposures_during_bans(
    log: DataFrame, catalog: DataFrame, ban_periods: DataFrame
) -> DataFrame:
    """Count distinct exposures of an author's items during each of their ban periods."""
    ban_periods = stage(
        ban_periods.select("author_id", "banned_from", "banned_until"), "ban-periods"
    )
    item_authors = catalog.select("content_id", trim("author_id").alias("author_id"))
    banned_authors = ban_periods.select("author_id").distinct()
    banned_author_items = lookup_join(
        item_authors,
        banned_authors,
        ["author_id"],
        "left_semi",
        spread_by=["content_id"],
    )
    exposures = timed_actions(log, rules.EXPOSURE_EVENTS).select(
        "device", "content_id", "time"
    )
    candidate_exposures = lookup_join(
        exposures, banned_author_items, ["content_id"], spread_by=["device", "time"]
    )
    matched = as_of_join(
        stage(candidate_exposures.distinct(), "exposures"),
        ban_periods.withColumn("time", col("banned_from")),
        "author_id",
        spread_by=["device", "time"],
    )
    return (
        matched.filter(
            "banned_from IS NOT NULL AND (banned_until IS NULL OR time < banned_until)"
        )
        .groupBy("author_id", "banned_from")
        .agg(
            expr("count(*) AS exposures"),
            expr("count(DISTINCT device) AS devices"),
            expr("count(DISTINCT content_id) AS contents"),
            expr("max(time) AS last_exposure_time"),
        )
    )


def clicks_with_item_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per click with the item's status, channel and author as of the click time.

    Joining the current catalog instead would leak later edits into training data.
    """
    feeds = Feeds(spark, data_dir)
    return join_clicks_to_edits_as_of(feeds.log(), feeds.read("item_info"))


def banned_author_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ban period during which the author's items were still shown.

    ``last_exposure_time`` indicates how long the ban took to propagate to the serving layer.
    """
    feeds = Feeds(spark, data_dir)
    catalog = build_item_catalog(feeds.read("item_info"))
    return count_exposures_during_bans(
        feeds.log(), catalog, build_ban_periods(feeds.read("author_status"))
    )
