"""Daily incremental merges into long-lived tables. Each writes only the keys in its batch."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from feedwright import rules
from feedwright.datasets.items import VERSION_ORDER, get_online_versions
from feedwright.days import Day, Days, parse_day, parse_days, shift_day
from feedwright.plans.ratings import event_ratings
from feedwright.sinks import Warehouse
from feedwright.sources import Feeds

logger = logging.getLogger(__name__)

DEFAULT_FIRST_MERGE = shift_day(rules.DEFAULT_JOB_DATE, days=-2)


def merge_catalog(feeds: Feeds, warehouse: Warehouse, job_dates: Days) -> None:
    """Merge the item edits that arrived on the job dates into ``item_catalog``.

    Entries use only min and max aggregates over an item's edits, so the merge is idempotent and
    order-independent.
    """
    edits = feeds.read("item_info").filter(col("stat_date").isin(parse_days(job_dates)))
    versions = get_online_versions(edits).selectExpr(
        "*", "stat_date AS first_seen", "stat_date AS last_seen"
    )
    warehouse.keyed_table("item_catalog").merge(
        _aggregate_catalog_entries(versions), _aggregate_catalog_entries
    )


def merge_ratings(warehouse: Warehouse, job_dates: Days) -> list[int]:
    """Merge ``ratings`` partitions into ``strongest_ratings`` and return the days merged.

    To avoid double counting, each merged day's row count is committed as a bookmark along with the
    data, and days with an unchanged count are skipped. If a day has late-arriving data, its
    user-item pairs are recomputed from all merged days.
    """
    target = warehouse.keyed_table("strongest_ratings")
    source = warehouse.day_table("ratings")
    merged_counts = dict(target.bookmark() or [])
    row_counts = dict(source.read(job_dates).groupBy("stat_date").count().collect())
    days = sorted(
        day for day, count in row_counts.items() if merged_counts.get(day) != count
    )
    bookmark = sorted((merged_counts | row_counts).items())
    if not days:
        logger.info("these ratings are merged already")
    elif merged_counts.keys().isdisjoint(days):
        target.merge(
            _strongest_per_pair(source.read(days)), _aggregate_rating_entries, bookmark
        )
    else:
        history = source.read([*merged_counts, *days])
        affected_ratings = history.join(
            source.read(days), ["imei", "item_id"], "left_semi"
        )
        target.upsert(_strongest_per_pair(affected_ratings), bookmark)
    return days


def item_catalog_merge(
    spark: SparkSession, data_dir: str, first_merge: Day = DEFAULT_FIRST_MERGE
) -> DataFrame:
    """Build and return the catalog using an initial load, daily merges and one retried day.

    Unlike the item table, the catalog has no lookback limit or ban filters, so reports can look up
    any item that was ever online.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for days in _plan_merge_batches(feeds.item_days(), first_merge):
        merge_catalog(feeds, warehouse, days)
    return warehouse.keyed_table("item_catalog").read()


def rating_incremental_merge(
    spark: SparkSession, data_dir: str, first_merge: Day = DEFAULT_FIRST_MERGE
) -> DataFrame:
    """Build and return ``strongest_ratings`` using an initial load, daily merges and a retry.

    Each row holds a user-item pair's highest-rated event, total event count and active day count.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    logged_days = feeds.logged_days()
    warehouse.day_table("ratings").replace_days(
        event_ratings(feeds, logged_days), logged_days
    )
    for days in _plan_merge_batches(logged_days, first_merge):
        merge_ratings(warehouse, days)
    return warehouse.keyed_table("strongest_ratings").read()


def _plan_merge_batches(days: list[int], first_merge: Day) -> list[list[int]]:
    """Return one historical batch, daily batches from ``first_merge``, and a retry of that day."""
    first_day = parse_day(first_merge)
    history = [day for day in days if day < first_day]
    return [history, *([day] for day in days if day >= first_day), [first_day]]


def _aggregate_catalog_entries(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("content_id")
        .agg(
            F.max(struct(*VERSION_ORDER)).alias("latest"),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
        )
        .select("content_id", "latest.*", "first_seen", "last_seen")
    )


def _strongest_per_pair(ratings: DataFrame) -> DataFrame:
    per_day = ratings.groupBy("imei", "item_id", expr("stat_date AS last_day")).agg(
        _strongest_feedback(), expr("count(*) AS events")
    )
    return _aggregate_rating_entries(
        per_day.selectExpr("*", "strongest.*", "1L AS active_days")
    )


def _aggregate_rating_entries(parts: DataFrame) -> DataFrame:
    return (
        parts.groupBy("imei", "item_id")
        .agg(
            _strongest_feedback(),
            expr("sum(events) AS events"),
            expr("sum(active_days) AS active_days"),
            expr("max(last_day) AS last_day"),
        )
        .select("imei", "item_id", "strongest.*", "events", "active_days", "last_day")
    )


def _strongest_feedback() -> Column:
    """Select the highest-rated feedback, breaking ties by latest time, then lowest event name."""
    return expr(
        "min_by(struct(event, rating, time), struct(-rating, -time, event)) AS strongest"
    )
