"""Streaming jobs that maintain author statuses and the catalog of recommendable items.

All keep a running maximum per key, so results are independent of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from feedwright import rules
from feedwright.datasets import authors, items
from feedwright.days import Day
from feedwright.operators.joins import lookup_join
from feedwright.sinks import Warehouse
from feedwright.sinks.keyed_table import DELETED_COLUMN
from feedwright.sources import Feeds
from feedwright.streaming.runtime import replay
from feedwright.workspace import stage, temporary_workspace

# Input feeds consumed by ``track_item_standing``.
CATALOG_FEEDS = ("item_info", "author_status")

# Sort key whose maximum is an author's latest status.
_AUTHOR_STATUS_ORDER = "struct(update_time, ~status AS lowest_first, status)"


def track_author_standing(
    author_status: DataFrame, feeds: Feeds, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert each author's latest status into ``author_standing``."""
    table = warehouse.keyed_table("author_standing")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        blocked_authors = feeds.read("blocked_authors").selectExpr(
            "author_id", "true AS blocked"
        )
        statuses = batch_df.join(
            blocked_authors.distinct(), "author_id", "left"
        ).select("*", "newest.*")
        table.upsert(
            statuses.withColumn("banned", authors.is_ban() | col("blocked").isNotNull())
        )

    latest_status = expr(f"max({_AUTHOR_STATUS_ORDER}) AS newest")
    latest_by_author = (
        authors.get_valid_statuses(author_status)
        .groupBy("author_id")
        .agg(latest_status)
    )
    return latest_by_author.writeStream.outputMode("update").foreachBatch(upsert_batch)


def track_listed_items(
    item_info: DataFrame, feeds: Feeds, warehouse: Warehouse, job_date: Day
) -> DataStreamWriter:
    """Keep ``live_items`` consistent with the batch item job's output for ``job_date``.

    State retains the latest version of excluded items too, so a late-arriving older version cannot
    relist them. Bans are reloaded for every micro-batch and apply only to the items in that batch;
    see ``track_item_standing`` for bans that take effect immediately.
    """
    table = warehouse.keyed_table("live_items")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_versions = batch_df.select("content_id", "winner.*")
        classified_df = items.with_listing_outcome(latest_versions, feeds, job_date)
        is_excluded = col("outcome") != "kept"
        table.upsert(
            classified_df.withColumns(
                {"status": lit(items.ONLINE), DELETED_COLUMN: is_excluded}
            )
        )

    versions = items.get_online_versions(item_info.filter(items.is_recent(job_date)))
    latest_version = F.max(struct(*items.VERSION_ORDER)).alias("winner")
    latest_by_item = versions.groupBy("content_id").agg(latest_version)
    return latest_by_item.writeStream.outputMode("update").foreachBatch(upsert_batch)


def track_item_standing(
    item_info: DataFrame,
    author_status: DataFrame,
    feeds: Feeds,
    warehouse: Warehouse,
    job_date: Day,
) -> DataStreamWriter:
    """Upsert each item's latest version and ``listed`` flag into ``item_standing``.

    Each micro-batch re-evaluates its updated items and all stored items of authors with a status
    update. Both feeds run through one query, so the table has a single writer and item updates
    cannot race with bans. Retrying a micro-batch is idempotent.
    """
    table = warehouse.keyed_table("item_standing")
    status_table = warehouse.keyed_table("item_standing_verdicts")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_workspace(batch_df.sparkSession):
            batch_df = stage(batch_df, "changes")
            status_updates = batch_df.filter("is_verdict").selectExpr(
                "id AS author_id", "verdict.*"
            )
            status_table.upsert(status_updates)
            item_updates = batch_df.filter("NOT is_verdict").selectExpr(
                "id AS content_id", "version.*"
            )
            existing_items = table.read().select(*item_updates.columns)
            affected_items = lookup_join(
                existing_items,
                status_updates,
                ["author_id"],
                "left_semi",
                spread_by=["content_id"],
            )
            unchanged_items = affected_items.join(
                item_updates, "content_id", "left_anti"
            )
            latest_versions = stage(
                item_updates.unionByName(unchanged_items), "versions"
            )
            statuses = status_table.rows_of(
                latest_versions.select("author_id").distinct()
            )
            table.upsert(
                _with_listing_status(latest_versions, statuses, feeds, job_date)
            )

    versions = items.get_online_versions(
        item_info.filter(items.is_recent(job_date))
    ).selectExpr(
        "false AS is_verdict",
        "content_id AS id",
        f"struct({', '.join(items.VERSION_ORDER)}) AS version",
    )
    valid_statuses = authors.get_valid_statuses(author_status).selectExpr(
        "true AS is_verdict", "author_id AS id", f"{_AUTHOR_STATUS_ORDER} AS verdict"
    )
    latest_by_key = (
        versions.unionByName(valid_statuses, allowMissingColumns=True)
        .groupBy("is_verdict", "id")
        .agg(expr("max(version) AS version"), expr("max(verdict) AS verdict"))
    )
    return latest_by_key.writeStream.outputMode("update").foreachBatch(upsert_batch)


def stream_author_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay author statuses out of order, with restarts, and return one row per author."""
    warehouse = replay(track_author_standing, "author_status", spark, data_dir)
    return warehouse.keyed_table("author_standing").read()


def stream_basement_items(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Replay the item feed out of order, with restarts, and return the items that remain listed.

    The final result matches the batch job's item pool, but updates apply with each micro-batch.
    """
    warehouse = replay(
        track_listed_items, "item_info", spark, data_dir, job_date=job_date
    )
    return warehouse.keyed_table("live_items").read()


def stream_ban_propagation(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Replay the item and author feeds, with restarts, and return each item's listing status.

    Banning an author unlists their items in the same micro-batch, and lifting the ban relists them,
    without waiting for an item update.
    """
    warehouse = replay(
        track_item_standing, CATALOG_FEEDS, spark, data_dir, job_date=job_date
    )
    return (
        warehouse.keyed_table("item_standing").read().drop("type", "author_name", "tag")
    )


def _with_listing_status(
    latest_versions: DataFrame, statuses: DataFrame, feeds: Feeds, job_date: Day
) -> DataFrame:
    """Add the author's latest status and a ``listed`` flag to each item's latest version."""
    blocked_authors = feeds.read("blocked_authors").select("author_id")
    banned_authors = (
        statuses.filter(authors.is_ban())
        .select("author_id")
        .union(blocked_authors)
        .distinct()
    )
    status_lookup = statuses.selectExpr(
        "author_id", "status AS author_status", "update_time AS verdict_time"
    )
    enriched_df = lookup_join(
        latest_versions, status_lookup, ["author_id"], "left", spread_by=["content_id"]
    )
    classified_df = items.with_listing_outcome(
        enriched_df, feeds, job_date, banned=banned_authors
    )
    return classified_df.withColumn("listed", col("outcome") == "kept")
