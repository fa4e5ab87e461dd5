"""Job that quarantines bot traffic from the stored action and rating tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from feedwright.behaviour.identity import resolve_identities
from feedwright.behaviour.visits import detect_click_bursts
from feedwright.days import Days
from feedwright.operators.joins import lookup_join
from feedwright.plans.actions import write_actions
from feedwright.plans.ratings import write_ratings
from feedwright.sinks import Warehouse
from feedwright.sinks.day_table import DayTable
from feedwright.sources import Feeds
from feedwright.workspace import stage, stage_and_measure

logger = logging.getLogger(__name__)

# Tables to purge, mapped to the ID types stored in their imei column.
PURGED_TABLES = {
    "actions": ("umid",),
    "ratings": ("imei", "ios_uuid"),
    "ratings_without_time": ("imei", "ios_uuid"),
}


def find_bot_ids(log: DataFrame) -> DataFrame:
    """Return every ID linked to a device with bot-like click bursts, with its ``group_id``."""
    ids = stage(resolve_identities(log).drop("group_size"), "identities")
    bot_devices = detect_click_bursts(log).selectExpr("device AS id_value")
    flagged_ids = ids.filter("id_type = 'umid'").join(
        bot_devices, "id_value", "left_semi"
    )
    bot_groups = stage(flagged_ids.select("group_id").distinct(), "bot-groups")
    return lookup_join(
        ids, bot_groups, ["group_id"], "left_semi", spread_by=["id_value"]
    )


def purge_bots(
    feeds: Feeds, warehouse: Warehouse, job_dates: Days | None = None
) -> None:
    """Quarantine bot rows from the stored actions and ratings, for all days by default.

    Bot detection scans the full log. Matching rows move to ``purged_<table>`` for review.
    Previously derived tables, such as ``algo_shares``, are not recomputed.
    """
    bot_ids = stage(find_bot_ids(feeds.log()), "bot-ids")
    for name, id_types in PURGED_TABLES.items():
        ids = bot_ids.filter(col("id_type").isin(*id_types))
        # Deduplicate values that are both an Android and an iOS ID, so rows are quarantined once.
        ids = ids.groupBy(expr("id_value AS imei")).agg(
            expr("min(group_id) AS group_id")
        )
        table = warehouse.day_table(name)
        quarantine = warehouse.day_table(f"purged_{name}")
        logger.info(
            "purged %s on days %s", name, set_aside(table, quarantine, ids, job_dates)
        )


def set_aside(
    table: DayTable, quarantine: DayTable, ids: DataFrame, job_dates: Days | None = None
) -> list[int]:
    """Move rows matching ``ids`` on ``imei`` from ``table`` to ``quarantine``; return their days.

    Only affected partitions are rewritten. Rows are upserted into ``quarantine`` by day and ID
    before they are deleted from ``table``. This prevents data loss and duplicates if a run fails
    between the two writes, or if a rerun of the daily job has restored the rows.
    """
    quarantine.create_if_absent()
    columns = table.schema.names
    matched, days = stage_and_measure(
        lookup_join(table.read(job_dates), ids, ["imei"], spread_by=columns),
        "bot-rows",
        "sort_array(collect_set(stat_date))",
    )
    if days:
        join_keys = ["stat_date", "imei"]
        matched_keys = matched.select(*join_keys).distinct()
        existing = lookup_join(
            quarantine.read(days),
            matched_keys,
            join_keys,
            "left_anti",
            spread_by=columns,
        )
        quarantine.replace_days(existing.unionByName(matched), days)
        retained = lookup_join(
            table.read(days), ids, ["imei"], "left_anti", spread_by=columns
        )
        table.replace_days(retained, days)
    return days


def purge_counts(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Count a table's retained and quarantined rows and IDs per day."""
    retained, quarantined = (
        warehouse.day_table(table)
        .read()
        .select("stat_date", "imei", lit(is_retained).alias("kept"))
        for table, is_retained in ((table_name, True), (f"purged_{table_name}", False))
    )
    return (
        retained.union(quarantined)
        .groupBy("stat_date", "imei", "kept")
        .count()
        .groupBy(lit(table_name).alias("table_name"), "stat_date")
        .agg(
            expr("sum(if(kept, count, 0)) AS kept_rows"),
            expr("sum(if(kept, 0, count)) AS removed_rows"),
            expr("count_if(kept) AS kept_ids"),
            expr("count_if(NOT kept) AS removed_ids"),
        )
    )


def bot_traffic_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all actions and ratings, purge bot traffic, and return retained and removed counts.

    A bot is a device with abnormally fast clicks plus every ID linked to it, so reinstalling the
    app does not evade detection.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    days = feeds.logged_days()
    write_actions(feeds, warehouse, days)
    write_ratings(feeds, warehouse, days)
    purge_bots(feeds, warehouse)
    return purge_counts(warehouse, "actions").union(purge_counts(warehouse, "ratings"))
