"""Jobs that write the table of recommendable items."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from feedwright import rules
from feedwright.datasets.items import ONLINE, get_released_items
from feedwright.datasets.snapshots import build_item_snapshots
from feedwright.days import Day, Days, day_range, parse_day, parse_days, shift_day
from feedwright.sinks import Warehouse
from feedwright.sources import Feeds

logger = logging.getLogger(__name__)


class ItemCounts(NamedTuple):
    """Number of items before the banned-tag filter and number written after it."""

    before_tag_filter: int
    written: int


def write_items(
    feeds: Feeds, warehouse: Warehouse, job_date: Day, now: str | None = None
) -> ItemCounts:
    """Rebuild one ``items`` partition from the current feeds, keeping items released by ``now``."""
    day = parse_day(job_date)
    observation = Observation()
    eligible_items = (
        get_released_items(feeds, day, now)
        .observe(observation, expr("count(*) AS contents"))
        .filter("NOT has_banned_tag")
        .withColumns({"status": lit(ONLINE), "stat_date": lit(day)})
    )
    row_count = warehouse.day_table("items").replace_days(eligible_items, day)
    counts = ItemCounts(observation.get["contents"], row_count)
    logger.info("items of %d: %d before the tag filter, %d after", day, *counts)
    return counts


def backfill_items(feeds: Feeds, warehouse: Warehouse, job_dates: Days) -> int:
    """Backfill ``items`` with point-in-time snapshots and return the number of rows written."""
    days = parse_days(job_dates)
    # Without rebalancing, every task would write a small file to every date partition.
    snapshots = build_item_snapshots(feeds, days).hint("rebalance", "stat_date")
    row_count = warehouse.day_table("items").replace_days(snapshots, days)
    logger.info("backfilled %d items over %d day(s)", row_count, len(days))
    return row_count


def basement_items_job(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Run the item job for one date and return the ``items`` table, one row per item.

    This is the candidate pool for all recommenders: items edited in the last three months whose
    latest online version is released and has neither a banned author nor a banned tag.
    """
    warehouse = Warehouse.scratch(spark)
    write_items(Feeds(spark, data_dir), warehouse, job_date)
    return warehouse.day_table("items").read()


def basement_items_backfill(
    spark: SparkSession,
    data_dir: str,
    job_date: Day = rules.DEFAULT_JOB_DATE,
    days_back: int = 20,
) -> DataFrame:
    """Backfill point-in-time snapshots through ``job_date`` and return the ``items`` table.

    Offline experiments need the historical candidate pool, without leakage from later edits or
    moderation decisions.
    """
    warehouse = Warehouse.scratch(spark)
    days = day_range(shift_day(job_date, days=-days_back), job_date)
    backfill_items(Feeds(spark, data_dir), warehouse, days)
    return warehouse.day_table("items").read()
