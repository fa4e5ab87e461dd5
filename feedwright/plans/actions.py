"""Jobs that write the cleaned action tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from feedwright.datasets.actions import clean_actions, clean_detail_actions
from feedwright.days import Days, parse_days
from feedwright.reports.volume import algorithm_shares
from feedwright.sinks import Warehouse
from feedwright.sources import Feeds

logger = logging.getLogger(__name__)


def write_actions(feeds: Feeds, warehouse: Warehouse, job_dates: Days) -> int:
    """Rebuild the given ``actions`` partitions from the raw log and return the row count."""
    days = parse_days(job_dates)
    return store_actions(feeds.log(days), feeds.read("event_config"), warehouse, days)


def store_actions(
    log: DataFrame, event_config: DataFrame, warehouse: Warehouse, days: list[int]
) -> int:
    """Overwrite the ``actions`` and ``algo_shares`` partitions for ``days`` from ``log``.

    Shares are computed from one column of the written table, so the log is scanned only once.
    """
    table = warehouse.day_table("actions")
    row_count = table.replace_days(clean_actions(log, event_config), days)
    warehouse.day_table("algo_shares").replace_days(
        algorithm_shares(table.read(days)), days
    )
    logger.info("wrote %d actions for %d day(s); see algo_shares", row_count, len(days))
    return row_count


def write_detail_actions(feeds: Feeds, warehouse: Warehouse, job_dates: Days) -> int:
    """Rebuild the given ``detail_actions`` partitions from the flat feed; return the row count."""
    days = parse_days(job_dates)
    actions = clean_detail_actions(
        feeds.log(days, "action_detail"), feeds.read("event_config")
    )
    row_count = warehouse.day_table("detail_actions").replace_days(actions, days)
    logger.info("wrote %d actions of the flat feed for %d day(s)", row_count, len(days))
    return row_count


def basement_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the action job for all logged days and return the ``actions`` table.

    Flattens the log's map columns into five scalar columns for downstream jobs. Drops events from
    old app versions and those without a device or a valid content ID. Rows are not deduplicated.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    write_actions(feeds, warehouse, feeds.logged_days())
    return warehouse.day_table("actions").read()


def detail_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the action job for all days in the flat feed and return the ``detail_actions`` table.

    The schema matches ``actions``, so consumers can use either source.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    write_detail_actions(feeds, warehouse, feeds.logged_days(name="action_detail"))
    return warehouse.day_table("detail_actions").read()
