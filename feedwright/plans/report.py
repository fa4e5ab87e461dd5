"""Daily report job and the click-through rate (CTR) report on stored actions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedwright import rules
from feedwright.datasets.actions import clean_actions
from feedwright.days import Days, parse_days
from feedwright.reports.daily import NO_EVENTS, click_through_rates, engagement_report
from feedwright.sinks import Warehouse
from feedwright.sources import Feeds

logger = logging.getLogger(__name__)


def write_report(
    feeds: Feeds,
    warehouse: Warehouse,
    job_dates: Days,
    algorithms: Sequence[str] = rules.ALGORITHMS,
    missing: int | None = NO_EVENTS,
) -> int:
    """Rebuild the given ``report`` partitions, one file per day, and return the row count."""
    days = parse_days(job_dates)
    report = engagement_report(feeds.log(days), days, algorithms, missing)
    partitioned_report = report.repartition(max(len(days), 1), "stat_date")
    row_count = warehouse.day_table("report").replace_days(partitioned_report, days)
    logger.info("wrote the report for %d day(s)", len(days))
    return row_count


def stored_click_through_rates(
    warehouse: Warehouse, job_dates: Days, algorithms: Sequence[str] = rules.ALGORITHMS
) -> DataFrame:
    """Compute CTR for the given recommenders from the stored ``actions`` table."""
    return click_through_rates(
        warehouse.day_table("actions").read(job_dates), algorithms
    )


def daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job for all logged days and return six rows per day.

    The report holds the daily monitoring metrics for each recommender: exposures, clicks, device
    counts and dwell time.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    write_report(feeds, warehouse, feeds.logged_days())
    return warehouse.day_table("report").read()


def actions_ctr_report(
    spark: SparkSession, data_dir: str, algorithms: Sequence[str] = rules.ALGORITHMS
) -> DataFrame:
    """Write cleaned actions for all days, then compute each given recommender's CTR from them.

    The stored table supports any list of recommenders without rescanning the raw log.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    days = feeds.logged_days()
    actions = clean_actions(feeds.log(days), feeds.read("event_config"))
    warehouse.day_table("actions").replace_days(actions, days)
    return stored_click_through_rates(warehouse, days, algorithms)
