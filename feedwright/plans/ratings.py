"""Job that writes the user-item rating tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from feedwright.datasets.feedback import log_skipped_events, scored_events
from feedwright.days import Days, parse_days
from feedwright.sinks import Warehouse
from feedwright.sources import Feeds

logger = logging.getLogger(__name__)


def event_ratings(
    feeds: Feeds, days: list[int], skip_metrics: Observation | None = None
) -> DataFrame:
    """Return one rating per feedback event in ``days``: its score, unscaled and unaggregated."""
    events = scored_events(feeds.log(days), feeds.read("event_scores"), skip_metrics)
    return events.withColumnsRenamed({"content_id": "item_id", "score": "rating"})


def write_ratings(feeds: Feeds, warehouse: Warehouse, job_dates: Days) -> int:
    """Rebuild the given partitions of ``ratings`` and ``ratings_without_time``.

    The second table is copied from the first, so the log is scanned once and the tables stay
    consistent. Returns the number of rows written to each table.
    """
    days = parse_days(job_dates)
    skip_metrics = Observation()
    ratings_table = warehouse.day_table("ratings")
    row_count = ratings_table.replace_days(
        event_ratings(feeds, days, skip_metrics), days
    )
    warehouse.day_table("ratings_without_time").replace_days(
        ratings_table.read(days), days
    )
    if days:
        log_skipped_events(skip_metrics)
    logger.info("wrote %d ratings for %d day(s)", row_count, len(days))
    return row_count


def user_item_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rating job for all logged days and return ``ratings``, which includes event times.

    Each valid feedback event produces one rating equal to the score for its event type.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    write_ratings(feeds, warehouse, feeds.logged_days())
    return warehouse.day_table("ratings").read()
