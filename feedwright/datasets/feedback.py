"""Scored feedback events per user, and the user-item rating matrix aggregated from them.

Users are identified by hardware id, stored in the ``imei`` column for both Android and iOS.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, explode, expr, map_values

from feedwright import rules
from feedwright.datasets.events import flat_events
from feedwright.days import Days
from feedwright.functions.numbers import is_nonzero_number, parse_decimal
from feedwright.functions.text import hardware_id, is_real_id, trim
from feedwright.operators.hints import with_pushdown_barrier
from feedwright.operators.joins import lookup_join
from feedwright.operators.literals import literal_dataframe
from feedwright.sources import Feeds
from feedwright.sources.schemas import INPUT_SCHEMAS
from feedwright.workspace import stage

logger = logging.getLogger(__name__)

# Extra columns carried with each event for downstream jobs.
_CONTEXT_COLUMNS = ("score", "device")


def scored_events(
    log: DataFrame, event_scores: DataFrame, skipped: Observation | None = None
) -> DataFrame:
    """Return one row per valid feedback event and hardware id, with ``score`` and ``device``.

    Android and iOS ids are read in a single scan. If ``skipped`` is given, an action on the result
    populates its ``unreadable_time`` count of events dropped only for an unparseable timestamp.
    """
    # Most events have no score, so the other attributes are only read after the join.
    named_events = log.withColumn("event_name", trim(expr("event_infos['_name_']")))
    scored_df = lookup_join(
        with_pushdown_barrier(named_events, "event_name"),
        event_scores,
        ["event_name"],
        spread_by=[map_values("event_infos")],
    )
    # A null rate and the exact string "inf" are both treated as 0.
    events = flat_events(scored_df).selectExpr(
        "*", "if(rate_text != 'inf', rate_text, '0') AS rate"
    )
    rate = col("rate")
    candidates = (
        with_pushdown_barrier(events, "content_id", "time", "rate")
        .withColumn(
            "imei", explode(array(hardware_id("android_id"), hardware_id("ios_id")))
        )
        .filter("imei != '' AND content_id != ''")
        .filter((rate == "0") | (parse_decimal(rate) >= 0))
        .selectExpr(
            "imei",
            "content_id",
            "event_name AS event",
            "rate",
            "time",
            "stat_date",
            *_CONTEXT_COLUMNS,
        )
    )
    if skipped is not None:
        null_time_count = expr("count(*) - count(time) AS unreadable_time")
        candidates = candidates.observe(skipped, null_time_count)
    return candidates.filter(f"time >= {rules.EARLIEST_EVENT_MS}")


def log_skipped_events(skipped: Observation) -> int:
    """Log and return how many events ``scored_events`` dropped for an unparseable timestamp."""
    skipped_count = skipped.get["unreadable_time"]
    logger.info("skipped %d feedback events with an unreadable time", skipped_count)
    return skipped_count


def get_distinct_feedback(log: DataFrame, event_scores: DataFrame) -> DataFrame:
    """Return deduplicated scored events with valid user and item ids."""
    return deduplicate_scored_events(scored_events(log, event_scores))


def deduplicate_scored_events(scored_df: DataFrame) -> DataFrame:
    """Deduplicate the output of ``scored_events``, dropping invalid user and item ids."""
    return (
        scored_df.filter(is_real_id(col("imei")) & is_nonzero_number(col("content_id")))
        .groupBy("imei", expr("content_id AS item_id"), "event", "time", "score")
        .agg(expr("max(device) AS device"))
    )


def get_daily_user_devices(log: DataFrame) -> DataFrame:
    """Return the latest ``stat_hour`` per valid user id, ``device`` (null if missing) and day."""
    hardware_ids = array(hardware_id("android_id"), hardware_id("ios_id"))
    return (
        flat_events(log)
        .withColumn("imei", explode(hardware_ids))
        .filter(is_real_id(col("imei")))
        .groupBy("imei", expr("nullif(device, '') AS device"), "stat_date")
        .agg(expr("max(stat_hour) AS stat_hour"))
    )


def build_rating_matrix(feedback: DataFrame) -> DataFrame:
    """Aggregate the total score, event count and first and last event time per user and item."""
    return feedback.groupBy("imei", "item_id").agg(
        expr("sum(score) AS rating"),
        expr("count(*) AS events"),
        expr("min(time) AS first_time"),
        expr("max(time) AS last_time"),
    )


def get_positive_feedback(feeds: Feeds) -> DataFrame:
    """Return the full log's distinct feedback with a positive score, for recommender training."""
    return get_distinct_feedback(
        feeds.log(), feeds.read("event_scores").filter("score > 0")
    )


def materialize_ratings(feedback: DataFrame) -> DataFrame:
    """Materialize ``imei``, ``item_id`` and ``rating`` in a staging table for reuse."""
    return stage(
        build_rating_matrix(feedback).select("imei", "item_id", "rating"), "ratings"
    )


def user_events(
    spark: SparkSession,
    data_dir: str,
    job_dates: Days | None = None,
    event_scores: Mapping[str, float] | None = None,
    skipped: Observation | None = None,
) -> DataFrame:
    """Return one row per valid feedback event and hardware id.

    Defaults to all dates and the event types in the ``event_scores`` table. Unparseable timestamps
    are counted and logged. If ``skipped`` is given, the caller's write collects the count instead,
    which avoids a staging table.
    """
    feeds = Feeds(spark, data_dir)
    observation = skipped or Observation()
    if event_scores is None:
        scores = feeds.read("event_scores")
    else:
        scores = literal_dataframe(
            spark, event_scores.items(), INPUT_SCHEMAS["event_scores"]
        )
    events = scored_events(feeds.log(job_dates), scores, observation).drop(
        *_CONTEXT_COLUMNS
    )
    if skipped is None:
        events = stage(events, "user-events")
        log_skipped_events(observation)
    return events


def user_item_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum positive feedback scores per user and item.

    This is recommender training data, so events are deduplicated and placeholder ids are excluded.
    """
    return build_rating_matrix(get_positive_feedback(Feeds(spark, data_dir)))
