"""Flatten the event log's map columns and filter it to the valid subsets that jobs use.

Every subset has the ``flat_events`` schema; Spark prunes the columns a job does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from feedwright import rules
from feedwright.functions.numbers import is_nonzero_number, parse_integer
from feedwright.functions.text import trim
from feedwright.operators.hints import with_pushdown_barrier

EventTypes = Sequence[str] | None


def flat_events(log: DataFrame, event_types: EventTypes = None) -> DataFrame:
    """Extract each log row's map fields into columns, optionally filtering by ``event_types``.

    ``algo`` and columns ending in ``_text`` hold raw values. ``content_id`` is trimmed, ``time``
    is epoch milliseconds or null, and ``stat_hour`` and ``stat_date`` are the ingestion hour and
    date.
    """
    events = log.selectExpr(
        "* EXCEPT (stat_date)",
        "stat_date AS stat_hour",
        "stat_date div 100 AS stat_date",
        "platform['_umid_'] AS device",
        "platform['_imei_'] AS android_id",
        "platform['_ios_uuid_'] AS ios_id",
        "event_infos['_name_'] AS event",
        "event_infos['_time_'] AS time_text",
        "event_values['content_id'] AS content_text",
        "event_values['algoVersion'] AS algo",
        "event_values['page_name'] AS page_name",
        "event_values['position'] AS position_text",
        "event_values['duration'] AS duration_text",
        "event_values['rate'] AS rate_text",
    )
    event = col("event")
    if event_types is not None:
        events = events.filter(event.isin(*event_types))
    return events.withColumns(
        {
            "content_id": trim("content_text"),
            "time": parse_integer(col("time_text")),
            "algo_v": algorithm_label(col("algo")),
            "is_exposure": event.isin(*rules.EXPOSURE_EVENTS),
            "is_click": event == rules.CLICK_EVENT,
        }
    )


def get_trusted_events(log: DataFrame, event_types: EventTypes = None) -> DataFrame:
    """Return events from app versions that log correctly."""
    return flat_events(log, event_types).filter(has_trusted_version())


def content_actions(log: DataFrame, event_types: EventTypes = None) -> DataFrame:
    """Return trusted events that have a device id and a non-zero numeric content id."""
    events = with_pushdown_barrier(
        flat_events(log, event_types), "device", "content_text"
    )
    return events.filter(is_content_action())


def get_timestamped_events(log: DataFrame, event_types: EventTypes = None) -> DataFrame:
    """Return events with a valid device id and timestamp, from any app version."""
    return with_pushdown_barrier(
        flat_events(log, event_types), "device", "time"
    ).filter(_has_valid_device_and_time())


def timed_actions(log: DataFrame, event_types: EventTypes = None) -> DataFrame:
    """Return content actions with a valid device id and timestamp."""
    events = with_pushdown_barrier(
        flat_events(log, event_types), "device", "content_text", "time"
    )
    return events.filter(_has_valid_device_and_time() & is_content_action())


def distinct_clicks(log: DataFrame) -> DataFrame:
    """Return the distinct ``device``, ``content_id`` and ``time`` of timestamped clicks."""
    clicks = timed_actions(log, [rules.CLICK_EVENT])
    return clicks.select("device", "content_id", "time").distinct()


def has_trusted_version() -> Column:
    """Check whether ``pkg_ver`` meets the minimum app version.

    The comparison is lexicographic, so ``1.0.10`` fails.
    """
    return col("pkg_ver") >= rules.MIN_APP_VERSION


def is_content_action() -> Column:
    """Check for a trusted app version, a device id and a non-zero numeric content id."""
    has_device = col("device").isNotNull()
    return has_trusted_version() & has_device & is_nonzero_number(col("content_text"))


def is_reported_dwell_event() -> Column:
    """Check whether a row is a dwell event on a page included in dwell time reporting."""
    return (col("event") == rules.STAY_EVENT) & col("page_name").isin(*rules.STAY_PAGES)


def algorithm_label(algo: Column) -> Column:
    """Return the algorithm name, or ``unk`` if it is null, ``""`` or ``"null"``."""
    return when(~algo.isin("", "null"), algo).otherwise(rules.UNKNOWN_ALGORITHM)


def _has_valid_device_and_time() -> Column:
    return expr(f"device != '' AND time >= {rules.EARLIEST_EVENT_MS}")
