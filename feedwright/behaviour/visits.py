"""Per-device sessionization and click burst detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, row_number, when

from feedwright import rules
from feedwright.datasets.events import get_timestamped_events
from feedwright.days import MINUTE_MS
from feedwright.operators.ranking import first_row_per_key
from feedwright.operators.timeline import SLICE_MS, assign_time_slices
from feedwright.reports.measures import count_engagement, sum_counts
from feedwright.sources import Feeds
from feedwright.workspace import stage

# Partition each device's events into buckets of this width to limit skew from very active devices.
_DEDUP_BUCKET_MS = 5 * MINUTE_MS


def sessionize_events(log: DataFrame, gap_ms: int = rules.VISIT_GAP_MS) -> DataFrame:
    """Return one row per session: a run of a device's events with no gap longer than ``gap_ms``.

    Events in the same ``gap_ms``-wide bucket always share a session. Each bucket is therefore
    pre-aggregated to one row, so a device's window processes a few dozen rows per day instead of
    every event.

    Events are deduplicated within short per-device time buckets. Unlike ``distinct``, this keeps
    adjacent events in one partition, so only their partial aggregates are shuffled again.
    """
    events = (
        get_timestamped_events(log)
        .select("device", "time", "event", "content_text", "is_exposure", "is_click")
        .withColumn("slice", expr(f"time div {_DEDUP_BUCKET_MS}"))
        .repartition("device", "slice")
    )
    bucket_stats = (
        first_row_per_key(
            events, ["device", "slice", "time", "event", "content_text"], ["time"]
        )
        .groupBy("device", expr(f"time div {gap_ms:d} AS stretch"))
        .agg(
            expr("min(time) AS start_time"),
            expr("max(time) AS end_time"),
            expr("count(*) AS events"),
            *count_engagement(),
        )
    )
    device_window = Window.partitionBy("device").orderBy("stretch")
    is_same_session = col("start_time") - lag("end_time").over(device_window) <= gap_ms
    return (
        bucket_stats.withColumn("begins", when(is_same_session, 0).otherwise(1))
        .withColumn("session_number", F.sum("begins").over(device_window).cast("int"))
        .groupBy("device", "session_number")
        .agg(
            expr("min(start_time) AS start_time"),
            expr("max(end_time) AS end_time"),
            *sum_counts("events", "exposures", "clicks"),
        )
    )


def detect_click_bursts(
    log: DataFrame, window_ms: int = MINUTE_MS, min_clicks: int = 10
) -> DataFrame:
    """Return devices with at least ``min_clicks`` distinct click times in any ``window_ms`` interval."""
    clicks = (
        get_timestamped_events(log, [rules.CLICK_EVENT])
        .select("device", "time")
        .distinct()
    )
    # Order by offset within the slice, since an extreme timestamp could overflow the frame bound.
    offset = expr(f"time - slice * {SLICE_MS}")
    slice_window = Window.partitionBy("device", "slice").orderBy("offset")
    # Subtract two running counts; a sliding frame would recount the interval for every click.
    running_count = count("*").over(
        slice_window.rangeBetween(Window.unboundedPreceding, window_ms - 1)
    )
    peaks = (
        assign_time_slices(clicks, look_ahead_ms=window_ms)
        .withColumn("offset", offset)
        .withColumn("burst", running_count - row_number().over(slice_window) + 1)
        .filter("NOT is_copy")
        .groupBy("device")
        .agg(
            expr("min(struct(-burst, time, burst)) AS peak"), expr("count(*) AS clicks")
        )
        .selectExpr(
            "device", "peak.burst AS peak_clicks", "peak.time AS peak_start", "clicks"
        )
    )
    device_stats = stage(peaks, "click-peaks")
    total_clicks = device_stats.selectExpr("sum(clicks)").scalar()
    flagged = device_stats.filter(col("peak_clicks") >= min_clicks)
    return flagged.withColumn("click_share", col("clicks") / total_clicks)


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device session's time range and counts, using a 30-minute inactivity timeout."""
    return sessionize_events(Feeds(spark, data_dir).log())


def burst_click_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices with ten or more clicks within one minute, and their share of all clicks.

    These are likely bots, and candidates for exclusion from reports and training data.
    """
    return detect_click_bursts(Feeds(spark, data_dir).log())
