"""Streaming jobs that emit engagement metrics immediately and update them as late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from feedwright import rules
from feedwright.behaviour.responses import label_exposure_responses
from feedwright.days import HOUR_MS
from feedwright.operators.ranking import top_k
from feedwright.operators.timeline import assign_time_slices
from feedwright.reports.measures import click_rate
from feedwright.sinks import Warehouse
from feedwright.sources import Feeds
from feedwright.streaming.events import timely_actions
from feedwright.streaming.lateness import (
    deduplicate_with_expiry,
    deduplicate_within_batches,
    with_expiry,
    write_with_backfill,
)
from feedwright.streaming.runtime import replay

TRENDING_HOURS = 6
TRENDING_ITEMS = 10
RECENT_ITEMS = 20


def track_hourly_report(
    log_df: DataFrame, feeds: Feeds, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert exposures, clicks and exact distinct device counts per hour and recommender.

    Streaming does not support distinct aggregations. Instead, events are deduplicated per device,
    event type, hour and recommender, then unioned with the original events and counted as devices.
    """
    table = warehouse.keyed_table("hourly_report")
    progress_path = warehouse.path("progress/hourly_report")
    return write_with_backfill(
        log_df, feeds, progress_path, _hourly_counts, lambda df, *_: table.upsert(df)
    )


def track_exposure_outcomes(
    log_df: DataFrame, feeds: Feeds, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert each exposure with its first attributed click, regardless of arrival order.

    A stream-stream outer join would delay unclicked exposures until the watermark has passed,
    and pair every exposure with every click. Instead, state holds the distinct event times per
    device, item and 30-minute window, and attribution is recomputed for the windows that change.
    """
    table = warehouse.keyed_table("exposure_outcomes")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        outcomes = label_exposure_responses(
            batch_df.selectExpr("device", "content_id", "inline(touches)")
        )
        table.upsert(
            outcomes.selectExpr(
                "*", "time AS exposure_time", "click_time IS NOT NULL AS clicked"
            )
        )

    progress_path = warehouse.path("progress/exposure_outcomes")
    return write_with_backfill(
        log_df, feeds, progress_path, _collect_window_interactions, upsert_batch
    )


def track_trending_items(
    log_df: DataFrame, feeds: Feeds, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the top items by distinct clicking devices in six-hour windows that slide hourly.

    Counts only increase, so a window's new top-k follows from its old top-k and the updated counts.
    """
    table = warehouse.keyed_table("trending_items")

    def get_top_items(counts: DataFrame) -> DataFrame:
        return _top_k_contents(counts, "window_start", "devices", TRENDING_ITEMS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(get_top_items(batch_df), get_top_items)

    progress_path = warehouse.path("progress/trending_items")
    return write_with_backfill(
        log_df, feeds, progress_path, _window_audiences, merge_batch
    )


def track_recent_items(
    log_df: DataFrame, feeds: Feeds, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain each device's most recently clicked items. The output table is the only state."""
    table = warehouse.keyed_table("recent_items")

    def get_recent_items(clicks: DataFrame) -> DataFrame:
        return _top_k_contents(clicks, "device", "last_click_time", RECENT_ITEMS)

    clicks = timely_actions(log_df, [rules.CLICK_EVENT]).selectExpr(
        "device", "content_id", "time AS last_click_time"
    )
    return clicks.writeStream.foreachBatch(
        lambda batch_df, _: table.merge(get_recent_items(batch_df), get_recent_items)
    )


def stream_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log, with restarts, and return one row per recommender and event-time hour."""
    warehouse = replay(track_hourly_report, "action_log", spark, data_dir)
    return warehouse.keyed_table("hourly_report").read()


def stream_exposure_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log, with restarts, and return every exposure with its first click, if any.

    These rows serve as labels for intraday retraining of a click model.
    """
    warehouse = replay(track_exposure_outcomes, "action_log", spark, data_dir)
    return warehouse.keyed_table("exposure_outcomes").read()


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log, with restarts, and return the top ten items per six-hour window.

    Distinct devices are counted instead of clicks, so a single bot cannot inflate the ranking.
    """
    warehouse = replay(track_trending_items, "action_log", spark, data_dir)
    return warehouse.keyed_table("trending_items").read()


def stream_recent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log, with restarts, and return the last twenty items each device clicked."""
    warehouse = replay(track_recent_items, "action_log", spark, data_dir)
    return warehouse.keyed_table("recent_items").read()


def _hourly_counts(log_df: DataFrame) -> DataFrame:
    actions = timely_actions(log_df, rules.EXPOSURES_AND_CLICKS).selectExpr(
        f"time - time % {HOUR_MS} AS hour_start", "algo_v", "device", "is_click"
    )
    events = with_expiry(actions, "hour_start", HOUR_MS).withColumn(
        "is_first", lit(False)
    )
    distinct_events = deduplicate_with_expiry(
        deduplicate_within_batches(actions), "hour_start", HOUR_MS
    )
    return (
        events.union(distinct_events.withColumn("is_first", lit(True)))
        .groupBy("expiry", "hour_start", "algo_v")
        .agg(
            expr("count_if(NOT is_click AND NOT is_first) AS exposures"),
            expr("count_if(NOT is_click AND is_first) AS exposure_devices"),
            expr("count_if(is_click AND NOT is_first) AS clicks"),
            expr("count_if(is_click AND is_first) AS click_devices"),
        )
        .withColumn("pv_ctr", click_rate())
    )


def _collect_window_interactions(log_df: DataFrame) -> DataFrame:
    window_ms = rules.CLICK_WINDOW_MS
    actions = timely_actions(log_df, rules.EXPOSURES_AND_CLICKS)
    windowed_actions = (
        assign_time_slices(actions, look_ahead_ms=window_ms, slice_ms=window_ms)
        .filter("is_click OR NOT is_copy")
        .selectExpr(
            "device", "content_id", "time", "is_click", f"slice * {window_ms} AS start"
        )
    )
    return (
        with_expiry(windowed_actions, "start", 2 * window_ms)
        .groupBy("device", "content_id", "expiry")
        .agg(expr("collect_set(struct(time, is_click)) AS touches"))
    )


def _window_audiences(log_df: DataFrame) -> DataFrame:
    clicks = timely_actions(log_df, [rules.CLICK_EVENT]).selectExpr(
        "device", "content_id", f"time - time % {HOUR_MS} AS hour"
    )
    window_starts = (
        f"explode(sequence(hour - {(TRENDING_HOURS - 1) * HOUR_MS}, hour, {HOUR_MS}))"
    )
    windowed_clicks = deduplicate_within_batches(clicks).selectExpr(
        "device", "content_id", f"{window_starts} AS window_start"
    )
    return (
        deduplicate_with_expiry(
            windowed_clicks, "window_start", TRENDING_HOURS * HOUR_MS
        )
        .groupBy("expiry", "window_start", "content_id")
        .agg(expr("count(*) AS devices"))
    )


def _top_k_contents(
    df: DataFrame, group_col: str, metric_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` items per ``group_col``, ranked by their maximum ``metric_col``."""
    max_per_item = df.groupBy(group_col, "content_id").agg(
        F.max(metric_col).alias(metric_col)
    )
    return top_k(max_per_item, [group_col], [desc(metric_col), "content_id"], k)
