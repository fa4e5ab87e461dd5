"""Append-only streaming jobs for cleaned actions and deduplicated content events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter

from feedwright.datasets.actions import clean_actions
from feedwright.datasets.events import EventTypes, content_actions
from feedwright.days import DAY_MS
from feedwright.files import Folder
from feedwright.functions.dates import hour_start_ms
from feedwright.operators.hints import with_pushdown_barrier
from feedwright.sinks import Warehouse
from feedwright.sources import Feeds
from feedwright.streaming.lateness import (
    CLOCK_TOLERANCE_MS,
    deduplicate_with_expiry,
    deduplicate_within_batches,
    write_with_backfill,
)
from feedwright.streaming.runtime import replay


def timely_actions(log: DataFrame, event_types: EventTypes = None) -> DataFrame:
    """Return content actions whose event time is within the clock tolerance of their arrival hour.

    Without this filter, one faulty device clock could advance the watermark for the whole stream.
    """
    arrival_ms = hour_start_ms("stat_hour")
    within_tolerance = col("time").between(
        arrival_ms - CLOCK_TOLERANCE_MS, arrival_ms + CLOCK_TOLERANCE_MS
    )
    actions = content_actions(log, event_types).filter("device != ''")
    return with_pushdown_barrier(actions, "time").filter(within_tolerance)


def append_clean_actions(
    log: DataFrame, feeds: Feeds, warehouse: Warehouse
) -> DataStreamWriter:
    """Append cleaned actions to the date-partitioned ``live_actions`` table, exactly once."""
    actions = clean_actions(log, feeds.read("event_config"))
    writer = actions.writeStream.format("parquet").partitionBy("stat_date")
    return writer.option("path", warehouse.path("live_actions"))


def append_distinct_events(
    log: DataFrame, feeds: Feeds, warehouse: Warehouse
) -> DataStreamWriter:
    """Append the first occurrence of each content event to ``distinct_events``."""
    table = Folder(feeds.spark, warehouse.path("distinct_events"))
    table.create()

    def deduplicate_events(df: DataFrame) -> DataFrame:
        actions = timely_actions(df).filter("event IS NOT NULL")
        events = actions.selectExpr(
            "device", "content_id", "event", "time AS event_time", "algo_v"
        )
        return deduplicate_with_expiry(
            deduplicate_within_batches(events), "event_time", ignoring=["algo_v"]
        )

    def exclude_stored(
        events: DataFrame, epoch_days: list[int], batch_id: int
    ) -> DataFrame:
        schema_ddl = (
            f"{events.drop('expiry').schema.toDDL()}, epoch_day bigint, batch bigint"
        )
        stored_events = (
            feeds.spark.read.schema(schema_ddl)
            .parquet(table.location)
            .filter(col("epoch_day").isin(epoch_days) & (col("batch") < batch_id))
            .withColumn("expiry", timestamp_millis("event_time"))
        )
        # The events are already partitioned and sorted by exactly these keys, so they need no shuffle.
        join_keys = ["device", "content_id", "event", "event_time", "expiry"]
        return events.join(stored_events, join_keys, "anti")

    def write_batch(events: DataFrame, batch_id: int) -> None:
        events = events.withColumn("epoch_day", expr(f"event_time div {DAY_MS}"))
        # A retried batch overwrites its own directory, which makes the write idempotent.
        location = f"{table.location}/batch={batch_id}"
        events.write.parquet(location, mode="overwrite", partitionBy="epoch_day")

    progress_location = warehouse.path("progress/distinct_events")
    return write_with_backfill(
        log, feeds, progress_location, deduplicate_events, write_batch, exclude_stored
    )


def stream_basement_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the action cleaning rules, with restarts, and return the output table.

    The rows match the batch job's output, but each is available as soon as its log hour arrives.
    """
    return replay(append_clean_actions, "action_log", spark, data_dir).appended(
        "live_actions"
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log, with restarts, and return its deduplicated content events.

    Events have no ID, so the deduplication key is device, content, event type and event time in
    milliseconds.
    """
    return replay(append_distinct_events, "action_log", spark, data_dir).appended(
        "distinct_events"
    )
