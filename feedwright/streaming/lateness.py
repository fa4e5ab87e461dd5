"""Bounded state for event-time streams, with backfills for data that arrives behind the watermark."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter

from feedwright.days import DAY_MS, HOUR_MS, day_start_ms, shift_day
from feedwright.files import Journal
from feedwright.sources import Feeds

# Maximum allowed difference between an event's time and the start of its arrival hour.
CLOCK_TOLERANCE_MS = DAY_MS
# State is retained for log hours up to this far behind the newest one; older ones are backfilled.
ARRIVAL_TOLERANCE_MS = 12 * HOUR_MS

# Maximum event-time span of a key, such as a window. All events for the keys affected by a log hour
# therefore arrive within three days of that hour.
_MAX_SPAN_MS = 12 * HOUR_MS
_NEARBY_DAYS = range(-3, 4)
# Offsets from a log hour to the start hours of the keys it can affect.
_AFFECTED_OFFSETS_MS = range(
    -CLOCK_TOLERANCE_MS - _MAX_SPAN_MS, CLOCK_TOLERANCE_MS + 1, HOUR_MS
)
# Evicting an hour from the backfill history is safe: at worst, it is backfilled again.
_MAX_TRACKED_HOURS = 24 * 366

BatchWriter = Callable[[DataFrame, int], None]
UnstoredRowsFn = Callable[[DataFrame, list[int], int], DataFrame]


def with_expiry(actions: DataFrame, start_col: str, span_ms: int = 0) -> DataFrame:
    """Add a watermarked ``expiry`` column, so that state keyed by it is evicted once final.

    ``start_col`` names a column of epoch milliseconds up to ``span_ms`` before the event time.
    The watermark delay allows for a fast device clock followed by a slow one.
    """
    if span_ms > _MAX_SPAN_MS:
        raise ValueError("a key may span twelve hours at most")
    delay_ms = 2 * CLOCK_TOLERANCE_MS + ARRIVAL_TOLERANCE_MS + span_ms + 1
    timestamped = actions.withColumn("expiry", timestamp_millis(start_col))
    return timestamped.withWatermark("expiry", f"{delay_ms} milliseconds")


def deduplicate_with_expiry(
    actions: DataFrame, start_col: str, span_ms: int = 0, ignoring: Sequence[str] = ()
) -> DataFrame:
    """Apply ``with_expiry`` and deduplicate on all columns except those in ``ignoring``."""
    watermarked = with_expiry(actions, start_col, span_ms)
    dedup_keys = [name for name in watermarked.columns if name not in ignoring]
    if ignoring and not watermarked.isStreaming:
        # Otherwise Spark would first sort every input split in full, only to find a few duplicates.
        watermarked = watermarked.repartition(*dedup_keys)
    return watermarked.dropDuplicates(dedup_keys)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Spark shuffles a stream before deduplicating it, so without this step all duplicates of a hot
    key would go to a single task.
    """

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(drop_duplicates, df.schema)


def write_with_backfill(
    log: DataFrame,
    feeds: Feeds,
    progress_location: str,
    transform: Callable[[DataFrame], DataFrame],
    write_batch: BatchWriter,
    exclude_stored: UnstoredRowsFn | None = None,
) -> DataStreamWriter:
    """Apply ``transform`` to the log and pass each micro-batch to ``write_batch(df, batch_id)``.

    ``transform`` must keep the ``expiry`` column. Log hours may arrive in any order. When an hour
    arrives long after newer ones, the watermark drops its rows and the state for their keys has
    already been evicted. The affected keys are then backfilled by applying the same ``transform``
    to the surrounding partitions of the stored log. This includes files not yet streamed, so keys
    are backfilled again only if those partitions have changed.

    Append-only jobs pass ``exclude_stored(backfilled_df, epoch_days, batch_id)``, which drops the
    backfilled rows already written by earlier batches.
    """
    journal = Journal(feeds.spark, progress_location)

    def with_key_hour(df: DataFrame) -> DataFrame:
        return df.withColumn("key_hour", _key_hour()).drop("expiry")

    def backfill(
        key_hours: list[int], log_hours: list[int], batch_id: int
    ) -> DataFrame:
        source_hours_ms = {
            key_hour - offset
            for key_hour in key_hours
            for offset in _AFFECTED_OFFSETS_MS
        }
        days = {
            hour // 100 for hour in log_hours if _hour_start_ms(hour) in source_hours_ms
        }
        df = transform(feeds.log(days)).filter(_key_hour().isin(key_hours))
        if exclude_stored is not None:
            df = exclude_stored(
                df, sorted({ms // DAY_MS for ms in key_hours}), batch_id
            )
        return with_key_hour(df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            hours = [
                hour
                for (hour,) in batch_df.select("landed").dropna().distinct().collect()
            ]
            version, latest = journal.latest()
            # A retried batch starts from the same progress as its first attempt.
            old_progress = (
                latest["before"] if latest.get("batch") == batch_id else latest
            )
            newest_ms, backfilled_counts = old_progress.get("newest_hour_ms", 0), dict(
                old_progress.get("repaired", [])
            )
            old_progress = {
                "newest_hour_ms": newest_ms,
                "repaired": list(backfilled_counts.items()),
            }
            late_hours = [
                hour
                for hour in hours
                if _hour_start_ms(hour) < newest_ms - ARRIVAL_TOLERANCE_MS
            ]
            output_df = batch_df.filter("landed IS NULL").drop("landed")
            if late_hours:
                hourly_counts = _count_rows_by_hour(feeds, late_hours)
                source_counts = _count_source_rows(
                    _key_hours_to_backfill(late_hours, newest_ms), hourly_counts
                )
                output_df = output_df.filter(~col("key_hour").isin(list(source_counts)))
                if stale_hours := [
                    ms
                    for ms, count in source_counts.items()
                    if backfilled_counts.get(ms) != count
                ]:
                    output_df = output_df.unionByName(
                        backfill(stale_hours, list(hourly_counts), batch_id)
                    )
                backfilled_counts |= source_counts
            write_batch(output_df.drop("key_hour"), batch_id)
            new_progress = {
                "newest_hour_ms": max([newest_ms, *map(_hour_start_ms, hours)]),
                "repaired": list(backfilled_counts.items())[-_MAX_TRACKED_HOURS:],
            }
            if new_progress != old_progress:
                journal.publish(
                    version + 1,
                    {**new_progress, "batch": batch_id, "before": old_progress},
                )
        finally:
            batch_df.unpersist()

    arrival_hours = deduplicate_within_batches(log.selectExpr("stat_date AS landed"))
    combined = with_key_hour(transform(log)).unionByName(
        arrival_hours, allowMissingColumns=True
    )
    return combined.writeStream.outputMode("update").foreachBatch(process_batch)


def _key_hour() -> Column:
    return expr(f"unix_millis(expiry) - unix_millis(expiry) % {HOUR_MS}")


def _key_hours_to_backfill(late_hours: list[int], newest_ms: int) -> list[int]:
    """Return the key hours that ``late_hours`` can affect but on-time data no longer can."""
    cutoff_ms = newest_ms - ARRIVAL_TOLERANCE_MS - CLOCK_TOLERANCE_MS
    affected = {
        start + offset
        for start in map(_hour_start_ms, late_hours)
        for offset in _AFFECTED_OFFSETS_MS
    }
    return sorted(ms for ms in affected if ms < cutoff_ms)


def _count_rows_by_hour(feeds: Feeds, late_hours: list[int]) -> dict[int, int]:
    """Count the rows per stored log hour near ``late_hours``, reading only the partition column."""
    late_days = {hour // 100 for hour in late_hours}
    days = {shift_day(day, days=n) for day in late_days for n in _NEARBY_DAYS}
    return dict(feeds.log(days).groupBy("stat_date").count().collect())


def _count_source_rows(
    key_hours: list[int], hourly_counts: dict[int, int]
) -> dict[int, int]:
    """For each key hour, sum the row counts of the log hours that can affect it."""
    counts_by_start = {
        _hour_start_ms(hour): count for hour, count in hourly_counts.items()
    }
    return {
        ms: sum(counts_by_start.get(ms - offset, 0) for offset in _AFFECTED_OFFSETS_MS)
        for ms in key_hours
    }


def _hour_start_ms(hour: int) -> int:
    return day_start_ms(hour // 100) + hour % 100 * HOUR_MS
