"""Run streaming jobs on a landing directory, or replay historical data from a stored table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedwright.files import Folder
from feedwright.operators.joins import hash_bucket
from feedwright.session import settings, shuffle_partitions
from feedwright.sinks import Warehouse
from feedwright.sources import Feeds
from feedwright.sources.schemas import HOUR_COLUMNS, INPUT_SCHEMAS
from feedwright.workspace import new_staging_path

StreamJob = Callable[..., DataStreamWriter]

_MIN_FILE_ROWS = 20_000
_FILES_PER_CORE = 32
_ROWS_PER_STATE_PARTITION = 1_000_000


def start(
    job: StreamJob,
    feed: str | Sequence[str],
    feeds: Feeds,
    warehouse: Warehouse,
    *,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
    **kwargs: object,
) -> StreamingQuery:
    """Start ``job`` on the files of ``feed``, resuming from its checkpoint in the warehouse.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps running; otherwise it stops
    after processing the available data. Extra ``kwargs`` are passed to the job. If ``feed`` names
    several feeds, the job receives one stream per feed.
    """
    streams = [feeds.stream(name, max_files_per_batch) for name in _feed_names(feed)]
    writer = job(*streams, feeds, warehouse, **kwargs)
    writer = writer.option(
        "checkpointLocation", warehouse.path(f"checkpoints/{job.__name__}")
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # No job waits for the watermark to emit rows, so no-data micro-batches are unnecessary.
    with settings(
        feeds.spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        return writer.trigger(**trigger).start()


def replay(
    job: StreamJob,
    feed: str | Sequence[str],
    spark: SparkSession,
    data_dir: str,
    num_batches: int = 3,
    **kwargs: object,
) -> Warehouse:
    """Replay a stored feed through ``job`` and return a new warehouse containing the output.

    A directory or catalog table is streamed in place, in ``num_batches`` or more micro-batches. A
    single file would produce only one, so its rows are rewritten unchanged as ``num_batches``
    deliveries. The job starts and stops once per delivery, as it would under a scheduler.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    cores = spark.sparkContext.defaultParallelism
    row_counts = {name: feeds.read(name).count() for name in _feed_names(feed)}
    landing_dirs = {
        name: _write_deliveries(
            feeds, name, num_batches, count // (num_batches * cores)
        )
        for name, count in row_counts.items()
        if feeds.is_single_file(name)
    }
    paths = {
        name: f"{landing_dir.location}/landed-*"
        for name, landing_dir in landing_dirs.items()
    }
    if file_counts := [
        len(feeds.read(name).inputFiles())
        for name in row_counts
        if name not in landing_dirs
    ]:
        files_per_batch = min(
            max(max(file_counts) // num_batches, 1), _FILES_PER_CORE * cores
        )
        kwargs = {"max_files_per_batch": files_per_batch, **kwargs}
    # Adaptive query execution cannot coalesce streaming state partitions, so size them up front.
    target_partitions = max(
        cores, sum(row_counts.values()) // _ROWS_PER_STATE_PARTITION
    )
    num_partitions = min(shuffle_partitions(spark), target_partitions)
    with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        for batch_index in range(num_batches if landing_dirs else 1):
            for landing_dir in landing_dirs.values():
                if landing_dir.has(f"pending={batch_index}"):
                    landing_dir.rename(
                        f"pending={batch_index}", f"landed-{batch_index}"
                    )
            query = start(job, feed, replace(feeds, paths=paths), warehouse, **kwargs)
            query.awaitTermination()
    return warehouse


def _feed_names(feed: str | Sequence[str]) -> list[str]:
    return [feed] if isinstance(feed, str) else list(feed)


def _write_deliveries(
    feeds: Feeds, feed: str, num_batches: int, rows_per_file: int
) -> Folder:
    """Write the feed to a new landing directory, partitioned by replay batch."""
    landing_dir = Folder(feeds.spark, new_staging_path(feeds.spark, "landing"))
    batched_df = feeds.read(feed).withColumn(
        "pending", _replay_batch_column(feeds, feed, num_batches)
    )
    writer = batched_df.write.option(
        "maxRecordsPerFile", max(rows_per_file, _MIN_FILE_ROWS)
    )
    writer.parquet(landing_dir.location, partitionBy="pending")
    return landing_dir


def _replay_batch_column(feeds: Feeds, feed: str, num_batches: int) -> Column:
    """Return a column that assigns each row to a replay batch.

    Event feeds are split in arrival order to avoid backfills; other feeds are split by hash.
    """
    if feed not in HOUR_COLUMNS:
        return hash_bucket(INPUT_SCHEMAS[feed].names, num_batches)
    hours = feeds.logged_hours(name=feed)
    boundaries = [
        hours[len(hours) * n // num_batches] for n in range(1, num_batches) if hours
    ]
    return sum(
        ((col(HOUR_COLUMNS[feed]) >= boundary).cast("int") for boundary in boundaries),
        lit(0),
    )
