"""Ordered event operations, partitioned by time slice so no task holds a key's entire history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, last, struct

from feedwright.days import HOUR_MS
from feedwright.operators.joins import hash_bucket
from feedwright.operators.ranking import first_row_per_key

SLICE_MS = 2 * HOUR_MS
AS_OF_BUCKETS = 16


def assign_time_slices(
    events: DataFrame,
    look_back_ms: int = 0,
    look_ahead_ms: int = 0,
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """Assign events to slices by non-negative ``time``, copying boundary events to adjacent slices.

    For each row where ``is_copy`` is false, a window partitioned by a key and ``slice`` then holds
    all of the key's events from ``look_back_ms`` before the row to ``look_ahead_ms`` after it.
    """
    if max(look_back_ms, look_ahead_ms) > slice_ms:
        raise ValueError(
            "a slice must be at least as long as the look back and the look ahead"
        )
    base_slice = f"time div {slice_ms}"
    offset = f"time % {slice_ms}"
    first_slice = f"{base_slice} - int({offset} < {look_ahead_ms})"
    last_slice = f"{base_slice} + int({offset} >= {slice_ms - look_back_ms})"
    sliced = events.withColumn(
        "slice", expr(f"explode(sequence({first_slice}, {last_slice}))")
    )
    return sliced.withColumn("is_copy", expr(f"slice != {base_slice}"))


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    *,
    spread_by: Sequence[str],
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event's ``time``.

    ``versions`` has one row per ``key`` and ``time``; events before the first version get nulls.
    Both inputs are read more than once, so stage them if they are expensive to compute.

    The cost is linear in both inputs even if one key dominates both. Events are partitioned by key,
    time slice and a hash of ``spread_by``. Each partition is sorted together with the versions in
    its slice and the version in effect at the start of the slice.
    """
    value_columns = [name for name in versions.columns if name not in (key, "time")]
    time_slice = expr(f"time div {slice_ms}")
    events = events.withColumns(
        {"slice": time_slice, "lane": hash_bucket(spread_by, AS_OF_BUCKETS)}
    )
    versions = versions.select(
        key, "time", time_slice.alias("slice"), struct(*value_columns).alias("version")
    )
    partitions = events.select(key, "slice", "lane").distinct()

    latest_per_slice = first_row_per_key(versions, [key, "slice"], [desc("time")]).drop(
        "time"
    )
    initial_versions = _forward_fill_versions(
        partitions, latest_per_slice, [key], ["slice", desc("is_probe")]
    )
    candidates = versions.join(partitions, [key, "slice"]).unionByName(
        initial_versions, allowMissingColumns=True
    )
    # Initial versions have a null time, so they sort first in their partition.
    matched = _forward_fill_versions(
        events, candidates, [key, "slice", "lane"], ["time", "is_probe"]
    )
    return matched.select("*", "version.*").drop("version", "slice", "lane")


def _forward_fill_versions(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], order_by: Sequence
) -> DataFrame:
    """Sort ``df`` together with ``versions`` and fill its rows with the preceding ``version``."""
    merged = df.selectExpr("*", "true AS is_probe").unionByName(
        versions.selectExpr("*", "false AS is_probe"), allowMissingColumns=True
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = merged.withColumn(
        "version", last("version", ignorenulls=True).over(window)
    )
    return filled.filter("is_probe").drop("is_probe")
