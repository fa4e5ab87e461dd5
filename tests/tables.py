"""Helpers for building small input tables. All test IDs and values are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedwright.days import HOUR_MS, day_start_ms
from feedwright.sources.schemas import INPUT_SCHEMAS

DAY = 20240601
NOON_MS = day_start_ms(DAY) + 12 * HOUR_MS

EXPOSURE_EVENT = "content_exposure"
CLICK_EVENT = "content_click"
PAGE_STAY_EVENT = "page_stay_time"

DEFAULT_CONFIG_TABLES = {
    "event_config": [
        {"event_name": EXPOSURE_EVENT, "key1": "content_id", "key2": "1"},
        {"event_name": CLICK_EVENT, "key1": "content_id", "key2": "1"},
        {"event_name": "content_rate", "key1": "content_id", "key2": "rate"},
        {"event_name": PAGE_STAY_EVENT, "key1": "page_name", "key2": "duration"},
    ],
    "event_scores": [
        {"event_name": CLICK_EVENT, "score": 1.0},
        {"event_name": "content_rate", "score": 2.0},
        {"event_name": "content_like", "score": 2.5},
        {"event_name": "content_dislike", "score": -3.0},
    ],
    "banned_tags": [{"tag_id": "7"}, {"tag_id": "7"}],
}


def event(
    name: str | None = CLICK_EVENT,
    device: str | None = "d1",
    content: str | None = "1",
    time: int | str | None = NOON_MS,
    *,
    hour: int | None = None,
    version: str | None = "1.1.0",
    imei: str | None = None,
    ios: str | None = None,
    algo: str | None = None,
    **values: str | None,
) -> dict:
    """Build an event log row. The ingestion hour defaults to the hour of the event time."""
    if hour is None:
        hour = to_hour_key(time if isinstance(time, int) else NOON_MS)
    return {
        "platform": {"_umid_": device, "_imei_": imei, "_ios_uuid_": ios},
        "event_infos": {"_name_": name, "_time_": None if time is None else str(time)},
        "event_values": {"content_id": content, "algoVersion": algo, **values},
        "pkg_ver": version,
        "stat_date": hour,
    }


def make_item_row(content_id: str | None = "1", **overrides: object) -> dict:
    """Build an item feed row that passes every validation rule unless ``overrides`` violate one."""
    return {
        "content_id": content_id,
        "type": "video",
        "author_id": "a1",
        "author": "Ann",
        "channel": "game",
        "publish_time": "2024-05-01 10:00:00",
        "update_time": "2024-05-01 10:00:00",
        "tag": "theme:1:one",
        "status": 1,
        "stat_date": 20240501,
        **overrides,
    }


def make_moderation_row(author_id: str | None, status: object, time: object) -> dict:
    """Build a moderation feed row."""
    status, time = (None if value is None else str(value) for value in (status, time))
    return {"author_id": author_id, "author_status": status, "update_time": time}


def to_hour_key(time_ms: int) -> int:
    """Convert epoch milliseconds to a ``yyyyMMddHH`` hour key in UTC."""
    return int(
        datetime.fromtimestamp(time_ms // 1000, timezone.utc).strftime("%Y%m%d%H")
    )


def build_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the declared schema of input table ``name``."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))


def append_to_feed(folder: Path, name: str, rows: list[dict]) -> None:
    """Append Parquet files to the feed ``name``, partitioned by ``stat_date`` if present."""
    table = build_arrow_table(name, rows)
    partition_cols = ["stat_date"] if "stat_date" in table.column_names else None
    pq.write_to_dataset(
        table, folder / f"{name}.parquet", partition_cols=partition_cols
    )


def write_tables(folder: Path, but: str | None = None, **tables: Iterable[dict]) -> str:
    """Write all input tables except ``but`` to ``folder``.

    Tables missing from ``tables`` use their default config rows, if any, and are otherwise empty.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS.keys() - {but}:
        rows = tables.get(name, DEFAULT_CONFIG_TABLES.get(name, []))
        pq.write_table(build_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)
