"""Declared schemas of the output tables."""

from feedwright.datatypes import (
    BIGINT,
    BINARY,
    BOOLEAN,
    DOUBLE,
    INT,
    TEXT,
    TEXT_MAP,
    record,
)

_ITEM_FIELDS = {
    "content_id": TEXT,
    "type": TEXT,
    "author_id": TEXT,
    "author_name": TEXT,
    "channel": TEXT,
    "publish_time": TEXT,
    "update_time": TEXT,
    "tag": TEXT,
}
_ACTION_FIELDS = {
    "imei": TEXT,
    "algo_v": TEXT,
    "content_id": TEXT,
    "actions": TEXT,
    "actions_value": TEXT,
}
_RATING_FIELDS = {"imei": TEXT, "item_id": TEXT, "event": TEXT, "rating": DOUBLE}

# Tables partitioned by their last column, stat_date.
DAY_TABLES = {
    "items": record(**_ITEM_FIELDS, status=TEXT, stat_date=BIGINT),
    "actions": record(**_ACTION_FIELDS, stat_date=BIGINT),
    "detail_actions": record(**_ACTION_FIELDS, stat_date=BIGINT),
    "algo_shares": record(
        algo_v=TEXT, row_count=BIGINT, share=DOUBLE, stat_date=BIGINT
    ),
    "report": record(
        name=TEXT,
        pv=BIGINT,
        pv_device=BIGINT,
        uv=BIGINT,
        uv_device=BIGINT,
        duration=BIGINT,
        pv_ctr=DOUBLE,
        uv_ctr=DOUBLE,
        duration_pp=DOUBLE,
        stat_date=BIGINT,
    ),
    "ratings": record(**_RATING_FIELDS, time=BIGINT, stat_date=BIGINT),
    "ratings_without_time": record(**_RATING_FIELDS, stat_date=BIGINT),
    "purged_actions": record(**_ACTION_FIELDS, group_id=TEXT, stat_date=BIGINT),
    "purged_ratings": record(
        **_RATING_FIELDS, time=BIGINT, group_id=TEXT, stat_date=BIGINT
    ),
    "purged_ratings_without_time": record(
        **_RATING_FIELDS, group_id=TEXT, stat_date=BIGINT
    ),
    "rejected_actions": record(
        platform=TEXT_MAP,
        event_infos=TEXT_MAP,
        event_values=TEXT_MAP,
        pkg_ver=TEXT,
        stat_hour=BIGINT,
        outcome=TEXT,
        stat_date=BIGINT,
    ),
    "rejected_items": record(
        **_ITEM_FIELDS, status=INT, arrival_date=BIGINT, outcome=TEXT, stat_date=BIGINT
    ),
    "audiences": record(
        content_id=TEXT, exposures=BIGINT, audience=BINARY, stat_date=BIGINT
    ),
    "device_profiles": record(
        device=TEXT,
        first_day=BIGINT,
        last_day=BIGINT,
        active_days=INT,
        exposures=BIGINT,
        clicks=BIGINT,
        pkg_ver=TEXT,
        state=TEXT,
        stat_date=BIGINT,
    ),
    "feed_touches": record(
        device=TEXT,
        content_id=TEXT,
        time=BIGINT,
        is_click=BOOLEAN,
        position_text=TEXT,
        algo_v=TEXT,
        stat_date=BIGINT,
    ),
    "feed_feedback": record(
        imei=TEXT,
        content_id=TEXT,
        event=TEXT,
        time=BIGINT,
        score=DOUBLE,
        device=TEXT,
        stat_date=BIGINT,
    ),
    "feed_installs": record(imei=TEXT, device=TEXT, stat_hour=BIGINT, stat_date=BIGINT),
    "feed": record(
        imei=TEXT,
        rank=INT,
        item_id=TEXT,
        click_probability=DOUBLE,
        sources=TEXT,
        stat_date=BIGINT,
    ),
}

# Append-only tables written by streaming jobs.
APPENDED_TABLES = {
    "live_actions": record(**_ACTION_FIELDS, stat_hour=BIGINT, stat_date=BIGINT),
    "distinct_events": record(
        device=TEXT, content_id=TEXT, event=TEXT, event_time=BIGINT, algo_v=TEXT
    ),
}

# Upsert tables, as (key columns, schema). Rows that share a key are replaced together.
KEYED_TABLES = {
    "item_catalog": (
        ["content_id"],
        record(**_ITEM_FIELDS, first_seen=BIGINT, last_seen=BIGINT),
    ),
    "strongest_ratings": (
        ["imei", "item_id"],
        record(
            **_RATING_FIELDS,
            time=BIGINT,
            events=BIGINT,
            active_days=BIGINT,
            last_day=BIGINT
        ),
    ),
    "live_items": (["content_id"], record(**_ITEM_FIELDS, status=TEXT)),
    "item_standing": (
        ["content_id"],
        record(
            **_ITEM_FIELDS, author_status=BIGINT, verdict_time=BIGINT, listed=BOOLEAN
        ),
    ),
    "item_standing_verdicts": (
        ["author_id"],
        record(author_id=TEXT, status=BIGINT, update_time=BIGINT),
    ),
    "author_standing": (
        ["author_id"],
        record(author_id=TEXT, status=BIGINT, update_time=BIGINT, banned=BOOLEAN),
    ),
    "hourly_report": (
        ["hour_start", "algo_v"],
        record(
            hour_start=BIGINT,
            algo_v=TEXT,
            exposures=BIGINT,
            exposure_devices=BIGINT,
            clicks=BIGINT,
            click_devices=BIGINT,
            pv_ctr=DOUBLE,
        ),
    ),
    "exposure_outcomes": (
        ["device", "content_id", "exposure_time"],
        record(
            device=TEXT,
            content_id=TEXT,
            exposure_time=BIGINT,
            click_time=BIGINT,
            clicked=BOOLEAN,
        ),
    ),
    "trending_items": (
        ["window_start"],
        record(window_start=BIGINT, content_id=TEXT, rank=INT, devices=BIGINT),
    ),
    "recent_items": (
        ["device"],
        record(device=TEXT, content_id=TEXT, rank=INT, last_click_time=BIGINT),
    ),
}

# Day-partitioned upsert tables, mapped to the timestamp key column that determines the partition.
TIME_KEYS = {
    "hourly_report": "hour_start",
    "exposure_outcomes": "exposure_time",
    "trending_items": "window_start",
}
