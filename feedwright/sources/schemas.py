"""Declared schemas of the input tables."""

from feedwright.datatypes import BIGINT, DOUBLE, INT, TEXT, TEXT_MAP, record

INPUT_SCHEMAS = {
    "action_log": record(
        platform=TEXT_MAP,
        event_infos=TEXT_MAP,
        event_values=TEXT_MAP,
        pkg_ver=TEXT,
        stat_date=BIGINT,
    ),
    "action_detail": record(
        umid=TEXT,
        imei=TEXT,
        content_id=TEXT,
        event_name=TEXT,
        misc_map=TEXT_MAP,
        stat_hour=BIGINT,
    ),
    "item_info": record(
        content_id=TEXT,
        type=TEXT,
        author_id=TEXT,
        author=TEXT,
        channel=TEXT,
        publish_time=TEXT,
        update_time=TEXT,
        tag=TEXT,
        status=INT,
        stat_date=BIGINT,
    ),
    "author_status": record(author_id=TEXT, author_status=TEXT, update_time=TEXT),
    "event_config": record(event_name=TEXT, key1=TEXT, key2=TEXT),
    "event_scores": record(event_name=TEXT, score=DOUBLE),
    "banned_tags": record(tag_id=TEXT),
    "blocked_authors": record(author_id=TEXT),
}

# Partition column of each event feed, holding the arrival hour as yyyyMMddHH.
HOUR_COLUMNS = {"action_log": "stat_date", "action_detail": "stat_hour"}
