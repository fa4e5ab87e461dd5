"""Late-arriving and out-of-order hourly log partitions propagate to every table."""

import random

import pytest

from feedwright import queries
from feedwright.days import DAY_MS, HOUR_MS
from feedwright.plans.daily_run import JOBS, run_days
from feedwright.plans.devices import write_device_profiles
from feedwright.plans.feed import store_history, write_feed
from feedwright.plans.merges import merge_ratings
from feedwright.sinks import Warehouse
from feedwright.sources import Feeds
from feedwright.specs import load_spec
from feedwright.streaming import engagement, events, runtime
from tests.compare import assert_matches_sql, assert_rows
from tests.guarantees import check_stream_drop_resends
from tests.tables import (
    CLICK_EVENT,
    DAY,
    EXPOSURE_EVENT,
    NOON_MS,
    make_item_row,
    event,
    to_hour_key,
    append_to_feed,
    write_tables,
)

STREAMS = {
    "stream_drop_resends": (events.append_distinct_events, "distinct_events"),
    "stream_hourly_report": (engagement.track_hourly_report, "hourly_report"),
    "stream_exposure_outcomes": (
        engagement.track_exposure_outcomes,
        "exposure_outcomes",
    ),
    "stream_trending_items": (engagement.track_trending_items, "trending_items"),
}


@pytest.fixture
def landing(tmp_path):
    write_tables(
        tmp_path / "in",
        but="action_log",
        item_info=[make_item_row("1"), make_item_row("2")],
    )
    return tmp_path / "in"


def generate_hourly_logs():
    """Generate an hourly log every six hours for ten days, with cross-hour resends and clicks."""
    rng = random.Random(0)

    def make_random_event(arrival_ms):
        event_ms = arrival_ms + 6 * HOUR_MS * rng.randint(-4, 4)
        event_type, device, content = map(
            rng.choice, ([EXPOSURE_EVENT, CLICK_EVENT], "abc", "12")
        )
        return event(
            event_type, device, content, event_ms, hour=to_hour_key(arrival_ms)
        )

    return [
        [make_random_event(NOON_MS + 6 * HOUR_MS * i) for _ in range(12)]
        for i in range(40)
    ]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_and_week_late_partitions(
    spark, landing, warehouse, tmp_path, name
):
    (job, table), hourly_logs = STREAMS[name], generate_hourly_logs()
    batch_dir = write_tables(tmp_path / "whole", action_log=sum(hourly_logs, []))
    feeds = Feeds(spark, str(landing))
    late_log = hourly_logs.pop(8)
    for delivery in (
        random.Random(1).sample(hourly_logs, len(hourly_logs)),
        [late_log],
    ):
        for rows in delivery:
            append_to_feed(landing, "action_log", rows)
        query = runtime.start(
            job, "action_log", feeds, warehouse, max_files_per_batch=13
        )
        query.awaitTermination()
    if job is events.append_distinct_events:
        check_stream_drop_resends(warehouse.appended(table).toPandas(), batch_dir)
    else:
        assert_matches_sql(
            warehouse.keyed_table(table).read(), batch_dir, load_spec(name)
        )


def test_directory_is_streamed_without_copying(spark, landing, monkeypatch):
    monkeypatch.delattr(runtime, "_write_deliveries")
    append_to_feed(landing, "action_log", sum(generate_hourly_logs()[:6], []))
    assert queries.stream_basement_actions(spark, str(landing)).count() == 72


def test_partial_day_is_reprocessed_by_next_run(spark, landing, warehouse, tmp_path):
    feeds = Feeds(spark, str(landing))
    days = [DAY, DAY + 1]

    def run_pipeline(target):
        return run_days(feeds, target, *days), merge_ratings(target, days)

    append_to_feed(
        landing, "action_log", [event(imei="p"), event(imei="p", time=NOON_MS + DAY_MS)]
    )
    run_pipeline(warehouse)
    afternoon = NOON_MS + DAY_MS + 3 * HOUR_MS
    append_to_feed(
        landing,
        "action_log",
        [event(imei="p", content=c, time=afternoon) for c in "12"],
    )
    steps, merged = run_pipeline(warehouse)
    assert [step.days for step in steps] == [[DAY + 1]] * 3 and merged == [DAY + 1]
    assert run_pipeline(warehouse) == ([], [])

    full_refresh = Warehouse(spark, str(tmp_path / "at-once"))
    run_pipeline(full_refresh)
    for name in JOBS:
        assert_rows(
            warehouse.day_table(name).read(),
            full_refresh.day_table(name).read().collect(),
        )
    merged, expected = (
        w.keyed_table("strongest_ratings").read() for w in (warehouse, full_refresh)
    )
    assert_rows(merged, expected.collect())


def test_late_partition_updates_device_profiles_of_later_days(
    spark, landing, warehouse, tmp_path
):
    feeds = Feeds(spark, str(landing))
    on_time = [
        event(device=device, time=NOON_MS + n * DAY_MS)
        for n, device in enumerate("aba")
    ]
    late = [
        event(device=device, time=NOON_MS + DAY_MS, version="2.0") for device in "ac"
    ]
    for rows, job_dates in ((on_time, DAY // 100), (late, DAY + 1)):
        append_to_feed(landing, "action_log", rows)
        write_device_profiles(feeds, warehouse, job_dates)
    stored_df = warehouse.day_table("device_profiles").read()
    batch_dir = write_tables(tmp_path / "whole", action_log=on_time + late)
    profiles_df = stored_df.select("stat_date", *stored_df.columns[:-1])
    assert_matches_sql(profiles_df, batch_dir, load_spec("device_profile_job"))


def test_feed_parses_only_new_days_and_serves_users_without_feedback(
    spark, landing, warehouse
):
    feeds = Feeds(spark, str(landing))
    history_table = warehouse.day_table("feed_touches")
    append_to_feed(
        landing,
        "action_log",
        [event(EXPOSURE_EVENT, imei="p"), event(CLICK_EVENT, imei="p")],
    )
    store_history(feeds, warehouse, DAY)
    initial_files = set(history_table.read().inputFiles())
    append_to_feed(
        landing,
        "action_log",
        [event(EXPOSURE_EVENT, "d2", imei="q", time=NOON_MS + DAY_MS)],
    )
    write_feed(feeds, warehouse, DAY + 1)
    assert initial_files < set(history_table.read().inputFiles())
    feed_df = warehouse.day_table("feed").read().select("imei", "item_id")
    assert_rows(feed_df, [("p", "2"), ("q", "1"), ("q", "2")])
