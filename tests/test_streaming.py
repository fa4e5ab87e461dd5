"""Test file-source streaming jobs: restarts, failure recovery, late data and state size."""

import pytest
from pyspark.errors import StreamingQueryException

from feedwright import rules
from feedwright.days import DAY_MS, HOUR_MS
from feedwright.sinks import KeyedTable
from feedwright.sources import Feeds
from feedwright.streaming import catalog, engagement, events
from feedwright.streaming.runtime import start
from tests.compare import assert_rows
from tests.tables import (
    CLICK_EVENT,
    DAY,
    EXPOSURE_EVENT,
    NOON_MS,
    make_item_row,
    event,
    to_hour_key,
    append_to_feed,
    make_moderation_row,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Append rows to a feed and run a streaming job until all available data is processed."""

    def run_stream(job, rows, feed="action_log", **kwargs):
        feeds = Feeds(spark, write_tables(tmp_path / "in", but=feed))
        append_to_feed(tmp_path / "in", feed, rows)
        query = start(job, feed, feeds, warehouse, **kwargs)
        query.awaitTermination()
        return query

    return run_stream


def test_restart_appends_only_new_hours(deliver, warehouse):
    deliver(events.append_clean_actions, [event(content="1"), event(content="1")])
    deliver(events.append_clean_actions, [event(content="2", hour=2024060500)])
    stored_df = warehouse.appended("live_actions").select("content_id", "stat_date")
    assert_rows(stored_df, [("1", 20240601), ("1", 20240601), ("2", 20240605)])


def test_single_file_feed_can_be_streamed(feeds_of, warehouse):
    feeds = feeds_of(action_log=[event()])
    start(
        events.append_clean_actions, "action_log", feeds, warehouse
    ).awaitTermination()
    assert warehouse.appended("live_actions").count() == 1


def test_clock_skew_does_not_drop_late_events_or_break_deduplication(
    deliver, warehouse
):
    tomorrow = to_hour_key(NOON_MS + DAY_MS)
    deliver(
        events.append_distinct_events,
        [event(), event(time=NOON_MS + 2 * DAY_MS, hour=tomorrow)],
    )
    deliver(
        events.append_distinct_events,
        [event(time=NOON_MS + 900 * DAY_MS, hour=tomorrow)],
    )
    deliver(
        events.append_distinct_events,
        [event(time=NOON_MS + n, hour=tomorrow) for n in (0, 1)],
    )
    stored_df = warehouse.appended("distinct_events").select("event_time")
    assert_rows(stored_df, zip([NOON_MS, NOON_MS + 1, NOON_MS + 2 * DAY_MS]))


def test_deduplication_state_is_evicted_after_watermark_passes(deliver):
    deliver(events.append_distinct_events, [event(time=NOON_MS + n) for n in range(50)])
    deliver(events.append_distinct_events, [event(time=NOON_MS + 5 * DAY_MS)])
    query = deliver(events.append_distinct_events, [event(time=NOON_MS + 6 * DAY_MS)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


@pytest.mark.parametrize(
    "job",
    [
        events.append_distinct_events,
        engagement.track_hourly_report,
        engagement.track_trending_items,
    ],
)
def test_bulk_duplicates_are_dropped_before_the_shuffle(deliver, job):
    operators = deliver(job, [event()] * 20_000).lastProgress.stateOperators
    (dedupe,) = (
        operator for operator in operators if operator.operatorName == "dedupe"
    )
    assert (
        dedupe.numRowsTotal > 0
        and dedupe.customMetrics["numDroppedDuplicateRows"] < 100
    )


def test_finalized_hours_are_evicted_from_state(deliver):
    for days in (0, 5, 6):
        query = deliver(
            engagement.track_hourly_report, [event(time=NOON_MS + days * DAY_MS)]
        )
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [2, 2]


def test_batch_that_fails_after_upsert_is_not_double_counted(
    deliver, warehouse, monkeypatch
):
    original_upsert = KeyedTable.upsert
    late_hour = to_hour_key(NOON_MS + 20 * HOUR_MS)

    def upsert_then_fail(table, *args):
        original_upsert(table, *args)
        raise InterruptedError

    deliver(engagement.track_hourly_report, [event(EXPOSURE_EVENT, "d1")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        deliver(
            engagement.track_hourly_report,
            [event(EXPOSURE_EVENT, "d1", hour=late_hour)] * 2,
        )
    deliver(
        engagement.track_hourly_report,
        [event(EXPOSURE_EVENT, "d2"), event(CLICK_EVENT, "d1")],
    )
    assert_rows(
        warehouse.keyed_table("hourly_report").read(),
        [(NOON_MS, "unk", 4, 2, 1, 1, 0.25)],
    )


def test_exposure_is_emitted_immediately_and_updated_by_clicks(deliver, warehouse):
    exposure_ms = NOON_MS - 1
    table = warehouse.keyed_table("exposure_outcomes")
    window_end = exposure_ms + rules.CLICK_WINDOW_MS
    steps = [
        (
            [
                event(EXPOSURE_EVENT, time=exposure_ms),
                event(CLICK_EVENT, time=window_end + 1),
            ],
            None,
        ),
        ([event(CLICK_EVENT, time=window_end)], window_end),
        (
            [
                event(CLICK_EVENT, time=exposure_ms - 1),
                event(CLICK_EVENT, time=exposure_ms),
            ],
            exposure_ms,
        ),
    ]
    for rows, click_time in steps:
        deliver(engagement.track_exposure_outcomes, rows)
        assert_rows(
            table.read(), [("d1", "1", exposure_ms, click_time, click_time is not None)]
        )


def test_late_clicks_promote_an_item_into_a_full_trending_list(deliver, warehouse):
    deliver(
        engagement.track_trending_items, [event(content=str(n)) for n in range(10, 21)]
    )
    deliver(
        engagement.track_trending_items,
        [event(CLICK_EVENT, "d2", "20"), event(CLICK_EVENT, "d1", "19")],
    )
    trending_df = warehouse.keyed_table("trending_items").read()
    expected = [("20", 1, 2), *((str(n), n - 8, 1) for n in range(10, 19))]
    assert_rows(trending_df.drop("window_start"), expected * engagement.TRENDING_HOURS)


def test_out_of_order_click_does_not_promote_a_recent_item(deliver, warehouse):
    deliver(
        engagement.track_recent_items,
        [event(content="1"), event(content="2", time=NOON_MS + 1)],
    )
    deliver(
        engagement.track_recent_items,
        [event(content=c, time=NOON_MS - 1) for c in "13"],
    )
    recent_df = warehouse.keyed_table("recent_items").read().drop("device")
    assert_rows(
        recent_df, [("2", 1, NOON_MS + 1), ("1", 2, NOON_MS), ("3", 3, NOON_MS - 1)]
    )


def test_stale_version_does_not_relist_a_blocked_item(deliver, warehouse):
    blocked = make_item_row(
        "1", publish_time="2024-05-03 00:00:00", tag="theme:7:seven"
    )
    stale = make_item_row("1", publish_time="2024-05-02 00:00:00")
    for rows, expected in (
        ([make_item_row("1"), make_item_row("2")], "12"),
        ([blocked], "2"),
        ([stale], "2"),
    ):
        deliver(catalog.track_listed_items, rows, "item_info", job_date=20240601)
        assert_rows(
            warehouse.keyed_table("live_items").read().select("content_id"),
            zip(expected),
        )


def test_stale_moderation_row_does_not_overwrite_author_status(deliver, warehouse):
    deliver(
        catalog.track_author_standing,
        [make_moderation_row("a", 0, 10)],
        "author_status",
    )
    deliver(
        catalog.track_author_standing,
        [make_moderation_row("a", 1, t) for t in (9, 10)],
        "author_status",
    )
    assert_rows(warehouse.keyed_table("author_standing").read(), [("a", 0, 10, True)])


def test_author_status_change_unlists_and_relists_items_despite_failure(
    spark, tmp_path, warehouse, monkeypatch
):
    paths = {
        name: f"{tmp_path}/landed/{name}.parquet" for name in catalog.CATALOG_FEEDS
    }
    feeds = Feeds(spark, write_tables(tmp_path / "in"), paths=paths)
    job = catalog.track_item_standing
    original_upsert = KeyedTable.upsert

    def ingest_and_get_listed(**rows_by_feed):
        for name, rows in rows_by_feed.items():
            append_to_feed(tmp_path / "landed", name, rows)
        start(
            job, catalog.CATALOG_FEEDS, feeds, warehouse, job_date=DAY
        ).awaitTermination()
        status_df = warehouse.keyed_table("item_standing").read()
        return dict(
            status_df.filter("listed").select("content_id", "channel").collect()
        )

    def fail_on_item_upsert(table, changes):
        if table.keys == ["content_id"]:
            raise InterruptedError
        original_upsert(table, changes)

    updates = [
        make_item_row("1"),
        make_item_row("2", author_id=None),
        make_item_row("3", tag="theme:7:barred"),
    ]
    before_ban = ingest_and_get_listed(
        item_info=updates, author_status=[make_moderation_row("a1", 1, 10)]
    )
    assert before_ban == {"1": "game", "2": "game"}
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", fail_on_item_upsert)
        ingest_and_get_listed(author_status=[make_moderation_row(" a1", 2, 20)])
    assert ingest_and_get_listed() == {"2": "game"}
    updates = [
        make_item_row("1", channel="news", update_time="2024-05-02 10:00:00"),
        make_item_row("4"),
    ]
    assert ingest_and_get_listed(
        item_info=updates, author_status=[make_moderation_row("a1", 1, 15)]
    ) == {"2": "game"}
    after_unban = ingest_and_get_listed(
        author_status=[make_moderation_row("a1", 1, 30)]
    )
    assert after_unban == {"1": "news", "2": "game", "4": "game"}
