"""Test that a late hour is backfilled from the stored log once, even if it spans micro-batches."""

import pytest
from pyspark.errors import StreamingQueryException

from feedwright.days import DAY_MS
from feedwright.files import Journal
from feedwright.sources import Feeds
from feedwright.streaming import events
from feedwright.streaming.runtime import start
from tests.compare import assert_rows
from tests.tables import NOON_MS, event, append_to_feed, write_tables


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Write one file per row, stream one file per micro-batch, and return the stored devices."""
    feeds = Feeds(spark, write_tables(tmp_path / "in", but="action_log"))

    def run_stream(*rows):
        for row in rows:
            append_to_feed(tmp_path / "in", "action_log", [row])
        job = events.append_distinct_events
        start(
            job, "action_log", feeds, warehouse, max_files_per_batch=1
        ).awaitTermination()
        return warehouse.appended("distinct_events").select("device")

    run_stream(event(device="a", time=NOON_MS + 9 * DAY_MS))
    return run_stream


def test_hour_is_backfilled_again_only_if_it_has_new_rows(deliver, monkeypatch):
    original_timely_actions = events.timely_actions
    streaming_flags = []

    def spy_timely_actions(log):
        streaming_flags.append(log.isStreaming)
        return original_timely_actions(log)

    monkeypatch.setattr(events, "timely_actions", spy_timely_actions)
    assert_rows(deliver(*(event(device=device) for device in "bcb")), zip("abc"))
    assert streaming_flags.count(False) == 1
    assert_rows(deliver(event(device="d")), zip("abcd"))
    assert streaming_flags.count(False) == 2


def test_backfill_is_retried_if_batch_fails_after_journal_publish(deliver, monkeypatch):
    original_publish = Journal.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Journal, "publish", publish_then_fail)
        deliver(event(device="b"), event(device="c"))
    assert_rows(deliver(), zip("abc"))
