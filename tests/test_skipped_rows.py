"""Test that skipped rows are counted by the action that computes the result, with no extra scan."""

from pyspark.sql import Observation

from feedwright import queries
from tests.compare import assert_rows
from tests.tables import event, make_moderation_row


def test_observation_counts_malformed_moderation_rows(spark, feeds_of):
    feeds = feeds_of(
        author_status=[
            make_moderation_row("a1", 2, 1),
            make_moderation_row("a2", "banned", 1),
        ]
    )
    observation = Observation()
    assert_rows(queries.banned_authors(spark, feeds.folder, observation), [("a1",)])
    assert observation.get == {"malformed": 1}


def test_invalid_timestamps_are_counted_without_an_intermediate_table(spark, feeds_of):
    feeds = feeds_of(action_log=[event(imei="p1"), event(imei="p2", time="noon")])
    observation = Observation()
    events_df = queries.user_events(spark, feeds.folder, skipped=observation)
    assert [row.imei for row in events_df.collect()] == ["p1"]
    assert observation.get == {"unreadable_time": 1}
    assert all(feeds.folder in file for file in events_df.inputFiles())
