"""Tests for the action cleaning and feedback event rules."""

import logging

from feedwright import rules
from feedwright.audits.rejects import audit_actions
from feedwright.datasets.actions import clean_actions
from feedwright.datasets.feedback import scored_events, user_events
from feedwright.plans.actions import write_actions
from feedwright.plans.ratings import write_ratings
from tests.compare import assert_rows
from tests.tables import CLICK_EVENT, DAY, NOON_MS, PAGE_STAY_EVENT, event


def load_clean_actions(feeds):
    return clean_actions(feeds.log(), feeds.read("event_config"))


def load_scored_events(feeds):
    return scored_events(feeds.log(), feeds.read("event_scores"))


def test_action_value_is_derived_from_event_config(feeds_of):
    cases = [
        (event(CLICK_EVENT, content=" 5"), " 5:1"),
        (event("content_rate", rate="0.5"), "1:0.5"),
        (event("content_rate", rate=None), "null"),
        (event(PAGE_STAY_EVENT, page_name="home", duration=""), "home:"),
        (event(PAGE_STAY_EVENT, duration="9"), "null"),
        (event("not_configured"), "null"),
        (event(None), "null"),
    ]
    actions = load_clean_actions(feeds_of(action_log=[row for row, _ in cases]))
    expected = [(row["event_infos"]["_name_"], value) for row, value in cases]
    assert_rows(actions.select("actions", "actions_value"), expected)


def test_only_missing_empty_and_literal_null_algorithms_map_to_unknown(feeds_of):
    feeds = feeds_of(
        action_log=[event(algo=algo) for algo in (None, "", "null", "NULL", " ")]
    )
    assert_rows(
        load_clean_actions(feeds).select("algo_v"),
        zip(["unk", "unk", "unk", "NULL", " "]),
    )


def test_action_job_and_audit_account_for_every_row(feeds_of, warehouse):
    valid_rows = [
        event(algo="a"),
        event(algo="a"),
        event(device=""),
        event(content="0.5", version="dev"),
    ]
    rejected_rows = {
        "old_version": event(version="1.0.10", device=None),
        "no_device": event(device=None),
        "no_content": event(content=None),
        "bad_content": event(content="ad_1"),
        "zero_content": event(content="-0.0"),
    }
    feeds = feeds_of(
        action_log=[*valid_rows, *rejected_rows.values(), event(hour=2024060200)]
    )

    assert write_actions(feeds, warehouse, DAY) == 4
    shares = warehouse.day_table("algo_shares").read()
    assert_rows(shares, [("a", 2, 0.5, DAY), ("unk", 2, 0.5, DAY)])

    outcomes = audit_actions(feeds, warehouse, DAY).select("outcome", "row_count")
    assert dict(outcomes.collect()) == {"kept": 4, **dict.fromkeys(rejected_rows, 1)}
    stored = (
        warehouse.day_table("rejected_actions").read().select("outcome", "event_values")
    )
    assert dict(stored.collect()) == {
        reason: row["event_values"] for reason, row in rejected_rows.items()
    }


def test_row_with_both_hardware_ids_produces_two_events(feeds_of):
    rows = [
        event(f" {CLICK_EVENT}", content=" x ", imei=" AB ", ios="Cd", version=None),
        event(imei=" "),
    ]
    events = load_scored_events(feeds_of(action_log=rows)).select(
        "imei", "content_id", "event"
    )
    assert_rows(events, [("ab", "x", CLICK_EVENT), ("cd", "x", CLICK_EVENT)])


def test_rates_are_validated_but_remain_strings(feeds_of):
    rates = [None, "inf", " 1e-1", "Infinity", "-0", "-1", "NaN", "", "n/a"]
    feeds = feeds_of(action_log=[event(imei="phone", rate=rate) for rate in rates])
    assert_rows(
        load_scored_events(feeds).select("rate"),
        zip(["0", "0", " 1e-1", "Infinity", "-0"]),
    )


def test_user_events_accepts_custom_day_and_event_scores(spark, feeds_of):
    rows = [
        event("gift", imei="p"),
        event(imei="p"),
        event("gift", imei="p", hour=2024060200),
    ]
    events = user_events(spark, feeds_of(action_log=rows).folder, DAY, {"gift": 8})
    assert_rows(events, [("p", "1", "gift", "0", NOON_MS, DAY)])


def test_rating_job_writes_both_tables_and_logs_skipped_events(
    feeds_of, warehouse, caplog
):
    times = [NOON_MS, NOON_MS, rules.EARLIEST_EVENT_MS - 1, "1.7e12", None]
    feeds = feeds_of(
        action_log=[event("content_dislike", imei="p", time=time) for time in times]
    )
    caplog.set_level(logging.INFO, "feedwright")
    for _ in range(2):
        assert write_ratings(feeds, warehouse, DAY) == 2

    rating = ("p", "1", "content_dislike", -3.0)
    assert_rows(warehouse.day_table("ratings").read(), [(*rating, NOON_MS, DAY)] * 2)
    assert_rows(
        warehouse.day_table("ratings_without_time").read(), [(*rating, DAY)] * 2
    )
    assert "skipped 2 feedback events" in caplog.text
