"""Tests for the business rules of author bans and the item job."""

import pytest

from feedwright.datasets.authors import (
    build_ban_periods,
    get_banned_author_ids,
    count_malformed_statuses,
)
from feedwright.datasets.items import get_listed_items, with_banned_tag_flag
from feedwright.days import day_end_ms
from feedwright.plans.items import backfill_items, write_items
from tests.compare import assert_rows
from tests.tables import DAY, make_item_row, make_moderation_row

LATER_TIMESTAMP = "2024-05-02 10:00:00"
FUTURE_TIMESTAMP = "2024-07-01 00:00:00"
BANNED_TAG = "theme:7:seven"


def test_latest_status_by_numeric_timestamp_determines_ban(feeds_of):
    feeds = feeds_of(
        author_status=[
            *(
                make_moderation_row("pardoned", 0, 999),
                make_moderation_row("pardoned", 1, 1000),
            ),
            *(
                make_moderation_row("relapsed\t", 2, 1000),
                make_moderation_row(" relapsed", 1, 999),
            ),
            *(make_moderation_row("tied", 1, 5), make_moderation_row("tied", 0, 5)),
            *(
                make_moderation_row("unread", "gone", 5),
                make_moderation_row("unread", 0, "today"),
                make_moderation_row(None, 0, 5),
            ),
        ],
        blocked_authors=[{"author_id": " by hand"}, {"author_id": "tied"}],
    )
    banned_df = get_banned_author_ids(
        feeds.read("author_status"), feeds.read("blocked_authors")
    )
    assert_rows(banned_df, [("relapsed",), ("tied",), (" by hand",)])
    assert count_malformed_statuses(feeds.read("author_status")) == 3


def test_consecutive_bans_form_one_period(feeds_of):
    history = [
        make_moderation_row("a", status, time)
        for time, status in enumerate([1, 2, 0, 1, 1, 3])
    ]
    periods_df = build_ban_periods(
        feeds_of(author_status=history).read("author_status")
    )
    assert_rows(periods_df, [("a", 1, 3, 2, 2), ("a", 5, None, 3, 1)])


@pytest.mark.parametrize(
    "change",
    [{"publish_time": FUTURE_TIMESTAMP}, {"author_id": "banned"}, {"tag": BANNED_TAG}],
)
def test_ineligible_latest_version_does_not_fall_back_to_older_versions(
    feeds_of, change
):
    feeds = feeds_of(
        item_info=[
            make_item_row("1"),
            make_item_row("1", **{"publish_time": LATER_TIMESTAMP, **change}),
            make_item_row("2"),
        ],
        author_status=[make_moderation_row("banned", 0, 1)],
    )
    assert_rows(get_listed_items(feeds, DAY).select("content_id"), [("2",)])


def test_offline_malformed_and_expired_versions_are_dropped_before_deduplication(
    feeds_of,
):
    defects = [{"status": 2}, {"channel": None}, {"update_time": "2024-05-02"}]
    excluded_rows = [
        make_item_row(publish_time=LATER_TIMESTAMP, **defect)
        for defect in [*defects, {"stat_date": 20240229}]
    ]
    feeds = feeds_of(
        item_info=[*excluded_rows, make_item_row(type="winner", stat_date=20240301)]
    )
    assert_rows(get_listed_items(feeds, DAY).select("type"), [("winner",)])


def test_publish_time_takes_precedence_over_update_time(feeds_of):
    rows = [
        make_item_row("1", update_time=FUTURE_TIMESTAMP),
        make_item_row(" 1\n", type="winner", publish_time=LATER_TIMESTAMP),
    ]
    listed_df = get_listed_items(feeds_of(item_info=rows), DAY)
    assert_rows(listed_df.select("content_id", "type"), [("1", "winner")])


def test_null_or_padded_authors_and_tags_do_not_match_bans(feeds_of):
    feeds = feeds_of(
        item_info=[
            make_item_row("1", author_id=None, tag=None),
            make_item_row("2", author_id=" a1", tag="a: 7:n"),
        ],
        author_status=[make_moderation_row("a1", 0, 1)],
    )
    assert get_listed_items(feeds, DAY).count() == 2


@pytest.mark.parametrize("max_inline", [0, 100])
def test_banned_tag_flag_is_independent_of_inline_threshold(feeds_of, max_inline):
    tags = {
        "a:1:n,b:7:n:": True,
        ":7:n,a:7:m": True,
        "a:7:": False,
        "a:77:n": False,
        None: False,
    }
    feeds = feeds_of(item_info=[make_item_row(tag=tag) for tag in tags])
    flagged_df = with_banned_tag_flag(
        feeds.read("item_info"), feeds.read("banned_tags"), max_inline
    )
    assert_rows(flagged_df.select("tag", "has_banned_tag"), tags.items())


def test_item_job_writes_rows_and_returns_counts(feeds_of, warehouse):
    rows = [
        make_item_row("1"),
        make_item_row("2", tag=BANNED_TAG),
        make_item_row("3", publish_time=LATER_TIMESTAMP),
    ]
    feeds = feeds_of(item_info=rows)
    assert write_items(feeds, warehouse, DAY, now="20240501100000") == (2, 1)
    time = "20240501100000"
    expected_row = (
        "1",
        "video",
        "a1",
        "Ann",
        "game",
        time,
        time,
        "theme:1:one",
        "1",
        DAY,
    )
    assert_rows(warehouse.day_table("items").read(), [expected_row])

    assert write_items(feeds, warehouse, DAY, now="20240501095959") == (0, 0)
    assert warehouse.day_table("items").read().isEmpty()


def test_item_job_rejects_invalid_timestamp_format(feeds_of, warehouse):
    with pytest.raises(ValueError, match="yyyyMMddHHmmss"):
        write_items(feeds_of(), warehouse, DAY, now="2024-06-01 12:00:00")


def test_backfill_is_point_in_time_correct(feeds_of, warehouse):
    feeds = feeds_of(
        item_info=[
            make_item_row("expires", stat_date=20240301),
            make_item_row("arrives", stat_date=20240602),
            make_item_row("is banned", author_id="a2"),
        ],
        author_status=[make_moderation_row("a2", 0, day_end_ms(20240601))],
    )
    backfill_items(feeds, warehouse, [20240601, 20240602])
    assert_rows(
        warehouse.day_table("items").read().select("content_id", "stat_date"),
        [("expires", 20240601), ("is banned", 20240601), ("arrives", 20240602)],
    )
