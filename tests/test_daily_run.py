"""Tests for resuming daily jobs and for merge idempotency."""

import pyarrow.parquet as pq
import pytest

from feedwright.days import DAY_MS
from feedwright.plans.daily_run import Step, partition_summary, run_days
from feedwright.plans.merges import merge_catalog, merge_ratings
from feedwright.plans.ratings import write_ratings
from feedwright.sinks import FolderDayTable
from feedwright.sources import MissingColumnsError
from tests.compare import assert_rows
from tests.tables import (
    CLICK_EVENT,
    DAY,
    NOON_MS,
    build_arrow_table,
    make_item_row,
    event,
)

NEXT_DAY = DAY + 1
LOG_EVENTS = [
    event("content_like", imei="p"),
    event(CLICK_EVENT, imei="p"),
    event(imei="p", time=NOON_MS + DAY_MS),
]


def test_interrupted_run_resumes_from_failed_job(feeds_of, warehouse, monkeypatch):
    feeds = feeds_of(action_log=LOG_EVENTS, item_info=[make_item_row()])
    replace_days = FolderDayTable.replace_days

    def fail_on_second_ratings_table(table, rows, days):
        if table.location.endswith("ratings_without_time"):
            raise InterruptedError
        return replace_days(table, rows, days)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FolderDayTable, "replace_days", fail_on_second_ratings_table)
        run_days(feeds, warehouse, DAY, NEXT_DAY)

    resumed_steps = run_days(feeds, warehouse, DAY, NEXT_DAY)
    assert resumed_steps == [
        Step("ratings", [DAY, NEXT_DAY]),
        Step("items", [NEXT_DAY]),
    ]
    assert run_days(feeds, warehouse, DAY, NEXT_DAY) == []
    assert warehouse.day_table("ratings_without_time").read().count() == 3
    assert_rows(
        partition_summary(warehouse),
        [
            *((table, DAY, 2, 1) for table in ("actions", "ratings")),
            *((table, NEXT_DAY, 1, 1) for table in ("actions", "ratings", "items")),
            *(("report", day, 6, 6) for day in (DAY, NEXT_DAY)),
        ],
    )


def test_run_fails_fast_when_last_job_has_invalid_input_schema(
    feeds_of, warehouse, tmp_path
):
    feeds = feeds_of(action_log=LOG_EVENTS)
    pq.write_table(
        build_arrow_table("item_info", []).drop_columns(["tag"]),
        feeds.path("item_info"),
    )
    with pytest.raises(MissingColumnsError, match="tag"):
        run_days(feeds, warehouse, DAY, NEXT_DAY)
    assert not (tmp_path / "out").exists()


def test_catalog_merge_is_order_independent(feeds_of, warehouse):
    newer_item = make_item_row(
        type="newer", publish_time="2024-05-02 00:00:00", stat_date=DAY
    )
    feeds = feeds_of(
        item_info=[newer_item, make_item_row(type="late and older", stat_date=NEXT_DAY)]
    )
    for day in (NEXT_DAY, DAY, NEXT_DAY):
        merge_catalog(feeds, warehouse, day)
    catalog = warehouse.keyed_table("item_catalog").read()
    assert_rows(
        catalog.select("type", "first_seen", "last_seen"), [("newer", DAY, NEXT_DAY)]
    )


def test_ratings_merge_is_idempotent(feeds_of, warehouse):
    write_ratings(feeds_of(action_log=LOG_EVENTS), warehouse, [DAY, NEXT_DAY])
    assert merge_ratings(warehouse, DAY) == [DAY]
    assert merge_ratings(warehouse, [DAY, NEXT_DAY]) == [NEXT_DAY]
    assert merge_ratings(warehouse, NEXT_DAY) == []
    strongest_ratings = warehouse.keyed_table("strongest_ratings").read()
    assert_rows(
        strongest_ratings, [("p", "1", "content_like", 2.5, NOON_MS, 3, 2, NEXT_DAY)]
    )
