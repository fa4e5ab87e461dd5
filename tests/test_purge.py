"""Tests for quarantining bot rows: linked IDs, unaffected partitions, interruptions and reruns."""

from pathlib import Path

import pytest

from feedwright.days import DAY_MS
from feedwright.plans.actions import write_actions
from feedwright.plans.purge import purge_bots, purge_counts, set_aside
from feedwright.plans.ratings import write_ratings
from feedwright.sinks import Warehouse
from tests.compare import assert_rows
from tests.tables import DAY, NOON_MS, event

DAYS = [DAY, DAY + 1, DAY + 2]
LOG_EVENTS = [
    *(event(device="script", imei="farm", time=NOON_MS + n) for n in range(10)),
    event(device="script", imei="000", time=NOON_MS + 10),
    event(device="person", imei="000"),
    *[event(device="reinstalled", imei="farm", time=NOON_MS + DAY_MS)] * 2,
    event(device="person", imei="phone", time=NOON_MS + 2 * DAY_MS),
]


def test_purge_includes_linked_ids_and_skips_unaffected_partitions(feeds_of, warehouse):
    def get_partition_files(day):
        return set(Path(warehouse.folder).glob(f"*/stat_date={day}/*.parquet"))

    feeds = feeds_of(action_log=LOG_EVENTS)
    write_actions(feeds, warehouse, DAYS)
    write_ratings(feeds, warehouse, DAYS)
    files_before = get_partition_files(DAY + 2)
    purge_bots(feeds, warehouse)

    later_day_counts = [(DAY + 1, 0, 2, 0, 1), (DAY + 2, 1, 0, 1, 0)]
    for name, retained_count in (
        ("actions", 1),
        ("ratings", 2),
        ("ratings_without_time", 2),
    ):
        counts_df = purge_counts(warehouse, name).drop("table_name")
        assert_rows(
            counts_df,
            [(DAY, retained_count, 12 - retained_count, 1, 1), *later_day_counts],
        )
    groups_df = (
        warehouse.day_table("purged_actions").read().select("group_id").distinct()
    )
    assert_rows(groups_df, [("imei:farm",)])
    assert files_before and get_partition_files(DAY + 2) == files_before


@pytest.mark.parametrize(
    "tables", [{}, {"actions": "to_purge", "purged_actions": "set_aside"}]
)
def test_interruptions_reruns_and_new_ids_do_not_lose_or_duplicate_rows(
    spark, feeds_of, frame, tmp_path, monkeypatch, tables
):
    def raise_interrupted(*_):
        raise InterruptedError

    def make_ids(*devices):
        return frame(
            "imei string, group_id string", [(device, "g") for device in devices]
        )

    feeds = feeds_of(action_log=LOG_EVENTS)
    warehouse = Warehouse(spark, str(tmp_path / "out"), tables)
    table = warehouse.day_table("actions")
    quarantine = warehouse.day_table("purged_actions")
    write_actions(feeds, warehouse, DAY)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "replace_days", raise_interrupted)
        set_aside(table, quarantine, make_ids("script"))
    assert set_aside(table, quarantine, make_ids("script")) == [DAY]
    assert (
        set_aside(table, quarantine, make_ids("script"))
        == set_aside(table, quarantine, make_ids())
        == []
    )
    assert_rows(purge_counts(warehouse, "actions"), [("actions", DAY, 1, 11, 1, 1)])
    set_aside(table, quarantine, make_ids("person"))
    assert_rows(purge_counts(warehouse, "actions"), [("actions", DAY, 0, 12, 0, 2)])
    write_actions(feeds, warehouse, DAY)
    set_aside(table, quarantine, make_ids("script", "person"))
    assert_rows(purge_counts(warehouse, "actions"), [("actions", DAY, 0, 12, 0, 2)])
