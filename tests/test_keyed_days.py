"""Tests for reading an upsert table that is keyed by time."""

import pytest

from feedwright.datatypes import BIGINT, TEXT, record
from feedwright.days import DAY_MS
from feedwright.sinks import KeyedTable
from tests.compare import assert_rows, executed_plan


@pytest.mark.usefixtures("without_broadcasts")
def test_read_merges_only_partitions_written_by_multiple_commits(
    spark, frame, tmp_path
):
    ddl = "time bigint, value string, deleted boolean"
    schema = record(time=BIGINT, value=TEXT)
    table = KeyedTable(spark, str(tmp_path), ["time"], schema, time_key="time")
    for day in range(3):
        table.upsert(
            frame(ddl, [(day * DAY_MS, "old", False), (day * DAY_MS + 1, None, True)])
        )
    assert "Exchange" not in executed_plan(table.read())
    assert_rows(table.read(), [(day * DAY_MS, "old") for day in range(3)])
    table.upsert(frame(ddl, [(0, "new", False), (DAY_MS, None, True)]))
    assert_rows(table.read(), [(0, "new"), (2 * DAY_MS, "old")])
