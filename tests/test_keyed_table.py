"""Tests for upsert tables."""

import random

import pytest
from pyspark.sql import functions as F

from feedwright.datatypes import BIGINT, TEXT, record
from feedwright.days import DAY_MS
from feedwright.files import Journal
from feedwright.sinks import KeyedTable
from tests.compare import assert_rows, executed_plan


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), ["key"], record(key=TEXT, value=BIGINT), fold_after=2
    )


@pytest.fixture
def rows(frame):
    return lambda *rows: frame("key string, value bigint", rows)


def test_new_table_is_empty(table):
    assert table.read().isEmpty() and table.bookmark() is None


def test_upserts_and_deletes_match_dict_semantics(table, frame):
    rng, expected = random.Random(0), {}
    for version in range(1, 9):
        changes = [
            (key, version, rng.random() < 0.3) for key in rng.sample("abcdef", 3)
        ]
        table.upsert(frame("key string, value bigint, deleted boolean", changes))
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        assert_rows(table.read(), [entry for entry in expected.items() if entry[1]])
        assert len(table.live_folders()) <= version.bit_length()


def test_upsert_replaces_all_rows_for_key(table, rows):
    table.upsert(rows(("a", 1), ("a", 2), ("a", 3), ("b", 1)))
    table.upsert(rows(("a", 4), ("a", 5)))
    assert_rows(table.read(), [("a", 4), ("a", 5), ("b", 1)])


def test_merge_combines_incoming_and_stored_rows(table, rows):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table.merge(rows(("a", 1), ("b", 1)), sum_by_key)
    table.merge(rows(("b", 2), ("c", 2)), sum_by_key)
    assert_rows(table.read(), [("a", 1), ("b", 3), ("c", 2)])


def test_time_keyed_lookup_prunes_partitions_outside_batch(spark, tmp_path, frame):
    table = KeyedTable(
        spark, str(tmp_path), ["time"], record(time=BIGINT), time_key="time"
    )
    table.upsert(frame("time bigint", [(day * DAY_MS,) for day in range(5)]))
    stored_df = table.rows_of(frame("time bigint", [(3 * DAY_MS,), (9 * DAY_MS,)]))
    assert_rows(stored_df, [(3 * DAY_MS,)])
    assert (
        all("/day=3/" in file for file in stored_df.inputFiles())
        and table.read().count() == 5
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_stored_rows_are_filtered_before_any_shuffle(table, rows):
    table.upsert(rows(("a", 1), ("b", 1)))
    plan_above_scan = executed_plan(table.rows_of(rows(("a", 2)))).partition(
        "FileScan"
    )[0]
    assert "BroadcastHashJoin" in plan_above_scan.rpartition("Exchange")[2]


def test_commit_interrupted_after_data_write_leaves_table_unchanged(
    table, rows, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    table.upsert(rows(("a", 1)), bookmark="first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "publish", raise_interrupted)
        table.upsert(rows(("a", 2)), bookmark="second")
    assert_rows(table.read(), [("a", 1)])
    assert table.bookmark() == "first"


def test_two_writers_cannot_publish_the_same_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.publish(1, {"writer": "one"})
    with pytest.raises(FileExistsError):
        journal.publish(1, {"writer": "two"})
    assert journal.latest() == (1, {"writer": "one"})


def test_journal_returns_latest_entry_at_every_length(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == (0, {})
    for version in range(1, 19):
        journal.publish(version, {"number": version})
        assert journal.latest() == (version, {"number": version})
