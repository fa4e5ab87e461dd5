"""Tests for running the built-in queries on selected dates and on catalog tables."""

import pytest

from feedwright import queries
from feedwright.days import DAY_MS, parse_days
from feedwright.sources import catalog_tables
from tests.compare import assert_rows
from tests.tables import DAY, NOON_MS, event, append_to_feed

DATED_QUERIES = [
    "algo_frequency_share",
    "action_frequency",
    "day_row_count",
    "item_ctr_daily",
    "event_lateness",
]


@pytest.mark.parametrize("name", DATED_QUERIES)
def test_single_day_report_prunes_other_partitions(spark, tmp_path, name):
    append_to_feed(
        tmp_path, "action_log", [event(algo="v_ctr2"), event(time=NOON_MS + DAY_MS)]
    )
    # Corrupt the next day's file so that reading it would fail.
    for file in tmp_path.glob(f"action_log.parquet/stat_date={DAY + 1}*/*"):
        file.write_text("not a table")
    result_df = getattr(queries, name)(spark, str(tmp_path), job_dates=DAY)
    assert {row.stat_date for row in result_df.collect()} == {DAY}


def test_parse_days_expands_month_into_days():
    assert parse_days(["202402", 20240301]) == [*range(20240201, 20240230), 20240301]


def test_queries_read_catalog_tables(spark, feeds_of):
    feeds_of(action_log=[event()] * 3).log().createOrReplaceTempView("app_events")
    with catalog_tables(spark, {"action_log": "app_events"}):
        assert_rows(queries.day_row_count(spark, "unused"), [(DAY, 3, 3)])
