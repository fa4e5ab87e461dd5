"""Test reading input tables from partitioned directories and from the catalog."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from feedwright.sources import Feeds, MissingColumnsError
from tests.compare import assert_rows
from tests.tables import build_arrow_table, event, append_to_feed

HOURS = [2024053123, 2024060100, 2024060123, 2024060200, 2024060405]


@pytest.fixture
def partitioned(spark, tmp_path):
    append_to_feed(tmp_path, "action_log", [event(hour=hour) for hour in HOURS])
    return Feeds(spark, str(tmp_path))


def test_day_filter_selects_only_matching_hours(partitioned):
    assert partitioned.logged_hours(20240601) == [2024060100, 2024060123]
    assert partitioned.logged_hours([20240531, 20240602]) == [2024053123, 2024060200]
    assert partitioned.logged_hours([]) == []


def test_calendar_includes_days_without_rows(partitioned):
    assert set(partitioned.calendar_days()) - set(partitioned.logged_days()) == {
        20240603
    }


def test_day_filter_prunes_other_partitions(partitioned, tmp_path):
    # Add a deliberately corrupt file to a partition that should be pruned.
    (tmp_path / "action_log.parquet/stat_date=2024060100/broken.parquet").write_text(
        "no parquet"
    )
    assert partitioned.log([20240531, 20240602]).count() == 2


def test_catalog_tables_are_cast_to_the_declared_types(spark, partitioned):
    raw_df = partitioned.log().withColumn("stat_date", col("stat_date").cast("string"))
    raw_df.write.format("orc").partitionBy("stat_date").saveAsTable("raw_events")
    feeds = Feeds(spark, "unused", {"action_log": "raw_events"}, strict=True)
    assert_rows(feeds.log(20240601).select("stat_date"), [(2024060100,), (2024060123,)])


def test_strict_mode_rejects_table_with_missing_column(spark, tmp_path):
    table = build_arrow_table("action_log", [event()]).drop_columns(["pkg_ver"])
    pq.write_table(table, tmp_path / "action_log.parquet")
    with pytest.raises(MissingColumnsError, match="action_log lacks columns: pkg_ver"):
        Feeds(spark, str(tmp_path), strict=True).log()
