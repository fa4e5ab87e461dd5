"""Tests for path-based and catalog tables partitioned by day."""

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from feedwright.datatypes import BIGINT, TEXT, record
from feedwright.sinks import CatalogDayTable, FolderDayTable
from tests.compare import assert_rows

SCHEMA = record(name=TEXT, stat_date=BIGINT)
FIRST, SECOND = 20240601, 20240602


@pytest.fixture
def rows(frame):
    return lambda *rows: frame("name string, stat_date bigint", rows)


@pytest.fixture(params=["folder", "catalog"])
def new_table(request, spark, tmp_path):
    if request.param == "folder":
        return FolderDayTable(spark, SCHEMA, str(tmp_path / "table"))
    return CatalogDayTable(spark, SCHEMA, f"table_{uuid.uuid4().hex}")


@pytest.fixture
def table(new_table, rows):
    new_table.replace_days(rows(("old", FIRST), ("old", SECOND)), [FIRST, SECOND])
    return new_table


def test_rerun_overwrites_only_target_partition(table, rows):
    other_partition_files = [
        file for file in table.read().inputFiles() if f"={SECOND}" in file
    ]
    assert table.replace_days(rows(("new", FIRST), ("stray", SECOND)), FIRST) == 1
    assert_rows(table.read(), [("new", FIRST), ("old", SECOND)])
    assert other_partition_files and set(other_partition_files) < set(
        table.read().inputFiles()
    )


def test_empty_rerun_clears_target_partition(table, rows):
    assert table.replace_days(rows(), FIRST) == 0
    assert_rows(table.read(), [("old", SECOND)])


def test_failed_rerun_preserves_existing_data(table, rows):
    failing_df = (
        rows(("new", FIRST)).repartition(2).withColumn("name", raise_error("lost"))
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace_days(failing_df, FIRST)
    assert_rows(table.read(), [("old", FIRST), ("old", SECOND)])


def test_empty_first_run_creates_readable_table(new_table, rows):
    new_table.replace_days(rows(), FIRST)
    assert new_table.read().schema == SCHEMA and new_table.read().isEmpty()


def test_existing_catalog_table_keeps_format_and_column_order(spark, frame):
    spark.sql(
        "CREATE TABLE kept (b string, a string) USING orc PARTITIONED BY (stat_date bigint)"
    )
    table = CatalogDayTable(spark, record(a=TEXT, b=TEXT, stat_date=BIGINT), "kept")
    table.replace_days(
        frame("stat_date bigint, a string, b string", [(FIRST, "A", "B")]), FIRST
    )
    assert_rows(table.read(), [("B", "A", FIRST)])
    assert all(file.endswith(".orc") for file in table.read().inputFiles())
