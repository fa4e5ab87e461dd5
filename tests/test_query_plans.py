"""Tests for the physical plans that keep jobs efficient on large and skewed tables."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from feedwright.datasets.actions import clean_actions
from feedwright.datasets.events import get_timestamped_events
from feedwright.datasets.feedback import scored_events
from feedwright.datasets.items import get_listed_items
from feedwright.operators.baskets import basket_pairs
from feedwright.operators.joins import lookup_join
from feedwright.operators.timeline import as_of_join
from feedwright.reports.daily import engagement_report
from feedwright.session import settings
from feedwright.sources import Feeds
from tests.compare import executed_plan
from tests.tables import DAY


@pytest.fixture
def feeds(spark, small_dir):
    return Feeds(spark, small_dir)


@pytest.fixture
def hot_facts(spark):
    """Return a skewed fact table in which every row has key 0."""
    ids_df = spark.range(20_000, numPartitions=8)
    return ids_df.selectExpr("id", "id div 20000 AS key", "id AS time")


@pytest.fixture
def unmerged_tasks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def get_max_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_report_scans_log_once_with_predicate_pushdown(feeds):
    plan = executed_plan(engagement_report(feeds.log(DAY), DAY))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "GreaterThanOrEqual(stat_date,2024060100)" in plan
    assert "GreaterThanOrEqual(pkg_ver,1.0.7)" in plan


@pytest.mark.parametrize(
    ("build", "setting"),
    [(clean_actions, "event_config"), (scored_events, "event_scores")],
)
def test_actions_and_feedback_use_one_scan_and_no_shuffle(feeds, build, setting):
    plan = executed_plan(build(feeds.log(DAY), feeds.read(setting)))
    assert plan.count("action_log.parquet") == 1
    assert "GreaterThanOrEqual(stat_date,2024060100)" in plan
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_timestamp_used_in_filter_and_projection_is_parsed_once(feeds):
    plan = executed_plan(get_timestamped_events(feeds.log(DAY)).select("time"))
    assert plan.count("RLIKE") == 1
    assert (
        "GreaterThanOrEqual(stat_date,2024060100)" in plan
        and "event_values" not in plan
    )


def test_items_are_parsed_once_and_partially_deduplicated_before_shuffle(feeds):
    plan = executed_plan(get_listed_items(feeds, DAY))
    assert plan.count("item_info.parquet") == 1
    assert (
        "GreaterThanOrEqual(stat_date,20240301)" in plan and "EqualTo(status,1)" in plan
    )
    assert plan.count("regexp_replace(publish_time") == 1
    assert re.search(r"WindowGroupLimit \[content_id.*Partial", plan)


def test_lookup_is_broadcast_only_within_threshold(spark, hot_facts):
    for size, expect_broadcast in ((10, True), (100_000, False)):
        lookup_df = spark.range(size).toDF("key")
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10KB"}):
            joined_df = lookup_join(hot_facts, lookup_df, ["key"], spread_by=["id"])
            assert ("BroadcastHashJoin" in executed_plan(joined_df)) == expect_broadcast


@pytest.mark.usefixtures("without_broadcasts")
def test_lookup_is_replicated_only_for_hot_keys(spark, hot_facts):
    lookup_df = spark.range(20_000).toDF("key")
    for facts_df, replicated in (
        (hot_facts, True),
        (hot_facts.withColumn("key", col("id")), False),
    ):
        joined_df = lookup_join(facts_df, lookup_df, ["key"], spread_by=["id"])
        assert ("Generate" in executed_plan(joined_df)) == replicated


@pytest.mark.usefixtures("without_broadcasts", "unmerged_tasks")
class TestHotKeys:
    def test_lookup_join_distributes_hot_key_across_partitions(self, spark, hot_facts):
        joined_df = lookup_join(
            hot_facts, spark.range(9).toDF("key"), ["key"], spread_by=["id"]
        )
        assert get_max_task_share(joined_df) < 0.4

    def test_aqe_splits_partitions_still_skewed_after_salting(self, spark, hot_facts):
        skew_conf = {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        }
        with settings(spark, skew_conf):
            counts_df = hot_facts.groupBy("key").count()
            id_parity = col("id") % 2
            joined_df = lookup_join(
                hot_facts, counts_df, ["key"], spread_by=[id_parity]
            )
            assert "skew=true" in executed_plan(joined_df)

    def test_as_of_join_distributes_hot_key_across_partitions(self, hot_facts):
        versions_df = hot_facts.filter("id % 100 = 0").selectExpr(
            "key", "time", "id AS edit"
        )
        joined_df = as_of_join(hot_facts, versions_df, "key", spread_by=["id"])
        assert get_max_task_share(joined_df.filter("edit IS NOT NULL")) < 0.4

    def test_pairs_of_one_basket_are_distributed_across_partitions(self, hot_facts):
        basket_df = hot_facts.filter("id < 1000").selectExpr("key", "id AS item_id")
        assert get_max_task_share(basket_pairs(basket_df, ["key"])) < 0.4
