"""Item engagement reports: daily, by type and channel, by age, and adjusted for position bias."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, datediff, expr, try_divide, when

from feedwright import rules
from feedwright.datasets.events import content_actions
from feedwright.datasets.items import build_item_catalog
from feedwright.days import Days
from feedwright.functions.dates import day_to_date, digits_to_date
from feedwright.functions.numbers import parse_integer
from feedwright.operators.joins import lookup_join, with_group_totals
from feedwright.reports.measures import click_rate, count_engagement, sum_counts
from feedwright.sources import Feeds
from feedwright.workspace import stage

ROLLUP_DIMENSIONS = ("type", "channel", "algo_v")

# Age band labels keyed by minimum age in days, in descending order.
AGE_BANDS = {30: "30+", 7: "7-29", 3: "3-6", 1: "1-2", 0: "0"}


def daily_content_rates(log: DataFrame) -> DataFrame:
    """Compute exposures, clicks and CTR per day and item, at both event and device level."""
    return (
        content_actions(log, rules.EXPOSURES_AND_CLICKS)
        .groupBy("stat_date", "content_id", "device")
        .agg(*count_engagement())
        .groupBy("stat_date", "content_id")
        .agg(
            expr("sum(exposures) AS exposures"),
            expr("count_if(exposures > 0) AS exposure_devices"),
            expr("sum(clicks) AS clicks"),
            expr("count_if(clicks > 0) AS click_devices"),
        )
        .withColumns(
            {
                "pv_ctr": click_rate(),
                "uv_ctr": try_divide("click_devices", "exposure_devices"),
            }
        )
    )


def engagement_cube(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build an engagement cube over type, channel and recommender, with exact device counts.

    ``level`` has one digit per dimension, set to 1 if the row is grouped by that dimension. It
    distinguishes subtotal rows from the nulls of items missing from the catalog.
    """
    actions = content_actions(log, rules.EXPOSURES_AND_CLICKS)
    item_dims = catalog.select("content_id", "type", "channel")
    per_device = (
        lookup_join(
            actions,
            item_dims,
            ["content_id"],
            "left",
            spread_by=["device", "stat_hour"],
        )
        .groupBy(*ROLLUP_DIMENSIONS, "device")
        .agg(*count_engagement())
    )
    level = concat(
        *(expr(f"string(1 - grouping({name}))") for name in ROLLUP_DIMENSIONS)
    )
    return (
        per_device.cube(*ROLLUP_DIMENSIONS)
        .agg(
            level.alias("level"),
            *sum_counts("exposures", "clicks"),
            expr("count(DISTINCT device) AS devices"),
        )
        .select("level", *ROLLUP_DIMENSIONS, "exposures", "clicks", "devices")
        .withColumn("pv_ctr", click_rate())
    )


def engagement_by_age(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate engagement by recommender and item age band as of the action date."""
    per_day = (
        content_actions(log, rules.EXPOSURES_AND_CLICKS)
        .groupBy("content_id", "algo_v", "stat_date")
        .agg(*count_engagement())
    )
    releases = catalog.select(
        "content_id", digits_to_date("publish_time").alias("released")
    )
    return (
        lookup_join(
            per_day, releases, ["content_id"], "left", spread_by=["algo_v", "stat_date"]
        )
        .withColumn("age", datediff(day_to_date("stat_date"), "released"))
        .groupBy("algo_v", _age_band(col("age")).alias("age_band"))
        .agg(
            expr("count(DISTINCT content_id) AS contents"),
            *sum_counts("exposures", "clicks"),
        )
        .withColumn("pv_ctr", click_rate())
    )


def clicks_over_expected(log: DataFrame) -> DataFrame:
    """Compute each item's clicks over expected clicks (COEC), given its feed slots.

    Top slots get more clicks regardless of the item, so raw CTR favors highly ranked items.
    ``appeal`` (Zhang and Jones, 2007) corrects for this position bias and is 1 on average. Events
    without a slot are excluded.
    """
    per_slot = stage(
        content_actions(log, rules.EXPOSURES_AND_CLICKS)
        .groupBy("content_id", parse_integer(col("position_text")).alias("slot"))
        .agg(*count_engagement()),
        "slot-counts",
    ).filter("slot >= 1")
    slot_rate = [expr("try_divide(sum(clicks), sum(exposures)) AS slot_rate")]
    return (
        with_group_totals(per_slot, ["slot"], slot_rate, spread_by=["content_id"])
        .withColumn("expected_clicks", expr("exposures * slot_rate"))
        .groupBy("content_id")
        .agg(*sum_counts("exposures", "clicks", "expected_clicks"))
        .withColumn("appeal", try_divide("clicks", "expected_clicks"))
    )


def slot_adjusted_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each item's click performance, adjusted for position bias."""
    return clicks_over_expected(Feeds(spark, data_dir).log())


def item_ctr_daily(
    spark: SparkSession, data_dir: str, job_dates: Days | None = None
) -> DataFrame:
    """Report daily event-level and device-level CTR for each exposed or clicked item.

    Clicks are counted even without a matching exposure, so a rate can exceed 1.
    """
    return daily_content_rates(Feeds(spark, data_dir).log(job_dates))


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard engagement cube over content type, channel and recommender.

    Distinct device counts are not additive, so every subtotal is precomputed.
    """
    feeds = Feeds(spark, data_dir)
    return engagement_cube(feeds.log(), build_item_catalog(feeds.read("item_info")))


def item_age_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recommender's exposures and clicks by days since the item's release.

    Shows which recommenders surface new items and how quickly engagement decays.
    """
    feeds = Feeds(spark, data_dir)
    return engagement_by_age(feeds.log(), build_item_catalog(feeds.read("item_info")))


def _age_band(age: Column) -> Column:
    band = when(age < 0, "unreleased")
    for min_age, label in AGE_BANDS.items():
        band = band.when(age >= min_age, label)
    return band.otherwise("unknown")
