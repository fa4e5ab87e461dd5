"""Approximate reports from mergeable sketches. Tasks shuffle fixed-size sketches instead of IDs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    weekday,
    when,
)

from feedwright import rules
from feedwright.datasets.events import (
    content_actions,
    is_reported_dwell_event,
    get_trusted_events,
)
from feedwright.days import Days, parse_days
from feedwright.functions.dates import date_to_day, day_to_date
from feedwright.functions.numbers import parse_truncated
from feedwright.reports.daily import ALL_DAYS
from feedwright.reports.measures import placeholder_lines, explode_report_lines
from feedwright.sinks import Warehouse
from feedwright.sources import Feeds

# HyperLogLog sketches have 2^14 registers: at most about 8 KB, with a standard error of 0.8%.
REGISTER_BITS = 14
# KLL quantile sketches of this size have a normalized rank error below 0.05%.
QUANTILE_SKETCH_SIZE = 8192
STAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimated_report_devices(
    log: DataFrame, job_dates: Days, algorithms: Sequence[str] = rules.ALGORITHMS
) -> DataFrame:
    """Estimate exposed and clicking devices by report line, daily and overall (``stat_date`` 0)."""
    sketches = (
        get_trusted_events(log, rules.EXPOSURES_AND_CLICKS)
        .filter("device IS NOT NULL")
        .withColumn("algo", when(col("algo").isin(list(algorithms)), col("algo")))
        .groupBy("stat_date", "algo")
        .agg(
            _audience_sketch("is_exposure").alias("shown"),
            _audience_sketch("is_click").alias("clicked"),
        )
    )
    placeholders = placeholder_lines(
        log.sparkSession, [ALL_DAYS, *parse_days(job_dates)], algorithms
    )
    return (
        explode_report_lines(sketches, algorithms)
        .withColumn("stat_date", explode(array("stat_date", lit(ALL_DAYS))))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("stat_date", "name")
        .agg(
            _estimate_reach("shown").alias("pv_device"),
            _estimate_reach("clicked").alias("uv_device"),
        )
    )


def write_audiences(feeds: Feeds, warehouse: Warehouse, job_dates: Days) -> int:
    """Write the exposure count and an HLL sketch of exposed devices per item and job date."""
    days = parse_days(job_dates)
    audiences = (
        content_actions(feeds.log(days), rules.EXPOSURE_EVENTS)
        .groupBy("stat_date", "content_id")
        .agg(
            expr("count(*) AS exposures"),
            _audience_sketch("is_exposure").alias("audience"),
        )
        .hint("rebalance", "stat_date")
    )
    return warehouse.day_table("audiences").replace_days(audiences, days)


def weekly_reach(audiences: DataFrame) -> DataFrame:
    """Merge stored daily sketches into weeks starting on Monday, without rereading the log."""
    date = day_to_date("stat_date")
    return (
        audiences.withColumn("monday", date_sub(date, weekday(date)))
        .groupBy("content_id", date_to_day("monday").alias("week_start"))
        .agg(
            expr("sum(exposures) AS exposures"),
            expr("int(count(*)) AS active_days"),
            _estimate_reach("audience").alias("reach"),
        )
    )


def stay_time_quantiles(log: DataFrame) -> DataFrame:
    """Estimate median and tail dwell times, in milliseconds, per reported page and recommender."""
    sketches = (
        get_trusted_events(log)
        .filter(is_reported_dwell_event())
        .withColumn("duration", parse_truncated(col("duration_text")))
        .filter("duration IS NOT NULL")
        .groupBy("page_name", "algo_v")
        .agg(
            expr("count(*) AS stays"),
            kll_sketch_agg_bigint("duration", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(probability))
        for name, probability in STAY_QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")


def find_heavy_hitters(log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all items with at least ``min_share`` of a day's exposures, with estimated counts.

    The frequent-items sketch never undercounts, and is sized to overcount by less than a quarter
    of ``min_share``. Items slightly below the threshold may therefore also be returned.
    """
    top_k = math.ceil(2 / min_share)
    return (
        content_actions(log, rules.EXPOSURE_EVENTS)
        .groupBy("stat_date")
        .agg(
            expr(f"approx_top_k(content_id, {top_k}, {8 * top_k}) AS leaders"),
            expr("count(*) AS day_total"),
        )
        .selectExpr(
            "stat_date", "inline(leaders) AS (content_id, exposures)", "day_total"
        )
        .filter(expr("exposures / day_total") >= min_share)
    )


def approx_report_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the engagement report's two device counts from sketches, per day and overall.

    The error is about 1%, and no device IDs are shuffled.
    """
    feeds = Feeds(spark, data_dir)
    return estimated_report_devices(feeds.log(), feeds.logged_days())


def approx_item_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a device sketch per item and day, then merge the sketches by calendar week.

    Sketches can be merged over any period, so computing reach never requires rescanning the log.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    write_audiences(feeds, warehouse, feeds.logged_days())
    return weekly_reach(warehouse.day_table("audiences").read())


def approx_stay_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time for each page and recommender.

    A few extreme outliers can dominate the report's total duration but barely affect quantiles.
    """
    return stay_time_quantiles(Feeds(spark, data_dir).log())


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with about 0.2% or more of a day's exposures, e.g. pinned or overexposed items."""
    return find_heavy_hitters(Feeds(spark, data_dir).log())


def _audience_sketch(condition: str) -> Column:
    # Hash the device ID first: the sketch ignores empty strings, but an empty ID must be counted.
    return expr(
        f"hll_sketch_agg(if({condition}, xxhash64(device), NULL), {REGISTER_BITS})"
    )


def _estimate_reach(sketch_column: str) -> Column:
    return hll_sketch_estimate(
        hll_union_agg(sketch_column, allowDifferentLgConfigK=True)
    )
