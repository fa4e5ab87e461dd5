"""Recommender comparison reports: click-through rate, catalog coverage and audience overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    try_divide,
)

from feedwright import rules
from feedwright.datasets.events import content_actions
from feedwright.datasets.items import get_listed_items
from feedwright.datatypes import TEXT, record
from feedwright.days import Day
from feedwright.operators.literals import literal_dataframe
from feedwright.reports.measures import (
    count_engagement,
    line_names,
    explode_report_lines,
    sum_counts,
)
from feedwright.sources import Feeds
from feedwright.workspace import stage


def click_rate_lift(
    log: DataFrame, algorithms: Sequence[str] = rules.ALGORITHMS
) -> DataFrame:
    """Compute each recommender's CTR lift over the baseline, the first entry in ``algorithms``.

    Events from the same device are not independent, so the standard error is clustered by device.
    """
    rates = stage(_clustered_rates(log, algorithms), "rates")
    baseline = rates.filter(col("algo") == algorithms[0]).select(
        struct("pv_ctr", "std_error")
    )
    return rates.withColumn("base", baseline.scalar()).selectExpr(
        "algo",
        "devices",
        "pv_ctr",
        "std_error",
        "try_divide(pv_ctr, base.pv_ctr) - 1 AS lift",
        "try_divide(pv_ctr - base.pv_ctr, hypot(std_error, base.std_error)) AS z_score",
    )


def catalog_coverage(
    log: DataFrame, items: DataFrame, algorithms: Sequence[str] = rules.ALGORITHMS
) -> DataFrame:
    """Compute each recommender's coverage of ``items`` and the Gini coefficient of its exposures.

    The coefficient is derived from ranks in a histogram of exposure counts. With ``n`` exposures
    there are at most ``sqrt(2n)`` distinct counts, so the window partitions stay small.
    """
    catalog = stage(items.selectExpr("content_id", "true AS listed"), "catalog")
    histogram = (
        explode_report_lines(content_actions(log, rules.EXPOSURE_EVENTS), algorithms)
        .groupBy("name", "content_id")
        .agg(expr("count(*) AS times"))
        .join(catalog, "content_id", "left")
        .groupBy("name", "listed", "times")
        .agg(expr("count(*) AS contents"), expr("sum(times) AS shown"))
    )
    running_count = F.sum("contents").over(
        Window.partitionBy("name", "listed").orderBy("times")
    )
    # Items with no exposures rank below all others.
    unexposed_count = expr("size - exposed_contents")
    placeholders = literal_dataframe(
        log.sparkSession, zip(line_names(algorithms)), record(name=TEXT)
    )
    return (
        histogram.withColumn("mid_rank", running_count - expr("contents / 2"))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            expr("sum(if(listed, shown, 0)) AS exposures"),
            expr("coalesce(sum(if(listed, 0, shown)), 0) AS outside_exposures"),
            expr("sum(if(listed, contents, 0)) AS exposed_contents"),
            expr("sum(if(listed, shown * mid_rank, 0)) AS rank_sum"),
        )
        .withColumn("size", catalog.selectExpr("count(*)").scalar())
        .withColumn("mean_rank", try_divide("rank_sum", "exposures") + unexposed_count)
        .selectExpr(
            "name",
            "exposures",
            "outside_exposures",
            "exposed_contents",
            "try_divide(exposed_contents, size) AS coverage",
            "try_divide(2 * mean_rank, size) - 1 AS gini",
        )
    )


def audience_overlap(
    log: DataFrame, algorithms: Sequence[str] = rules.ALGORITHMS
) -> DataFrame:
    """Count devices and exposures by ``algos``, the sorted ``algorithms`` that served a device."""
    served_by = array_join(sort_array(collect_list("algo")), ",")
    return (
        content_actions(log, rules.EXPOSURE_EVENTS)
        .filter(col("algo").isin(list(algorithms)))
        .groupBy("device", "algo")
        .agg(expr("count(*) AS exposures"))
        .groupBy("device")
        .agg(served_by.alias("algos"), *sum_counts("exposures"))
        .groupBy("algos")
        .agg(expr("count(*) AS devices"), *sum_counts("exposures"))
    )


def algo_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the device overlap between recommenders, which contaminates comparisons of them."""
    return audience_overlap(Feeds(spark, data_dir).log())


def algo_ctr_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recommender's CTR, with its lift and z-score against the first recommender.

    The z-score helps distinguish a real lift from noise caused by a few highly active devices.
    """
    return click_rate_lift(Feeds(spark, data_dir).log())


def algo_catalog_coverage(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Report each recommender's coverage of listed items and its exposure Gini coefficient.

    This reveals recommenders that achieve a high CTR by repeatedly showing a few popular items.
    """
    feeds = Feeds(spark, data_dir)
    return catalog_coverage(feeds.log(), get_listed_items(feeds, job_date))


def _clustered_rates(log: DataFrame, algorithms: Sequence[str]) -> DataFrame:
    per_device = (
        content_actions(log, rules.EXPOSURES_AND_CLICKS)
        .filter(col("algo").isin(list(algorithms)))
        .groupBy("algo", "device")
        .agg(*count_engagement())
        .selectExpr("algo", "double(exposures) AS e", "double(clicks) AS c")
    )
    placeholders = literal_dataframe(
        log.sparkSession, zip(algorithms), record(algo=TEXT)
    )
    moments = (
        per_device.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("algo")
        .agg(
            expr("count(e) AS devices"),
            expr("sum(e) AS e"),
            expr("sum(c) AS c"),
            expr("sum(e * e) AS ee"),
            expr("sum(e * c) AS ec"),
            expr("sum(c * c) AS cc"),
        )
    )
    # Sum of (clicks - rate * exposures)^2 over devices, expanded so it needs only one pass.
    residual_ss = (
        "try_divide(greatest(cc * e * e - 2 * ec * e * c + ee * c * c, 0), e * e)"
    )
    return moments.selectExpr(
        "algo",
        "devices",
        "try_divide(c, e) AS pv_ctr",
        f"try_divide(sqrt(try_divide({residual_ss} * devices, devices - 1)), e) AS std_error",
    )
