"""Rate and mix decomposition of day-over-day changes in the app's click-through rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from feedwright import rules
from feedwright.datasets.events import get_trusted_events
from feedwright.datasets.items import build_item_catalog
from feedwright.days import Days, parse_days, shift_day
from feedwright.functions.dates import date_to_day, day_to_date
from feedwright.operators.joins import lookup_join
from feedwright.reports.measures import count_engagement, sum_counts
from feedwright.sources import Feeds
from feedwright.workspace import stage


def rate_changes(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each segment's contribution to the day-over-day change in CTR.

    ``rate_effect`` comes from the change in the segment's CTR and ``mix_effect`` from the change in
    its share of exposures. Within a ``dimension`` they sum to the total change. Both days must have
    exposures.
    """
    day_window = Window.partitionBy("stat_date", "dimension")
    shares = (
        _segment_counts(log, catalog)
        .withColumn("total", F.sum("exposures").over(day_window))
        .filter("total > 0")
        .withColumn("later", expr("explode(array(true, false))"))
        .withColumn("date", day_to_date("stat_date") + expr("int(NOT later)"))
    )
    comparison = shares.groupBy(
        date_to_day("date").alias("stat_date"), "dimension", "segment"
    ).agg(
        expr("sum(if(later, exposures, 0)) AS exposures"),
        expr("sum(if(later, clicks, 0)) AS clicks"),
        expr("sum(if(later, exposures / total, 0)) AS share"),
        expr("sum(if(later, 0, exposures / total)) AS old_share"),
        expr("sum(if(later, clicks / total, 0)) AS part"),
        expr("sum(if(later, 0, clicks / total)) AS old_part"),
    )
    has_both_days = (
        least(*(F.max(name).over(day_window) for name in ("share", "old_share"))) > 0
    )
    rate_effect = """
        if(share * old_share > 0, (part / share - old_part / old_share) * (share + old_share) / 2, 0)
    """
    return (
        comparison.withColumns(
            {"on_both_days": has_both_days, "rate_effect": expr(rate_effect)}
        )
        .filter("on_both_days")
        .withColumn("mix_effect", expr("part - old_part - rate_effect"))
        .drop("share", "old_share", "part", "old_part", "on_both_days")
    )


def ctr_change_drivers(
    spark: SparkSession, data_dir: str, job_dates: Days | None = None
) -> DataFrame:
    """Break down the day-over-day CTR change by recommender, app version and channel."""
    feeds = Feeds(spark, data_dir)
    catalog = build_item_catalog(feeds.read("item_info"))
    if job_dates is None:
        return rate_changes(feeds.log(), catalog)
    days = parse_days(job_dates)
    log = feeds.log([*days, *(shift_day(day, days=-1) for day in days)])
    return rate_changes(log, catalog).filter(col("stat_date").isin(days))


def _segment_counts(log: DataFrame, catalog: DataFrame) -> DataFrame:
    events = get_trusted_events(log, rules.EXPOSURES_AND_CLICKS).filter(
        "device IS NOT NULL"
    )
    counts = events.groupBy("stat_date", "algo", "pkg_ver", "content_id").agg(
        *count_engagement()
    )
    counts = stage(counts, "counts")
    channels = catalog.select("content_id", "channel")
    segments = "stack(3, 'algo', algo, 'version', pkg_ver, 'channel', channel)"
    return (
        lookup_join(counts, channels, ["content_id"], "left", spread_by=["stat_date"])
        .selectExpr("*", f"{segments} AS (dimension, segment)")
        .groupBy("stat_date", "dimension", "segment")
        .agg(*sum_counts("exposures", "clicks"))
    )
