"""Active devices over trailing periods, and cohort retention of new devices.

Both reports first aggregate the log to one row per device and day. Windows partitioned by device
therefore hold at most one row per calendar day, regardless of the device's event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    expr,
    inline,
    map_from_entries,
    struct,
)

from feedwright.datasets.events import flat_events, get_trusted_events
from feedwright.datatypes import BIGINT, INT, record
from feedwright.days import Days, parse_days, shift_day
from feedwright.functions.dates import day_to_date
from feedwright.operators.literals import array_literal, literal_dataframe
from feedwright.reports.measures import count_engagement, sum_counts
from feedwright.sources import Feeds

# (month_offset, day_offset) from a job date to the start of the day, week and month ending on it.
LOOKBACKS = ((0, 0), (0, -6), (-1, 1))

_PERIOD_SCHEMA = record(
    job_date=BIGINT, month_offset=INT, day_offset=INT, algo_date=BIGINT
)


def trailing_activity(
    log: DataFrame, job_dates: Days, lookbacks: Sequence[tuple[int, int]] = LOOKBACKS
) -> DataFrame:
    """Compute exact device, exposure and click counts from ``algo_date`` to each job date.

    A device is counted once per period, on the active day whose previous active day falls before
    the period. All periods can then share a small table of day pairs without duplicating device
    rows.
    """
    periods = [
        (day, month_offset, day_offset, shift_day(day, month_offset, day_offset))
        for day in parse_days(job_dates)
        for month_offset, day_offset in lookbacks
    ]
    bounds = [
        day for job_date, _, _, start in periods for day in (start, job_date)
    ] or [0]
    log_in_range = log.filter(
        col("stat_date").between(min(bounds) * 100, max(bounds) * 100 + 99)
    )
    prior_days = (
        Window.partitionBy("device")
        .orderBy("stat_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_click_day = F.max(expr("if(clicks > 0, stat_date, 0)")).over(prior_days)
    day_pair_counts = (
        get_trusted_events(log_in_range)
        .filter("device IS NOT NULL")
        .groupBy("device", "stat_date")
        .agg(*count_engagement())
        .withColumns(
            {
                "last_seen": F.max("stat_date").over(prior_days),
                "last_click": last_click_day,
            }
        )
        .groupBy(
            "stat_date",
            expr("coalesce(last_seen, 0) AS last_seen"),
            expr("if(clicks > 0, coalesce(last_click, 0), NULL) AS last_click"),
        )
        .agg(expr("count(*) AS devices"), *sum_counts("exposures", "clicks"))
    )
    matching_periods = F.filter(
        array_literal(periods, _PERIOD_SCHEMA),
        lambda period: col("stat_date").between(period.algo_date, period.job_date),
    )
    return (
        day_pair_counts.select("*", inline(matching_periods))
        .unionByName(
            literal_dataframe(log.sparkSession, periods, _PERIOD_SCHEMA),
            allowMissingColumns=True,
        )
        .groupBy(*_PERIOD_SCHEMA.names)
        .agg(
            expr("sum(if(last_seen < algo_date, devices, 0)) AS active_devices"),
            expr("sum(if(last_click < algo_date, devices, 0)) AS click_devices"),
            *sum_counts("exposures", "clicks"),
        )
    )


def cohort_retention(log: DataFrame) -> DataFrame:
    """Compute daily retention for each first-seen device cohort through the end of the log."""
    device_days = (
        flat_events(log).filter("device != ''").select("device", "stat_date").distinct()
    )
    active_counts = (
        device_days.withColumn(
            "cohort_date", F.min("stat_date").over(Window.partitionBy("device"))
        )
        .groupBy("cohort_date", "stat_date")
        .agg(expr("count(*) AS devices"))
    )
    cohort_start = day_to_date("cohort_date")
    age_entry = struct(datediff(day_to_date("stat_date"), cohort_start), "devices")
    last_date = log.selectExpr("max(stat_date) div 100 AS last").select(
        day_to_date("last")
    )
    return (
        active_counts.groupBy("cohort_date")
        .agg(map_from_entries(collect_list(age_entry)).alias("by_age"))
        .withColumn("oldest", datediff(last_date.scalar(), cohort_start))
        .selectExpr(
            "cohort_date", "by_age", "explode(sequence(0, oldest)) AS day_number"
        )
        .selectExpr(
            "cohort_date",
            "day_number",
            "by_age[0] AS cohort_devices",
            "coalesce(by_age[day_number], 0) AS active_devices",
        )
        .withColumn("retention", expr("active_devices / cohort_devices"))
    )


def lookback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, weekly and monthly active and clicking devices as of each day in the log.

    Each period runs from ``algo_date`` to ``job_date``, and its device counts are exact.
    """
    feeds = Feeds(spark, data_dir)
    return trailing_activity(feeds.log(), feeds.logged_days())


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many devices in each first-seen cohort are active ``day_number`` days later."""
    return cohort_retention(Feeds(spark, data_dir).log())
