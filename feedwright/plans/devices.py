"""Incremental job that maintains a cumulative daily snapshot of all known devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, last, lead, when

from feedwright.datasets.events import flat_events
from feedwright.datatypes import BIGINT
from feedwright.days import Days, parse_days
from feedwright.functions.dates import day_to_date
from feedwright.operators.literals import array_literal
from feedwright.reports.measures import count_engagement
from feedwright.sinks import Warehouse
from feedwright.sources import Feeds


def write_device_profiles(feeds: Feeds, warehouse: Warehouse, job_dates: Days) -> int:
    """Update ``device_profiles`` through the job dates and return the number of rows written.

    Starts from the latest snapshot before the job dates and reads only the log after it. Snapshots
    are cumulative, so existing partitions after a job date are also rewritten.
    """
    table = warehouse.day_table("device_profiles")
    requested_days = parse_days(job_dates)
    table.create_if_absent()
    if not requested_days:
        return 0
    stored_days = [
        day for (day,) in table.read().select("stat_date").distinct().collect()
    ]
    start = max((day for day in stored_days if day < requested_days[0]), default=0)
    end = max(requested_days + stored_days)
    days = [day for day in feeds.logged_days() if start < day <= end]
    if not days:
        return 0
    base_snapshot = table.read([start] if start else [])
    return table.replace_days(
        roll_profiles_forward(base_snapshot, feeds.log(days), days), days
    )


def roll_profiles_forward(
    base_snapshot: DataFrame, log: DataFrame, days: list[int]
) -> DataFrame:
    """Build profiles for each of ``days`` from a single day's snapshot and the log after it."""
    latest_version = expr(
        "max(struct(stat_hour, pkg_ver)) FILTER (WHERE pkg_ver != '')"
    )
    activity = (
        flat_events(log)
        .filter("device != ''")
        .groupBy("device", expr("stat_date AS last_day"))
        .agg(*count_engagement(), latest_version["pkg_ver"].alias("pkg_ver"))
        .selectExpr("*", "last_day AS first_day", "1 AS active_days")
    )
    # Each device has one row per active day, so window partitions stay small.
    window = Window.partitionBy("device").orderBy("last_day")
    sum_columns = ("active_days", "exposures", "clicks")
    changes = activity.unionByName(base_snapshot.select(*activity.columns)).withColumns(
        {
            **{name: F.sum(name).over(window) for name in sum_columns},
            "first_day": F.min("first_day").over(window),
            "pkg_ver": last("pkg_ver", ignorenulls=True).over(window),
            "previous_day": lag("last_day").over(window),
            "next_day": lead("last_day", default=days[-1] + 1).over(window),
        }
    )
    effective_days = F.filter(
        array_literal(days, BIGINT),
        lambda day: (col("last_day") <= day) & (day < col("next_day")),
    )
    state = (
        when(expr("stat_date != last_day"), "idle")
        .when(expr("last_day = first_day"), "new")
        .when(day_to_date("previous_day") + 1 == day_to_date("last_day"), "retained")
        .otherwise("returned")
    )
    return changes.withColumn("stat_date", explode(effective_days)).withColumn(
        "state", state
    )


def device_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's lifetime activity, app version and state for every day since first seen.

    Backfills the history in one batch, then loads the last day incrementally like a daily run.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    days = feeds.logged_days()
    for job_dates in (days[:-1], days[-1:]):
        write_device_profiles(feeds, warehouse, job_dates)
    profiles = warehouse.day_table("device_profiles").read()
    return profiles.selectExpr("stat_date", "* EXCEPT (stat_date)")
