"""Daily volume of clean actions, with breakdowns by recommender and event type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedwright import rules
from feedwright.datasets.events import content_actions, flat_events, is_content_action
from feedwright.datatypes import BIGINT, record
from feedwright.days import Days, parse_days
from feedwright.operators.literals import literal_dataframe
from feedwright.reports.measures import day_total
from feedwright.sources import Feeds


def algorithm_shares(actions: DataFrame) -> DataFrame:
    """Compute the daily count and share of clean actions for each ``algo_v``."""
    counts = actions.groupBy("stat_date", "algo_v").agg(expr("count(*) AS row_count"))
    return counts.withColumn("share", col("row_count") / day_total())


def action_counts(
    actions: DataFrame, algorithms: Sequence[str] = rules.ALGORITHMS
) -> DataFrame:
    """Count clean actions by day and event type for the given recommenders."""
    return (
        actions.filter(col("algo_v").isin(list(algorithms)))
        .groupBy("stat_date", "actions")
        .agg(expr("count(*) AS row_count"))
        .withColumn("day_total", day_total())
    )


def stored_volume(table_df: DataFrame, expected_days: Days) -> DataFrame:
    """Count daily rows with an ``imei`` and distinct devices in a stored action or rating table."""
    return (
        _with_placeholder_days(table_df, expected_days)
        .groupBy("stat_date")
        .agg(expr("count(imei) AS row_count"), expr("count(DISTINCT imei) AS devices"))
    )


def daily_volume(log: DataFrame, expected_days: Days) -> DataFrame:
    """Count raw rows and clean actions per day, zero-filling expected days with no data."""
    events = flat_events(log).withColumn("is_clean", is_content_action())
    return (
        _with_placeholder_days(events, expected_days)
        .groupBy("stat_date")
        .agg(
            expr("count(stat_hour) AS raw_rows"),
            expr("count_if(is_clean) AS row_count"),
        )
    )


def algo_frequency_share(
    spark: SparkSession, data_dir: str, job_dates: Days | None = None
) -> DataFrame:
    """Report daily clean action counts and shares per recommender to monitor the traffic split."""
    return algorithm_shares(content_actions(Feeds(spark, data_dir).log(job_dates)))


def action_frequency(
    spark: SparkSession, data_dir: str, job_dates: Days | None = None
) -> DataFrame:
    """Report daily clean action counts by event type for the reported recommenders.

    Event names are not normalized, so a misspelled or missing name appears as a separate row.
    """
    actions = content_actions(Feeds(spark, data_dir).log(job_dates))
    return action_counts(actions.withColumnRenamed("event", "actions"))


def day_row_count(
    spark: SparkSession, data_dir: str, job_dates: Days | None = None
) -> DataFrame:
    """Report raw row and clean action counts per job date, defaulting to the log's date range.

    Zero counts suggest a missing day; a falling clean-to-raw ratio suggests the app's payload has
    changed.
    """
    feeds = Feeds(spark, data_dir)
    days = feeds.calendar_days() if job_dates is None else parse_days(job_dates)
    return daily_volume(feeds.log(days), days)


def _with_placeholder_days(df: DataFrame, days: Days) -> DataFrame:
    date_spine = literal_dataframe(
        df.sparkSession, zip(parse_days(days)), record(stat_date=BIGINT)
    )
    return df.unionByName(date_spine, allowMissingColumns=True)
