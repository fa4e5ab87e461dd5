"""Data-quality checks on the raw log: app versions, map keys, arrival lag and completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    median,
    regexp_extract,
    when,
)

from feedwright import rules
from feedwright.datasets.events import flat_events, has_trusted_version
from feedwright.datatypes import BIGINT, record
from feedwright.days import DAY_MS, HOUR_MS, Days, parse_days
from feedwright.functions.dates import hour_start_ms
from feedwright.functions.numbers import parse_integer
from feedwright.functions.text import trim
from feedwright.operators.literals import literal_dataframe
from feedwright.sources import Feeds

LOG_MAP_COLUMNS = ("platform", "event_infos", "event_values")

_VERSION_PATTERN = r"\A([0-9]+)(?:\.([0-9]+)(?:\.([0-9]+))?)?"


def summarize_traffic_by_version(log: DataFrame) -> DataFrame:
    """Summarize traffic per app version, with string and numeric minimum-version checks."""
    version_counts = (
        flat_events(log)
        .groupBy("pkg_ver")
        .agg(expr("count(*) AS row_count"), expr("count(DISTINCT device) AS devices"))
    )
    min_version = _parse_version(lit(rules.MIN_APP_VERSION))
    return version_counts.select(
        "pkg_ver",
        "row_count",
        (col("row_count") / log.selectExpr("count(*)").scalar()).alias("share"),
        "devices",
        has_trusted_version().eqNullSafe(True).alias("passes_text"),
        (_parse_version(col("pkg_ver")) >= min_version).alias("passes_numeric"),
    )


def profile_map_keys(log: DataFrame) -> DataFrame:
    """Count total, null, blank and integer values per event type and map key."""
    stack_args = ", ".join(f"'{name}', {name}" for name in LOG_MAP_COLUMNS)
    entries = (
        flat_events(log)
        .selectExpr(
            "event AS event_name",
            "stat_date",
            f"stack({len(LOG_MAP_COLUMNS)}, {stack_args}) AS (map_name, map)",
        )
        .selectExpr("*", "posexplode_outer(map) AS (place, map_key, value)")
    )
    # A cheap first-character comparison short-circuits the blank and integer checks for most values.
    value = col("value")
    key_stats = entries.groupBy("event_name", "map_name", "map_key").agg(
        expr("count(*) AS entries"),
        expr("count_if(value IS NULL) AS null_values"),
        count_if((value < "!") & (trim(value) == "")).alias("blank_values"),
        count_if((value < ":") & parse_integer(value).isNotNull()).alias(
            "integer_values"
        ),
        expr("max(length(value)) AS max_length"),
        expr("min(stat_date) AS first_day"),
        expr("max(stat_date) AS last_day"),
        # Counts each log row exactly once per map, even if the map is null or empty.
        expr("count_if(place = 0 OR place IS NULL) AS rows_begun"),
    )
    event_row_count = F.sum("rows_begun").over(
        Window.partitionBy("event_name", "map_name")
    )
    return (
        key_stats.withColumn(
            "fill_rate", expr("entries - null_values") / event_row_count
        )
        .filter("map_key IS NOT NULL")
        .drop("rows_begun")
    )


def summarize_arrival_lag(log: DataFrame) -> DataFrame:
    """Count events per arrival day, bucketed by the lag between event time and arrival hour."""
    lag_bucket = expr(f"""CASE
            WHEN time IS NULL THEN 'unreadable'
            WHEN time < {rules.EARLIEST_EVENT_MS} THEN 'before_floor'
            WHEN time >= hour_start + {HOUR_MS} THEN 'future'
            WHEN time >= hour_start THEN 'same_hour'
            WHEN time div {DAY_MS} = hour_start div {DAY_MS} THEN 'same_day'
            WHEN time div {DAY_MS} = hour_start div {DAY_MS} - 1 THEN 'previous_day'
            ELSE 'older'
        END AS timing""")
    lag_sql = f"if(time >= {rules.EARLIEST_EVENT_MS}, hour_start - time, NULL)"
    return (
        flat_events(log)
        .withColumn("hour_start", hour_start_ms("stat_hour"))
        .groupBy("stat_date", lag_bucket)
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT device) AS devices"),
            expr(f"max({lag_sql}) AS max_lag_ms"),
        )
    )


def check_hourly_completeness(
    log: DataFrame, expected_days: Days, min_volume_ratio: float = 0.25
) -> DataFrame:
    """Compare each hour's row count with ``usual_rows``, the median for that hour of day.

    ``state`` is ``missing`` if the hour has no rows, ``thin`` if its count is below
    ``min_volume_ratio`` times the median, and ``normal`` otherwise. Reads only the partition column.
    """
    hours = (
        day * 100 + hour for day in parse_days(expected_days) for hour in range(24)
    )
    calendar = literal_dataframe(log.sparkSession, zip(hours), record(stat_hour=BIGINT))
    hour_of_day_window = Window.partitionBy(col("stat_hour") % 100)
    row_count = col("row_count")
    state = when(row_count == 0, "missing").when(
        row_count < col("usual_rows") * min_volume_ratio, "thin"
    )
    return (
        log.selectExpr("stat_date AS stat_hour", "true AS logged")
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("stat_hour")
        .agg(expr("count(logged) AS row_count"))
        .withColumn("usual_rows", median(row_count).over(hour_of_day_window))
        .withColumn("state", state.otherwise("normal"))
    )


def log_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing or low-volume log hours so that jobs for those days can be delayed or rerun."""
    feeds = Feeds(spark, data_dir)
    return check_hourly_completeness(feeds.log(), feeds.calendar_days())


def version_gate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and devices per app version, with string and numeric minimum-version checks.

    Where the checks disagree, as for ``1.0.10``, the jobs unintentionally drop or accept traffic.
    """
    return summarize_traffic_by_version(Feeds(spark, data_dir).log())


def log_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the log's map columns, returning fill statistics per event type and key.

    Map keys have no schema, so use this to detect attributes renamed by an app release.
    """
    return profile_map_keys(Feeds(spark, data_dir).log())


def event_lateness(
    spark: SparkSession, data_dir: str, job_dates: Days | None = None
) -> DataFrame:
    """Summarize the lag between event time and arrival hour for each arrival day.

    The late buckets indicate how to size backfill windows and streaming watermarks.
    """
    return summarize_arrival_lag(Feeds(spark, data_dir).log(job_dates))


def _parse_version(version: Column) -> Column:
    """Parse a version as [major, minor, patch], defaulting to 0 and using doubles to avoid overflow."""
    groups = (regexp_extract(version, _VERSION_PATTERN, group) for group in (1, 2, 3))
    return array(*(concat_ws("", lit("0"), group).cast("double") for group in groups))
