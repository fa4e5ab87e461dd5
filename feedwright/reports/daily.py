"""Daily engagement report and click-through rates per recommender."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode, when

from feedwright import rules
from feedwright.datasets.events import is_reported_dwell_event, get_trusted_events
from feedwright.datatypes import TEXT
from feedwright.days import Days, parse_days
from feedwright.functions.numbers import ieee_divide, parse_truncated
from feedwright.operators.literals import array_literal
from feedwright.reports.measures import (
    placeholder_lines,
    count_engagement,
    explode_report_lines,
    sum_counts,
)
from feedwright.sources import Feeds

# Sentinel reported when a recommender has no events of a given type on a day.
NO_EVENTS = -1
# Sentinel stat_date for report lines aggregated over all days.
ALL_DAYS = 0


def engagement_report(
    log: DataFrame,
    job_dates: Days,
    algorithms: Sequence[str] = rules.ALGORITHMS,
    missing: int | None = NO_EVENTS,
) -> DataFrame:
    """Build one row per job date for each recommender and the app total, scanning ``log`` once.

    ``pv`` and ``pv_device`` count exposures and exposed devices. Despite their names, ``uv`` and
    ``uv_device`` count clicks and clicking devices. ``duration`` is dwell time in milliseconds.

    If a recommender has no events of a given type, those measures are set to ``missing`` and the
    rates are computed from that value. Pass ``None`` to get nulls instead.
    """
    days = parse_days(job_dates)
    events = _select_report_events(log).filter(col("stat_date").isin(days))
    return _build_report(events, days, algorithms, missing)


def period_engagement_report(
    log: DataFrame,
    algorithms: Sequence[str] = rules.ALGORITHMS,
    missing: int | None = NO_EVENTS,
) -> DataFrame:
    """Build the engagement report over all of ``log`` (e.g. a month), counting each device once."""
    events = _select_report_events(log).withColumn(
        "stat_date", lit(ALL_DAYS).cast("bigint")
    )
    return _build_report(events, [ALL_DAYS], algorithms, missing).drop("stat_date")


def click_through_rates(
    actions: DataFrame, algorithms: Sequence[str] = rules.ALGORITHMS
) -> DataFrame:
    """Compute event-level and device-level CTR per day and recommender from clean ``actions``.

    ``ord`` is the recommender's 1-based position in ``algorithms``. A recommender with no exposures
    gets NaN or infinity.
    """
    action = col("actions")
    is_counted = col("algo_v").isin(list(algorithms)) & action.isin(
        *rules.EXPOSURES_AND_CLICKS
    )
    # All other actions collapse into one row per day, which keeps the day in the result.
    per_device = (
        actions.select(
            "stat_date",
            when(is_counted, col("algo_v")).alias("algo_v"),
            when(is_counted, col("imei")).alias("imei"),
            action.isin(*rules.EXPOSURE_EVENTS).alias("is_exposure"),
            (action == rules.CLICK_EVENT).alias("is_click"),
        )
        .groupBy("stat_date", "algo_v", "imei")
        .agg(*count_engagement())
    )
    per_algorithm = per_device.groupBy("stat_date", "algo_v").agg(
        ieee_divide(F.sum("clicks"), F.sum("exposures")).alias("pv_ctr"),
        ieee_divide(
            expr("count_if(clicks > 0)"), expr("count_if(exposures > 0)")
        ).alias("uv_ctr"),
    )
    requested_algorithms = posexplode(array_literal(algorithms, TEXT)).alias(
        "place", "algo"
    )
    rates = [
        expr(
            f"coalesce(max({rate}) FILTER (WHERE algo_v = algo), double('NaN')) AS {rate}"
        )
        for rate in ("pv_ctr", "uv_ctr")
    ]
    return (
        per_algorithm.select("*", requested_algorithms)
        .groupBy("stat_date", "algo", expr("place + 1 AS ord"))
        .agg(*rates)
    )


def period_report(
    spark: SparkSession, data_dir: str, job_dates: Days | None = None
) -> DataFrame:
    """Build the six-row engagement report for a period, defaulting to the entire log.

    Daily device counts are not additive, since a device may be active on several days.
    """
    return period_engagement_report(Feeds(spark, data_dir).log(job_dates))


def _select_report_events(log: DataFrame) -> DataFrame:
    events = get_trusted_events(log, (*rules.EXPOSURES_AND_CLICKS, rules.STAY_EVENT))
    is_dwell = is_reported_dwell_event()
    # Cast to decimal so that extreme outlier durations cannot overflow a partial sum.
    duration = when(is_dwell, parse_truncated(col("duration_text"))).cast("decimal(20)")
    return events.withColumns({"is_stay": is_dwell, "duration": duration})


def _build_report(
    events: DataFrame, days: list[int], algorithms: Sequence[str], missing: int | None
) -> DataFrame:
    # Report keys have low cardinality, so pre-aggregate by device to use the whole cluster.
    per_device = (
        explode_report_lines(events, algorithms)
        .groupBy("stat_date", "name", "device")
        .agg(
            *count_engagement(),
            expr("count_if(is_stay) AS stays"),
            expr("sum(duration) AS duration"),
        )
    )
    placeholders = placeholder_lines(events.sparkSession, days, algorithms)
    totals = (
        per_device.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("stat_date", "name")
        .agg(
            *sum_counts("exposures", "clicks", "stays"),
            expr("sum(if(device IS NULL, 0, exposures)) AS pv"),
            expr("count(device) FILTER (WHERE exposures > 0) AS pv_device"),
            expr("sum(if(device IS NULL, 0, clicks)) AS uv"),
            expr("count(device) FILTER (WHERE clicks > 0) AS uv_device"),
            expr("try_cast(sum(duration) AS bigint) AS duration"),
        )
    )

    def fill_missing(measure: str, count_column: str) -> Column:
        is_present = (col("name") == rules.WHOLE_APP) | (col(count_column) > 0)
        return when(is_present, col(measure)).otherwise(missing)

    measures = {
        "pv": fill_missing("pv", "exposures"),
        "pv_device": fill_missing("pv_device", "exposures"),
        "uv": fill_missing("uv", "clicks"),
        "uv_device": fill_missing("uv_device", "clicks"),
        "duration": fill_missing("duration", "stays"),
    }
    return totals.withColumns(measures).select(
        "name",
        *measures,
        ieee_divide(col("uv"), col("pv")).alias("pv_ctr"),
        ieee_divide(col("uv_device"), col("pv_device")).alias("uv_ctr"),
        ieee_divide(col("duration"), col("pv_device")).alias("duration_pp"),
        "stat_date",
    )
