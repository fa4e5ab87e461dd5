"""Post-click satisfaction metrics per item: dwell time, completion and approval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, when

from feedwright import rules
from feedwright.datasets.events import content_actions
from feedwright.days import Days
from feedwright.functions.numbers import parse_decimal, parse_truncated
from feedwright.operators.joins import with_group_totals
from feedwright.operators.ranking import with_rank
from feedwright.sources import Feeds
from feedwright.workspace import stage

BOUNCE_MS = 10_000

_RATE = "content_rate"
_DISLIKE = "content_dislike"
_APPROVALS = ("content_like", "content_collect")


def satisfaction(log: DataFrame) -> DataFrame:
    """Compute device counts and post-click metrics for each clicked or disliked item.

    Each device is counted once per item, using its maximum dwell time and completion rate.
    """
    responses = stage(
        _aggregate_responses(log).filter("clicked OR disliked"), "responses"
    )
    metrics = responses.groupBy("content_id").agg(
        expr("count_if(clicked) AS click_devices"),
        expr("count_if(disliked) AS dislike_devices"),
        expr(f"avg(int(stay < {BOUNCE_MS})) FILTER (WHERE clicked) AS bounce_share"),
        expr("avg(completion) FILTER (WHERE clicked) AS mean_completion"),
        expr("avg(int(approved)) FILTER (WHERE clicked) AS approval_share"),
    )
    dwell_times = responses.filter("clicked AND stay IS NOT NULL").select(
        "content_id", "device", "stay"
    )
    joined = metrics.join(_median_stays(dwell_times), "content_id", "left")
    return joined.select(*metrics.columns[:3], "median_stay", *metrics.columns[3:])


def item_satisfaction(
    spark: SparkSession, data_dir: str, job_dates: Days | None = None
) -> DataFrame:
    """Report dwell time, completion, approval and dislikes per item to help detect clickbait."""
    return satisfaction(Feeds(spark, data_dir).log(job_dates))


def _aggregate_responses(log: DataFrame) -> DataFrame:
    event_types = [rules.CLICK_EVENT, rules.STAY_EVENT, _RATE, _DISLIKE, *_APPROVALS]
    event = col("event")
    dwell_ms = parse_truncated(col("duration_text"))
    rate = parse_decimal(col("rate_text"))
    return (
        content_actions(log, event_types)
        .filter("device != ''")
        .groupBy("content_id", "device")
        .agg(
            bool_or("is_click").alias("clicked"),
            bool_or(event == _DISLIKE).alias("disliked"),
            bool_or(event.isin(*_APPROVALS)).alias("approved"),
            F.max(when((event == rules.STAY_EVENT) & (dwell_ms >= 1), dwell_ms)).alias(
                "stay"
            ),
            F.max(when((event == _RATE) & rate.between(0, 1), rate)).alias(
                "completion"
            ),
        )
    )


def _median_stays(dwell_times: DataFrame) -> DataFrame:
    """Compute the exact median dwell time per item using a range-partitioned sort.

    Spark's built-in median would hold all of an item's values in a single task.
    """
    ranked = stage(with_rank(dwell_times, ["content_id"], ["stay", "device"]), "stays")
    group_size = [expr("count(*) AS n")]
    with_counts = with_group_totals(
        ranked, ["content_id"], group_size, spread_by=["rank"]
    )
    median_rows = with_counts.filter("2 * rank BETWEEN n AND n + 2")
    return median_rows.groupBy("content_id").agg(expr("avg(stay) AS median_stay"))
