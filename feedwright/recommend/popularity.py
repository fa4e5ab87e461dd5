"""Item popularity rankings by time-decayed feedback and by click-through rate (CTR)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedwright import rules
from feedwright.datasets.events import content_actions
from feedwright.datasets.feedback import get_positive_feedback
from feedwright.datasets.items import get_listed_items
from feedwright.days import DAY_MS, Day, day_end_ms
from feedwright.functions.numbers import rounded_score_desc
from feedwright.operators.joins import with_group_totals
from feedwright.operators.ranking import top_k, with_rank
from feedwright.reports.measures import count_engagement
from feedwright.sources import Feeds
from feedwright.workspace import stage

HALF_LIFE_MS = 3 * DAY_MS


def with_hot_value(
    items: DataFrame, feedback: DataFrame, now_ms: int, half_life_ms: int = HALF_LIFE_MS
) -> DataFrame:
    """Add ``hot_value`` (exponentially decayed feedback total) and the distinct ``users`` count."""
    popularity = (
        feedback.filter(col("time") < now_ms)
        .groupBy(expr("item_id AS content_id"))
        .agg(
            expr(
                f"sum(score * pow(0.5, ({now_ms:d} - time) / {half_life_ms:d})) AS hot_value"
            ),
            expr("count(DISTINCT imei) AS users"),
        )
    )
    return items.join(popularity, "content_id", "left").fillna(
        {"hot_value": 0.0, "users": 0}
    )


def smoothed_click_ranking(
    events: DataFrame, items: DataFrame, k: int = 50, prior_exposures: int = 50
) -> DataFrame:
    """Return each channel's top ``k`` items by CTR, smoothed with the channel's CTR as the prior.

    Every item gets a pseudocount of ``prior_exposures`` exposures at its channel's CTR, so an item
    with two clicks on two exposures does not rank first.
    """
    counts = (
        content_actions(events, rules.EXPOSURES_AND_CLICKS)
        .groupBy("content_id")
        .agg(*count_engagement())
    )
    candidates = stage(
        items.select("content_id", "channel")
        .join(counts, "content_id", "left")
        .fillna(0),
        "content-counts",
    )
    prior_aggs = [
        expr("coalesce(try_divide(sum(clicks), sum(exposures)), 0d) AS prior")
    ]
    smoothed_ctr = expr(
        f"(clicks + {prior_exposures:d} * prior) / (exposures + {prior_exposures:d})"
    )
    with_prior = with_group_totals(
        candidates, ["channel"], prior_aggs, spread_by=["content_id"]
    )
    ranked = top_k(
        with_prior.withColumn("smoothed_ctr", smoothed_ctr),
        ["channel"],
        [rounded_score_desc("smoothed_ctr"), "content_id"],
        k,
    )
    return ranked.select(
        "channel", "content_id", "rank", "exposures", "clicks", "smoothed_ctr"
    )


def item_hot_value(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Score listed items by feedback with a three-day half-life and rank them within each channel.

    This is the fallback ranking for cold-start users.
    """
    feeds = Feeds(spark, data_dir)
    items = get_listed_items(feeds, job_date).select("content_id", "channel")
    scored_items = stage(
        with_hot_value(items, get_positive_feedback(feeds), day_end_ms(job_date)),
        "hot-values",
    )
    ranked = with_rank(
        scored_items, ["channel"], [rounded_score_desc("hot_value"), "content_id"]
    )
    return ranked.selectExpr(
        "content_id", "channel", "hot_value", "users", "int(rank) AS channel_rank"
    )


def channel_ctr_ranking(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Return the top fifty listed items in each channel by smoothed CTR."""
    feeds = Feeds(spark, data_dir)
    return smoothed_click_ranking(feeds.log(), get_listed_items(feeds, job_date))
