"""Backtest that publishes the feed for a past date and evaluates it against later ratings."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from feedwright import rules
from feedwright.datasets.feedback import (
    get_positive_feedback,
    build_rating_matrix,
    materialize_ratings,
)
from feedwright.datasets.snapshots import build_item_snapshots
from feedwright.days import Day, day_end_ms, parse_day, shift_day
from feedwright.functions.numbers import parse_integer
from feedwright.plans.feed import FEED_LENGTH, write_feed
from feedwright.recommend.evaluation import mean_scores, user_scores
from feedwright.recommend.lists import first_k_unseen
from feedwright.recommend.neighbours import find_nearest_items, recommend_by_neighbours
from feedwright.sinks import Warehouse
from feedwright.sources import Feeds
from feedwright.workspace import stage

logger = logging.getLogger(__name__)


def log_until(feeds: Feeds, job_date: Day) -> Feeds:
    """Return ``feeds`` with the log cut off after ``job_date``, by both event and arrival time."""
    has_arrived = col("stat_date") <= parse_day(job_date) * 100 + 99
    has_occurred = parse_integer(expr("event_infos['_time_']")) < day_end_ms(job_date)
    return replace(
        feeds, filters={**feeds.filters, "action_log": has_arrived & has_occurred}
    )


def backtest_feed(
    feeds: Feeds, warehouse: Warehouse, job_date: Day, k: int = 10
) -> DataFrame:
    """Publish the feed for ``job_date`` to an empty ``warehouse`` and return per-user metrics.

    Also evaluates popularity and item-based baselines. All three methods train on the same history
    and recommend only from that day's item snapshot. A user's targets are the items they first
    rated after that day, listed or not. Only users with both training ratings and targets are
    evaluated.
    """
    history = log_until(feeds, job_date)
    write_feed(history, warehouse, job_date, length=max(k, FEED_LENGTH))
    training = materialize_ratings(get_positive_feedback(history))
    items = stage(build_item_snapshots(feeds, job_date).select("content_id"), "pool")
    popularity = (
        training.groupBy("item_id")
        .count()
        .join(items.toDF("item_id"), "item_id", "left_semi")
    )
    is_holdout = col("first_time") >= day_end_ms(job_date)
    holdout = build_rating_matrix(get_positive_feedback(feeds)).filter(is_holdout)
    targets = stage(holdout.select("imei", "item_id"), "targets")
    eval_users = stage(
        targets.groupBy("imei")
        .agg(expr("count(*) AS targets"))
        .join(training.select("imei").distinct(), "imei", "left_semi"),
        "judged-users",
    )
    # Popularity and item similarity are computed from all users, but only these can be evaluated.
    eval_ratings = stage(
        training.join(eval_users, "imei", "left_semi"), "judged-ratings"
    )
    recommendations = {
        "ranked_feed": warehouse.day_table("feed")
        .read(job_date)
        .filter(col("rank") <= k),
        "popular": first_k_unseen(
            popularity, [desc("count"), "item_id"], eval_ratings, k
        ),
        "item_based": recommend_by_neighbours(
            eval_ratings, find_nearest_items(training), k, items
        ),
    }
    return user_scores(recommendations, targets, eval_users, k)


def ranked_feed_holdout_eval(
    spark: SparkSession,
    data_dir: str,
    holdout_date: Day = rules.DEFAULT_HOLDOUT_DATE,
    k: int = 10,
) -> DataFrame:
    """Backtest the feed and two baselines as of the day before ``holdout_date``.

    Returns per-user metrics to allow paired comparisons between methods. Logs each method's mean
    hit rate, precision, recall and NDCG.
    """
    feeds = Feeds(spark, data_dir)
    job_date = shift_day(holdout_date, days=-1)
    scores = stage(
        backtest_feed(feeds, Warehouse.scratch(spark), job_date, k), "feed-scores"
    )
    for means in mean_scores(scores, k).collect():
        logger.info("lists of %d against later feedback: %s", job_date, means.asDict())
    return scores
