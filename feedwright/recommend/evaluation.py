"""Offline evaluation of recommenders using a temporal train/test split of the feedback."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, get, when

from feedwright import rules
from feedwright.datasets.feedback import get_positive_feedback
from feedwright.datatypes import DOUBLE, TEXT, record
from feedwright.days import Day, day_start_ms
from feedwright.operators.literals import array_literal, literal_dataframe
from feedwright.recommend.lists import first_k_unseen, union_recommendations
from feedwright.recommend.neighbours import find_nearest_items, recommend_by_neighbours
from feedwright.sources import Feeds
from feedwright.workspace import stage


def holdout_metrics(feedback: DataFrame, holdout_ms: int, k: int = 10) -> DataFrame:
    """Compute top-``k`` holdout metrics for the popularity and item-based recommenders.

    Both are trained on feedback before ``holdout_ms``. A user's targets are the items they first
    rated at or after that time. Only users with both training ratings and targets are evaluated.
    """
    training_score = F.sum(when(col("time") < holdout_ms, col("score")))
    ratings = stage(
        feedback.groupBy("imei", "item_id").agg(training_score.alias("rating")),
        "ratings",
    )
    training = ratings.filter("rating IS NOT NULL")
    users = (
        ratings.groupBy("imei")
        .agg(
            expr("count(rating) AS trained"),
            expr("count_if(rating IS NULL) AS targets"),
        )
        .filter("trained > 0 AND targets > 0")
    )
    item_popularity = training.groupBy("item_id").count()
    recommendations = {
        "popular": first_k_unseen(
            item_popularity, [desc("count"), "item_id"], training, k
        ),
        "item_based": recommend_by_neighbours(
            training, find_nearest_items(training), k
        ),
    }
    return list_metrics(recommendations, ratings.filter("rating IS NULL"), users, k)


def list_metrics(
    recommendations: Mapping[str, DataFrame],
    targets: DataFrame,
    users: DataFrame,
    k: int,
) -> DataFrame:
    """Average ``user_scores``, returning a row for each method even if there are no users."""
    placeholder_rows = literal_dataframe(
        users.sparkSession, zip(recommendations), record(method=TEXT)
    )
    scores = user_scores(recommendations, targets, users, k)
    return mean_scores(
        scores.unionByName(placeholder_rows, allowMissingColumns=True), k
    )


def user_scores(
    recommendations: Mapping[str, DataFrame],
    targets: DataFrame,
    users: DataFrame,
    k: int,
) -> DataFrame:
    """Return the recommended ``items``, ``hits``, ``recall`` and ``ndcg`` per method and user.

    Recommendations have ``imei``, ``item_id`` and a ``rank`` up to ``k``; ``users`` has the number
    of ``targets`` per ``imei``. A user with no recommendations gets an empty list and scores 0.
    """
    targets_by_user = targets.groupBy("imei").agg(
        expr("collect_list(item_id) AS wanted")
    )
    # Every step is keyed by user, so the recommendations are shuffled only once.
    hit_stats = (
        union_recommendations(recommendations)
        .repartition("imei")
        .join(targets_by_user.hint("shuffle_hash"), "imei", "left")
        .withColumn("hit", expr("if(array_contains(wanted, item_id), 1, NULL)"))
        .groupBy("method", "imei")
        .agg(
            expr("sort_array(collect_list(struct(rank, item_id))).item_id AS items"),
            expr("count(hit) AS hits"),
            expr("sum(hit / log2(rank + 1)) AS gain"),
        )
    )
    ideal_dcg_values = accumulate(
        (1 / math.log2(rank + 1) for rank in range(1, k + 1)), initial=0.0
    )
    ideal_dcg = get(
        array_literal(ideal_dcg_values, DOUBLE), expr(f"int(least(targets, {k:d}))")
    )
    return (
        users.withColumn("method", explode(array_literal(recommendations, TEXT)))
        .join(hit_stats, ["method", "imei"], "left")
        .fillna({"hits": 0, "gain": 0.0})
        .select(
            "method",
            "imei",
            expr("coalesce(items, array()) AS items"),
            "targets",
            "hits",
            expr("hits / targets AS recall"),
            (col("gain") / ideal_dcg).alias("ndcg"),
        )
    )


def mean_scores(scores: DataFrame, k: int) -> DataFrame:
    """Aggregate ``user_scores`` into mean hit rate, precision, recall and NDCG per method."""
    return scores.groupBy("method").agg(
        expr("count(imei) AS users"),
        expr("avg(sign(hits)) AS hit_rate"),
        expr(f"avg(hits) / {k:d} AS precision"),
        expr("avg(recall) AS recall"),
        expr("avg(ndcg) AS ndcg"),
    )


def recommendation_holdout_eval(
    spark: SparkSession, data_dir: str, holdout_date: Day = rules.DEFAULT_HOLDOUT_DATE
) -> DataFrame:
    """Compute hit rate, precision, recall and NDCG for two recommenders trained before a date.

    The item-based recommender is only worth its cost if it outperforms the popularity baseline.
    """
    return holdout_metrics(
        get_positive_feedback(Feeds(spark, data_dir)), day_start_ms(holdout_date)
    )
