"""Item-based collaborative filtering: item similarity, recommendations and item communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedwright import rules
from feedwright.datasets.feedback import get_positive_feedback, materialize_ratings
from feedwright.datasets.items import build_item_catalog, get_listed_items
from feedwright.days import Day
from feedwright.functions.numbers import rounded_score_desc
from feedwright.operators.baskets import HEAVY_BASKET_ITEMS, Baskets
from feedwright.operators.communities import detect_communities
from feedwright.operators.graphs import symmetrize_edges
from feedwright.operators.joins import lookup_join, with_group_totals
from feedwright.operators.ranking import top_k
from feedwright.recommend.lists import top_k_unseen
from feedwright.sources import Feeds
from feedwright.workspace import stage


def find_nearest_items(
    ratings: DataFrame,
    k: int = 20,
    min_users: int = 2,
    heavy_above: int = HEAVY_BASKET_ITEMS,
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours by the cosine similarity of their user sets.

    The result is exact: no users are dropped. ``ratings`` is read several times, so stage it first.
    """
    baskets = Baskets.of(ratings, min_users, heavy_above)
    pairs = baskets.shared_pairs().selectExpr(
        "stack(2, first, second, second, first) AS (item_id, neighbour_id)",
        "audiences",
        "users",
    )
    nearest = _top_k_similar(pairs, k)
    if baskets.heavy_users >= min_users:
        nearest = stage(nearest, "light-neighbours")
        # If both passes find a pair, the light-basket pass has the full count, so take the maximum.
        candidates = (
            nearest.select(*pairs.columns)
            .unionByName(_nearest_by_heavy_users(baskets, nearest, k))
            .groupBy("item_id", "neighbour_id", "audiences")
            .agg(expr("max(users) AS users"))
        )
        nearest = _top_k_similar(candidates, k)
    return nearest.selectExpr(
        "item_id", "neighbour_id", "rank", "users AS common_users", "similarity"
    )


def recommend_by_neighbours(
    ratings: DataFrame,
    neighbours: DataFrame,
    k: int = 20,
    permitted: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``k`` unseen items, scored by the sum of rating times similarity.

    If ``permitted`` is given, only its ``content_id`` values are recommended, but all ratings still
    contribute to the scores.
    """
    if permitted is not None:
        permitted_ids = permitted.selectExpr("content_id AS neighbour_id")
        neighbours = stage(neighbours, "neighbours")
        neighbours = lookup_join(
            neighbours,
            permitted_ids,
            ["neighbour_id"],
            "left_semi",
            spread_by=["item_id"],
        )
    interests = ratings.selectExpr("imei", "item_id AS key", "rating AS weight")
    candidates = neighbours.selectExpr(
        "item_id AS key", "neighbour_id AS item_id", "similarity AS appeal"
    )
    return top_k_unseen(interests, stage(candidates, "neighbours"), ratings, k)


def audience_communities(neighbours: DataFrame) -> DataFrame:
    """Detect communities in the item neighbour graph, each identified by its lowest ``item_id``."""
    edges = neighbours.selectExpr(
        "item_id AS source", "neighbour_id AS target", "similarity AS weight"
    )
    members = stage(
        detect_communities(symmetrize_edges(edges, "weight").distinct()), "communities"
    )
    community_aggs = [
        expr("min(node) AS community_id"),
        expr("count(*) AS community_size"),
    ]
    return with_group_totals(
        members, ["leader"], community_aggs, spread_by=["node"]
    ).selectExpr("node AS item_id", "community_id", "community_size")


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to twenty neighbours per item by the cosine similarity of their user sets.

    A pair needs at least two common users, since a single co-occurrence may be noise.
    """
    return find_nearest_items(
        materialize_ratings(get_positive_feedback(Feeds(spark, data_dir)))
    )


def item_based_recommendations(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Recommend up to twenty listed, unrated items per user from neighbours of their rated items.

    ``sources`` is the number of the user's ratings that contribute to an item's score.
    """
    feeds = Feeds(spark, data_dir)
    ratings = materialize_ratings(get_positive_feedback(feeds))
    listed_items = get_listed_items(feeds, job_date)
    return recommend_by_neighbours(
        ratings, find_nearest_items(ratings), permitted=listed_items
    )


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every item that has neighbours to a community in the item neighbour graph.

    Communities span channels and can be used to diversify a feed. The channel is joined after
    community detection, for comparison only.
    """
    catalog = build_item_catalog(Feeds(spark, data_dir).read("item_info"))
    channels = catalog.selectExpr("content_id AS item_id", "channel")
    return (
        audience_communities(item_similarity(spark, data_dir))
        .join(channels, "item_id", "left")
        .select("item_id", "channel", "community_id", "community_size")
    )


def _top_k_similar(pairs: DataFrame, k: int) -> DataFrame:
    scored = pairs.withColumn("similarity", expr("users / sqrt(audiences)"))
    return top_k(
        scored, ["item_id"], [rounded_score_desc("similarity"), "neighbour_id"], k
    )


def _nearest_by_heavy_users(
    baskets: Baskets, light_neighbours: DataFrame, k: int
) -> DataFrame:
    """Find each item's neighbours by shared heavy users only, a lower bound on the full overlap.

    Items with the same heavy users share one candidate list, and those with the fewest users are
    the most similar to any other item. ``k + 1`` candidates are kept to allow for a self-match. An
    item is pruned if all ``k`` of its ``light_neighbours`` exceed the highest similarity that heavy
    users alone could produce.
    """
    thresholds = light_neighbours.filter(col("rank") == k).selectExpr(
        "item_id", "similarity - 1e-9 AS bar"
    )
    items_to_search = baskets.items.join(thresholds, "item_id", "left").filter(
        "bar IS NULL OR sqrt(bit_count(heavy_bits) / audience) >= bar"
    )
    overlaps = baskets.heavy_overlaps(items_to_search)
    smallest_per_mask = top_k(
        baskets.items, ["heavy_bits"], ["audience", "item_id"], k + 1
    ).selectExpr(
        "heavy_bits AS target",
        "item_id AS neighbour_id",
        "audience AS neighbour_audience",
    )
    candidates = lookup_join(
        overlaps, smallest_per_mask, ["target"], spread_by=["source"]
    )
    ranking_score = expr("users * users / neighbour_audience")
    heavy_neighbours = top_k(
        candidates, ["source"], [ranking_score.desc(), "neighbour_id"], k + 1
    )
    heavy_neighbours = stage(
        heavy_neighbours.withColumnRenamed("source", "heavy_bits"), "heavy-neighbours"
    )
    return (
        lookup_join(
            baskets.items, heavy_neighbours, ["heavy_bits"], spread_by=["item_id"]
        )
        .filter("item_id != neighbour_id")
        .selectExpr(
            "item_id",
            "neighbour_id",
            "double(audience) * neighbour_audience AS audiences",
            "users",
        )
    )
