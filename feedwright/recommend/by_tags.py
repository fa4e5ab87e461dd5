"""User tag profiles, tag-based recommendations and item similarity by tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, explode, expr

from feedwright import rules
from feedwright.datasets.feedback import (
    get_positive_feedback,
    build_rating_matrix,
    materialize_ratings,
)
from feedwright.datasets.items import get_listed_items, get_tag_sets
from feedwright.days import Day, day_end_ms
from feedwright.functions.numbers import rounded_score_desc
from feedwright.operators.hints import repartition_by_keys
from feedwright.operators.joins import lookup_join
from feedwright.operators.ranking import top_k
from feedwright.recommend.lists import top_k_unseen
from feedwright.recommend.popularity import with_hot_value
from feedwright.sources import Feeds
from feedwright.workspace import stage

HOT_LIST_LENGTH = 50

# Number of random permutations of each tag list whose prefixes are used as LSH bucket keys.
TAG_ORDERS = 32


def build_tag_profiles(
    ratings: DataFrame, tagged_items: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` tags by total rating; ``weight`` is normalized over all tags."""
    item_tags = tagged_items.selectExpr("content_id AS item_id", "tag_ids")
    user_ratings = ratings.select("imei", "item_id", "rating")
    affinities = stage(
        repartition_by_keys(
            lookup_join(user_ratings, item_tags, ["item_id"], spread_by=["imei"]),
            "imei",
        )
        .withColumn("tag_id", explode("tag_ids"))
        .groupBy("imei", "tag_id")
        .agg(expr("sum(rating) AS affinity")),
        "affinities",
    )
    user_totals = affinities.groupBy("imei").agg(expr("sum(affinity) AS overall"))
    top_tags = top_k(
        affinities, ["imei"], [rounded_score_desc("affinity"), "tag_id"], k
    )
    return top_tags.join(user_totals, "imei").selectExpr(
        "imei", "tag_id", "rank", "affinity", "affinity / overall AS weight"
    )


def recommend_by_tags(
    ratings: DataFrame, eligible_items: DataFrame, k: int = 20
) -> DataFrame:
    """Return each user's top ``k`` unseen items from the most popular items under their top tags.

    ``eligible_items`` must have the columns ``content_id``, ``tag_ids`` and ``hot_value``.
    """
    item_tags = eligible_items.selectExpr(
        "content_id AS item_id", "hot_value", "explode(tag_ids) AS tag_id"
    )
    top_items_by_tag = top_k(
        item_tags,
        ["tag_id"],
        [rounded_score_desc("hot_value"), "item_id"],
        HOT_LIST_LENGTH,
    ).selectExpr("tag_id AS key", "item_id", "ln(2 + hot_value) AS appeal")
    profiles = build_tag_profiles(ratings, eligible_items).selectExpr(
        "imei", "tag_id AS key", "weight"
    )
    return top_k_unseen(profiles, top_items_by_tag, ratings, k).drop("sources")


def related_by_tags(tagged_items: DataFrame, k: int = 10) -> DataFrame:
    """Find each item's ``k`` nearest neighbours by the Jaccard similarity of their ``tag_ids``.

    Among items that share a given subset of an item's tags, those with the fewest tags are the most
    similar. Each subset therefore keeps only its ``k + 1`` smallest members as candidates, which
    bounds the comparisons even for popular tags. The subsets searched are the single tags and the
    prefixes of the tag list under several hash orderings, which similar lists tend to share (an LSH
    forest; Bawa, Condie and Ganesan, 2005). The search is approximate, but similarities are exact.
    """
    tag_sets = stage(tagged_items.select("content_id", "tag_ids"), "tag-sets")
    # A long tag list has hundreds of subsets, so join the tags only after deduplicating the pairs.
    # These tables compress so well that Spark would underestimate their size and broadcast them.
    subset_members = stage(
        _tag_subsets(repartition_by_keys(tag_sets, "content_id")), "subset-members"
    )
    subset_candidates = (
        top_k(subset_members, ["subset"], ["size", "content_id"], k + 1)
        .groupBy("subset")
        .agg(expr("collect_list(content_id) AS leaders"))
        .filter("size(leaders) > 1")
    )
    matches = lookup_join(
        subset_members,
        subset_candidates,
        ["subset"],
        spread_by=["content_id"],
        broadcast=False,
    )
    pairs = stage(
        repartition_by_keys(matches, "content_id")
        .groupBy("content_id")
        .agg(expr("array_distinct(flatten(collect_list(leaders))) AS leaders"))
        .selectExpr("content_id", "explode(leaders) AS related_id")
        .filter("related_id != content_id"),
        "related-pairs",
    )
    related_tags = tag_sets.toDF("related_id", "related_tags")
    tagged_pairs = lookup_join(
        pairs, related_tags, ["related_id"], spread_by=["content_id"], broadcast=False
    )
    scored_pairs = (
        tagged_pairs.join(tag_sets.hint("shuffle_hash"), "content_id")
        .withColumn("overlap", expr("size(array_intersect(tag_ids, related_tags))"))
        .withColumn(
            "jaccard", expr("overlap / (size(tag_ids) + size(related_tags) - overlap)")
        )
    )
    nearest = top_k(scored_pairs, ["content_id"], [desc("jaccard"), "related_id"], k)
    return nearest.select("content_id", "related_id", "rank", "jaccard")


def user_tag_profile(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Return up to ten tags per user, ranked by the user's total rating of items with each tag."""
    feeds = Feeds(spark, data_dir)
    ratings = build_rating_matrix(get_positive_feedback(feeds))
    return build_tag_profiles(ratings, get_tag_sets(get_listed_items(feeds, job_date)))


def tag_based_recommendations(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Recommend up to twenty popular, unrated items per user based on their tag profile.

    This needs no rating overlap with other users, so it also covers users with niche interests.
    """
    feeds = Feeds(spark, data_dir)
    feedback = stage(get_positive_feedback(feeds), "feedback")
    scored_items = with_hot_value(
        get_tag_sets(get_listed_items(feeds, job_date)), feedback, day_end_ms(job_date)
    )
    return recommend_by_tags(
        materialize_ratings(feedback), stage(scored_items, "hot-values")
    )


def approx_related_by_tags(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """For each listed item, find up to ten other listed items with the most similar tags.

    Tags are available at release, so this also works for cold-start items.
    """
    return related_by_tags(
        get_tag_sets(get_listed_items(Feeds(spark, data_dir), job_date))
    )


def _tag_subsets(tagged_items: DataFrame) -> DataFrame:
    """Explode each item into one row per searched tag subset, hashed into the ``subset`` column."""
    permutations = f"""transform(sequence(1, {TAG_ORDERS}), seed ->
        sort_array(transform(tag_ids, id -> struct(xxhash64(seed, id), id AS id))).id)"""
    # Prefix lengths grow geometrically (1, 2, 3, 4, 6, 8, 11, 16, ...) up to the full list.
    steps = "sequence(0, ceil(2 * log2(size(tag_ids))))"
    prefix_lengths = f"transform({steps}, n -> int(round(pow(2, n / 2))))"
    prefixes = f"""flatten(transform({permutations}, ordered ->
        transform({prefix_lengths}, length -> xxhash64(sort_array(slice(ordered, 1, length))))))"""
    subsets = f"array_union(transform(tag_ids, id -> xxhash64(id)), {prefixes})"
    return tagged_items.filter("size(tag_ids) > 0").selectExpr(
        "content_id", "size(tag_ids) AS size", f"explode({subsets}) AS subset"
    )
