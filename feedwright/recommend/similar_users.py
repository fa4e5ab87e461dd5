"""Set similarity self-join that finds pairs of users with similar sets of rated items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, coalesce, col, desc, explode, expr, greatest

from feedwright.datasets.feedback import get_positive_feedback, materialize_ratings
from feedwright.operators.hints import repartition_by_keys
from feedwright.operators.joins import hash_bucket, lookup_join, with_group_totals
from feedwright.operators.ranking import with_rank
from feedwright.sources import Feeds
from feedwright.workspace import stage

# Floating-point tolerance, so a product such as 0.3 * 10 is not rounded up past its exact value.
_EPSILON = 1e-9


def similar_user_pairs(
    ratings: DataFrame, min_jaccard: float = 0.3, min_items: int = 5
) -> DataFrame:
    """Return all user pairs with a Jaccard similarity of at least ``min_jaccard``.

    Both users need at least ``min_items`` items. Identical item sets are deduplicated before the
    search. Sets are compared only if they share a signature built from two of their rarer items, so
    a few popular items alone never produce a candidate. The signature scheme has no false
    negatives. Stage ``ratings`` first.
    """
    if 2 * min_items * min_jaccard / (1 + min_jaccard) <= 2 + _EPSILON:
        raise ValueError(
            "min_jaccard and min_items must demand at least three common items"
        )
    users = _with_representatives(ratings, min_items)
    representatives = users.filter("imei = stand_in")
    candidates = candidate_pairs(ratings, representatives, min_jaccard, min_items)
    overlaps = exact_overlaps(stage(candidates, "candidates"), ratings)
    similar_sets = overlaps.filter(col("jaccard") >= min_jaccard)
    duplicates = stage(
        users.filter("copies > 1").select("imei", "stand_in", "size"), "copies"
    )
    identical_sets = duplicates.filter("imei = stand_in").selectExpr(
        "imei", "imei", "size", "1d"
    )
    return _expand_representative_pairs(similar_sets.union(identical_sets), duplicates)


def candidate_pairs(
    ratings: DataFrame, users: DataFrame, min_jaccard: float, min_items: int
) -> DataFrame:
    """Pair each user with every potentially similar ``other`` whose item set is at least as large.

    A user's ``size`` determines the minimum overlap with any similar user. The bound is tighter for
    the smaller set of a pair, so its signatures can omit more of its popular items.
    """
    popularity_aggs = [expr("count(*) AS audience")]
    with_popularity = with_group_totals(
        ratings, ["item_id"], popularity_aggs, spread_by=["imei"]
    )
    ranked = with_rank(
        with_popularity.filter("audience > 1"), ["imei"], [desc("audience"), "item_id"]
    )
    set_sizes = users.select("imei", "size")
    with_sizes = stage(
        lookup_join(
            ranked, set_sizes, ["imei"], spread_by=["item_id"], sized_like=ratings
        ),
        "ranked",
    )
    size = col("size")
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    probe_signatures = stage(
        _build_signatures(with_sizes, 2 * size * overlap_ratio), "signatures"
    )
    index_signatures = _build_signatures(
        with_sizes, greatest(size * min_jaccard, (size + min_items) * overlap_ratio)
    )
    index_signatures = stage(
        index_signatures.toDF("signature", "other", "other_size"), "signatures"
    )
    return (
        lookup_join(
            probe_signatures, index_signatures, ["signature"], spread_by=["imei"]
        )
        .filter("size < other_size OR (size = other_size AND imei < other)")
        .filter(expr("size / other_size") >= min_jaccard)
        .drop("signature")
        .distinct()
    )


def exact_overlaps(candidates: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute ``common_items`` and ``jaccard`` for each candidate pair that shares an item.

    ``candidates`` has ``imei``, ``other``, ``size`` and ``other_size``. The items of ``imei`` are
    looked up among those of ``other``, so ``imei`` should have the smaller set.
    """
    user_items = ratings.select("imei", "item_id")
    probes = lookup_join(candidates, user_items, ["imei"], spread_by=["other"])
    other_items = user_items.withColumnRenamed("imei", "other")
    return (
        lookup_join(
            probes, other_items, ["other", "item_id"], "left_semi", spread_by=["imei"]
        )
        .groupBy("imei", "other", "size", "other_size")
        .agg(expr("count(*) AS common_items"))
        .withColumn(
            "jaccard", expr("common_items / (size + other_size - common_items)")
        )
        .select("imei", "other", "common_items", "jaccard")
    )


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users with five or more ratings each and a Jaccard similarity of 0.3 or more.

    Items rated by only one user of a pair are recommendation candidates for the other.
    """
    return similar_user_pairs(
        materialize_ratings(get_positive_feedback(Feeds(spark, data_dir)))
    )


def _with_representatives(ratings: DataFrame, min_items: int) -> DataFrame:
    """Return each user's set ``size``, representative (``stand_in``) and identical set count."""
    users = (
        ratings.groupBy("imei")
        .agg(
            expr("count(*) AS size"),
            expr(
                "array(bit_xor(xxhash64(item_id)), bit_xor(xxhash64(1, item_id))) AS set_hash"
            ),
        )
        .filter(col("size") >= min_items)
    )
    duplicate_aggs = [expr("min(imei) AS stand_in"), expr("count(*) AS copies")]
    return with_group_totals(
        stage(users, "user-sets"), ["set_hash"], duplicate_aggs, spread_by=["imei"]
    )


def _build_signatures(ranked_items: DataFrame, min_overlap: Column) -> DataFrame:
    """Build item-pair signatures so that users who reach their ``min_overlap`` share at least one.

    Items have a ``rank`` by popularity. Prefix filtering drops the most popular ones while keeping
    a quarter of the overlap, and at least two common items. The rest are hashed into fewer buckets
    than that, so two common items must fall in the same bucket. The pairs within each bucket are
    the signatures, a few per rating. Bucket counts are powers of two, so one user's buckets nest
    within the other's.
    """
    return (
        ranked_items.withColumn("overlap", ceil(min_overlap - _EPSILON))
        .withColumn("remaining", expr("greatest(2, overlap div 4 + 1)"))
        .filter("rank > overlap - remaining")
        .withColumn("groups", expr("shiftleft(1L, length(bin(remaining - 1)) - 1)"))
        .groupBy("imei", "size", hash_bucket(["item_id"], col("groups")).alias("group"))
        .agg(expr("collect_list(item_id) AS items"))
        .withColumn("one", explode("items"))
        .withColumn("other", explode("items"))
        .filter("one < other")
        .selectExpr("xxhash64(one, other) AS signature", "imei", "size")
    )


def _expand_representative_pairs(pairs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Expand pairs of representatives into all pairs of the users they represent."""
    for join_key, other_key in (("imei", "other"), ("other", "imei")):
        members = duplicates.selectExpr(f"stand_in AS {join_key}", "imei AS member")
        repartitioned = repartition_by_keys(pairs, "imei", "other")
        pairs = (
            lookup_join(
                repartitioned, members, [join_key], "left", spread_by=[other_key]
            )
            .withColumn(join_key, coalesce("member", join_key))
            .drop("member")
        )
    return pairs.filter("jaccard < 1 OR imei < other").selectExpr(
        "least(imei, other) AS imei_a",
        "greatest(imei, other) AS imei_b",
        "common_items",
        "jaccard",
    )
