"""Preference segments: users clustered by the distribution of their ratings across channels."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from feedwright.datasets.feedback import get_positive_feedback
from feedwright.datasets.items import build_item_catalog
from feedwright.datatypes import DOUBLE, TEXT, record
from feedwright.operators.joins import lookup_join
from feedwright.operators.ranking import with_rank
from feedwright.sources import Feeds
from feedwright.workspace import new_staging_path, save, stage, stage_and_measure


def build_preference_segments(
    feedback: DataFrame, catalog: DataFrame, location: str, k: int = 8
) -> DataFrame:
    """Return each user's ``top_channel``, ``segment`` and ``distance`` to the segment's centroid.

    The centroids (mean channel shares) are saved to ``location``, one row per segment and channel,
    with the segment's size. Each channel is a separate dimension, with no limit on their number.
    """
    channels = catalog.selectExpr("content_id AS item_id", "channel")
    channel_ratings = stage(
        lookup_join(feedback, channels, ["item_id"], spread_by=["imei"])
        .groupBy("imei", "channel")
        .agg(expr("sum(score) AS rating")),
        "channel-ratings",
    )
    users = stage(_cluster_users(channel_ratings, k), "segments")
    shares = lookup_join(
        channel_ratings, users, ["imei"], spread_by=["channel"]
    ).withColumn("share", expr("rating / total"))
    centroids = save(
        shares.groupBy("segment", "channel")
        .agg(expr("sum(share) AS shares"))
        .join(users.groupBy("segment").agg(expr("count(*) AS size")), "segment")
        .selectExpr("segment", "channel", "shares / size AS mean_share", "size"),
        location,
    )
    # Each channel a user never rated adds its squared mean share to the squared distance.
    # This table has at most k rows, so it can be broadcast.
    squared_norms = centroids.groupBy("segment").agg(
        expr("sum(mean_share * mean_share) AS all_squares")
    )
    return (
        lookup_join(shares, centroids, ["segment", "channel"], spread_by=["imei"])
        .groupBy("imei", "segment")
        .agg(
            expr("min(struct(-rating, channel)).channel AS top_channel"),
            expr("sum(pow(share - mean_share, 2)) AS rated_part"),
            expr("sum(mean_share * mean_share) AS rated_squares"),
        )
        .join(broadcast(squared_norms), "segment")
        .withColumn("unrated_part", expr("greatest(all_squares - rated_squares, 0)"))
        .selectExpr(
            "imei",
            "top_channel",
            "segment",
            "sqrt(rated_part + unrated_part) AS distance",
        )
    )


def user_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each user to one of eight k-means segments by channel share, for targeting.

    The centroids are saved to ``model_dir``, which defaults to a shared staging path.
    """
    feeds = Feeds(spark, data_dir)
    location = model_dir or new_staging_path(spark, "segment-means")
    catalog = build_item_catalog(feeds.read("item_info"))
    return build_preference_segments(get_positive_feedback(feeds), catalog, location)


def _cluster_users(channel_ratings: DataFrame, k: int) -> DataFrame:
    """Return each ``imei`` with its ``total`` rating and its k-means ``segment``."""
    ranked_channels = with_rank(
        channel_ratings.select("channel").distinct(), [], ["channel"]
    )
    channel_index, n_channels = stage_and_measure(
        ranked_channels, "channels", "count(*)"
    )
    users = (
        lookup_join(channel_ratings, channel_index, ["channel"], spread_by=["imei"])
        .groupBy("imei")
        .agg(
            expr("sum(rating) AS total"),
            expr(
                "sort_array(collect_list(struct(int(rank - 1) AS axis, rating))) AS rated"
            ),
        )
    )
    if not n_channels:
        return users.selectExpr("imei", "total", "0 AS segment")
    # No SQL function builds a sparse vector, so write its struct and read it back as a VectorUDT.
    sparse_vector = f"""struct(
        0Y AS type, {n_channels} AS size, rated.axis AS indices,
        transform(rated.rating, rating -> rating / total) AS values
    )"""
    spark = channel_ratings.sparkSession
    location = new_staging_path(channel_ratings.sparkSession, "tastes")
    save(users.selectExpr("imei", "total", f"{sparse_vector} AS features"), location)
    schema = record(imei=TEXT, total=DOUBLE, features=VectorUDT())
    user_vectors = spark.read.schema(schema).parquet(location)
    # The default block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=k, maxIter=50, tol=1e-3, seed=0, solver="row", predictionCol="segment"
    )
    return kmeans.fit(user_vectors).transform(user_vectors).drop("features")
