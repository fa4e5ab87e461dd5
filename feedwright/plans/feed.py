"""Job that publishes each user's daily feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, concat_ws, desc, expr, isnull, lit, when

from feedwright import rules
from feedwright.datasets.feedback import (
    get_daily_user_devices,
    scored_events,
    deduplicate_scored_events,
)
from feedwright.datasets.items import (
    select_item_attributes,
    build_item_catalog,
    get_tag_sets,
    with_item_attributes,
)
from feedwright.datasets.snapshots import build_item_snapshots
from feedwright.days import Day, day_end_ms, parse_day
from feedwright.functions.numbers import rounded_score_desc, is_nonzero_number
from feedwright.models.clicks import (
    examples_from_interactions,
    select_interactions,
    train_click_model,
)
from feedwright.models.effects import EffectModel
from feedwright.operators.hints import repartition_by_keys
from feedwright.operators.ranking import first_row_per_key, top_k
from feedwright.plans.progress import ProgressTracker
from feedwright.recommend.by_tags import recommend_by_tags
from feedwright.recommend.lists import first_k_unseen, union_recommendations
from feedwright.recommend.neighbours import find_nearest_items, recommend_by_neighbours
from feedwright.recommend.popularity import with_hot_value
from feedwright.sinks import Warehouse
from feedwright.sources import Feeds
from feedwright.workspace import stage

logger = logging.getLogger(__name__)

FEED_LENGTH = 20


def write_feed(
    feeds: Feeds,
    warehouse: Warehouse,
    job_date: Day,
    model: EffectModel | None = None,
    length: int = FEED_LENGTH,
) -> int:
    """Rebuild the job date's ``feed`` partition for all users seen by then; return the row count.

    Popularity, tag and neighbour candidates are ranked by predicted click probability in the top
    position. If ``model`` is omitted, one is trained on the log to date and saved to the warehouse.

    Uses only data that had arrived by the end of the job date. The log is read only for days that
    ``store_history`` has not yet stored.
    """
    day = parse_day(job_date)
    now_ms = day_end_ms(day)
    days = store_history(feeds, warehouse, day)
    if model is None:
        catalog = build_item_catalog(
            feeds.read("item_info").filter(col("stat_date") <= day)
        )
        examples = examples_from_interactions(
            warehouse.day_table("feed_touches").read(days), catalog
        )
        location = warehouse.new_model_location("clicks")
        model = train_click_model(stage(examples, "exposures"), now_ms, location)

    # Feedback on invalid IDs is ignored, so those items would never be marked as seen.
    valid_items = build_item_snapshots(feeds, day).filter(
        is_nonzero_number(col("content_id"))
    )
    items = stage(valid_items.drop("stat_date"), "items")
    events = (
        warehouse.day_table("feed_feedback").read(days).filter(col("time") < now_ms)
    )
    feedback = stage(deduplicate_scored_events(events), "feedback")
    users = stage(
        _get_latest_installs(warehouse.day_table("feed_installs").read(days)), "users"
    )
    candidates = generate_feed_candidates(users, feedback, items, now_ms, length)
    candidates_with_device = stage(candidates.join(users, "imei"), "candidates")
    exposures = candidates_with_device.selectExpr(
        "*", "item_id AS content_id", "'1' AS position_text", "string(NULL) AS algo_v"
    ).drop("item_id")
    features = stage(
        with_item_attributes(exposures, stage(select_item_attributes(items), "traits")),
        "offers",
    )
    predictions = model.predict(features, ["imei", "content_id"])
    scored = predictions.withColumnRenamed("content_id", "item_id")
    feed = top_k(
        scored, ["imei"], [rounded_score_desc("prediction"), "item_id"], length
    ).withColumns({"click_probability": col("prediction"), "stat_date": lit(day)})
    row_count = warehouse.day_table("feed").replace_days(feed, day)
    logger.info(
        "published %d feed entries for %d, ranked by %s", row_count, day, model.location
    )
    return row_count


def store_history(feeds: Feeds, warehouse: Warehouse, last_day: int) -> list[int]:
    """Extract the feed's inputs from the log into three narrow, date-partitioned tables.

    A day is processed when it is new or has gained rows. Its events keep the scores in effect at
    processing time. Returns all logged days up to and including ``last_day``.
    """
    row_counts = {
        day: count for day, count in feeds.logged_rows().items() if day <= last_day
    }
    progress = ProgressTracker(warehouse, "feed")
    pending_days = progress.pending("history", row_counts)
    log = feeds.log(pending_days)
    extracts = {
        "feed_touches": select_interactions(log),
        "feed_feedback": scored_events(log, feeds.read("event_scores")),
        "feed_installs": get_daily_user_devices(log),
    }
    for name, df in extracts.items():
        warehouse.day_table(name).create_if_absent()
        if pending_days:
            warehouse.day_table(name).replace_days(df, pending_days)
    if pending_days:
        progress.finish("history", {day: row_counts[day] for day in pending_days})
    return sorted(row_counts)


def generate_feed_candidates(
    users: DataFrame, feedback: DataFrame, items: DataFrame, now_ms: int, k: int
) -> DataFrame:
    """Return up to ``k`` candidate items per user and source, labelled with their ``sources``.

    Excludes items the user gave any feedback on, including dislikes. Items with only an exposure
    stay eligible, since most are scrolled past unseen. Cold-start users get popular items.
    """
    positive_feedback = feedback.filter("score > 0")
    rating = expr("sum(score) FILTER (WHERE score > 0) AS rating")
    seen = stage(feedback.groupBy("imei", "item_id").agg(rating), "ratings")
    ratings = seen.filter("rating IS NOT NULL")
    scored_items = stage(
        with_hot_value(get_tag_sets(items), positive_feedback, now_ms), "hot-values"
    )
    popularity = scored_items.selectExpr("content_id AS item_id", "hot_value")
    user_history = seen.unionByName(users.select("imei"), allowMissingColumns=True)
    sources = {
        "hot": first_k_unseen(
            popularity, [rounded_score_desc("hot_value"), "item_id"], user_history, k
        ),
        "neighbours": recommend_by_neighbours(
            ratings, find_nearest_items(ratings), k, permitted=items
        ),
        "tags": recommend_by_tags(ratings, scored_items, k),
    }
    source_labels = (when(bool_or(col("method") == name), name) for name in sources)
    exclusions = seen.selectExpr("string(NULL) AS method", "imei", "item_id")
    return (
        repartition_by_keys(
            union_recommendations(sources).drop("rank").unionByName(exclusions), "imei"
        )
        .groupBy("imei", "item_id")
        .agg(
            concat_ws(",", *source_labels).alias("sources"),
            expr("any(method IS NULL) AS seen"),
        )
        .filter("NOT seen")
        .drop("seen")
    )


def ranked_feed(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Run the feed job for one date and return each user's ranked recommendations.

    ``sources`` lists the recommenders that generated each item as a candidate.
    """
    warehouse = Warehouse.scratch(spark)
    write_feed(Feeds(spark, data_dir), warehouse, job_date)
    return warehouse.day_table("feed").read()


def _get_latest_installs(installs: DataFrame) -> DataFrame:
    """Return each hardware ID's latest install ID, which the click model uses as its user key."""
    order = [isnull("device"), desc("stat_hour"), "device"]
    return first_row_per_key(installs, ["imei"], order).select("imei", "device")
