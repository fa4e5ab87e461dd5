"""Engagement funnel for device-item pairs: exposure, click, approval and share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, expr, sort_array, when

from feedwright import rules
from feedwright.datasets.events import timed_actions
from feedwright.days import MINUTE_MS
from feedwright.sources import Feeds

# Funnel stages in order, mapped to their qualifying event types.
STAGES = {
    "shown": rules.EXPOSURE_EVENTS,
    "clicked": (rules.CLICK_EVENT,),
    "approved": rules.APPROVAL_EVENTS,
    "shared": (rules.SHARE_EVENT,),
}

_PAIR_KEYS = ("device", "content_id")
_TIME_BUCKET_MS = 10 * MINUTE_MS


def compute_funnel(log: DataFrame) -> DataFrame:
    """Count device-item pairs that reach each stage in order, by the first exposure's recommender.

    A pair's full history is never collected. Responses (events for stages after the first) are
    pruned to a few per time bucket. Only the earliest exposure matters, so exposures need no
    bucketing and are read separately and shuffled only once.
    """
    event_types = [
        event_type for stage_events in STAGES.values() for event_type in stage_events
    ]
    actions = timed_actions(log, event_types).withColumn("stage", _stage_index())
    exposures = actions.filter("is_exposure").selectExpr(
        *_PAIR_KEYS, "struct(time, algo_v) AS exposure"
    )
    responses = _prune_responses(actions.filter("NOT is_exposure"))
    advance_stage_sql = "(done, next) -> if(next.stage = done AND next.time >= entry_time, done + 1, done)"
    pairs = (
        exposures.unionByName(responses, allowMissingColumns=True)
        .groupBy(*_PAIR_KEYS)
        .agg(
            expr("min(exposure).time AS entry_time"),
            expr("min(exposure).algo_v AS algo_v"),
            expr("sort_array(collect_list(response)) AS responses"),
        )
        .filter("algo_v IS NOT NULL")
        .withColumn("done", expr(f"aggregate(responses, 1, {advance_stage_sql})"))
    )
    stage_counts = (
        expr(f"count_if(done > {index}) AS {name}") for index, name in enumerate(STAGES)
    )
    return pairs.groupBy("algo_v").agg(*stage_counts)


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the device-item pairs that were shown, clicked, approved and shared, per recommender.

    A stage counts only after the previous one, which separates real interest from clickbait.
    """
    return compute_funnel(Feeds(spark, data_dir).log())


def _prune_responses(responses: DataFrame) -> DataFrame:
    """Prune responses to a few per pair and ten-minute bucket without changing the funnel result.

    For each target stage, keep the bucket's latest path to it: the target's last event, the
    previous stage's last event at or before that, and so on. No other path has a later event at any
    step, so this path is valid whenever any path is, regardless of the first exposure time.
    """
    num_stages = len(STAGES)
    # Encode each event as one integer that sorts by offset within the bucket, then by stage.
    encoded_step = expr(f"time % {_TIME_BUCKET_MS} * {num_stages} + stage")
    backtrack_sql = f"(way, step) -> if(step % {num_stages} = goal - size(way), array_append(way, step), way)"
    latest_path_sql = (
        f"goal -> aggregate(steps, CAST(array() AS array<bigint>), {backtrack_sql})"
    )
    time_sql = f"slice * {_TIME_BUCKET_MS} + step div {num_stages}"
    return (
        responses.groupBy(*_PAIR_KEYS, expr(f"time div {_TIME_BUCKET_MS} AS slice"))
        .agg(sort_array(collect_set(encoded_step), asc=False).alias("steps"))
        .withColumn(
            "ways", expr(f"transform(sequence(1, {num_stages - 1}), {latest_path_sql})")
        )
        .withColumn("step", expr("explode(array_distinct(flatten(ways)))"))
        .selectExpr(
            *_PAIR_KEYS,
            f"struct({time_sql} AS time, step % {num_stages} AS stage) AS response",
        )
    )


def _stage_index() -> Column:
    event = col("event")
    return coalesce(
        *(
            when(event.isin(*event_types), i)
            for i, event_types in enumerate(STAGES.values())
        )
    )
