"""Attribute clicks to exposures, and label exposures with their subsequent clicks.

Exposures and clicks are sorted together instead of joined, so the row count stays linear when one
device repeatedly sees and clicks the same item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lag, last, least, lit

from feedwright import rules
from feedwright.datasets.events import timed_actions
from feedwright.operators.timeline import assign_time_slices
from feedwright.reports.measures import sum_counts
from feedwright.sources import Feeds

_PAIR_BUCKET_KEYS = ("device", "content_id", "slice")


def attribute_clicks(
    log: DataFrame, window_ms: int = rules.CLICK_WINDOW_MS
) -> DataFrame:
    """Attribute each distinct click to the latest exposure in the preceding ``window_ms``, if any.

    Ties between simultaneous exposures go to the lowest ``algo_v``. Deduplication needs no extra
    shuffle: duplicate exposures do not affect the result, and a duplicate click sorts directly
    after its original.
    """
    interactions = (
        timed_actions(log, rules.EXPOSURES_AND_CLICKS)
        .withColumn("algo_v", expr("if(is_click, '', algo_v)"))
        .select("device", "content_id", "time", "is_click", "algo_v")
    )
    pair_window = Window.partitionBy(*_PAIR_BUCKET_KEYS).orderBy(
        "time", "is_click", desc("algo_v")
    )
    running_window = pair_window.rowsBetween(Window.unboundedPreceding, 0)
    latest_exposure = last(
        expr("if(is_click, NULL, struct(time, algo_v))"), ignorenulls=True
    )
    lookback_cols = {
        "latest": latest_exposure.over(running_window),
        "follows_click": lag("is_click", default=False).over(pair_window),
        "previous_time": lag("time").over(pair_window),
    }
    return (
        assign_time_slices(interactions, look_back_ms=window_ms)
        .filter("NOT (is_click AND is_copy)")
        # Repartition explicitly to avoid shuffling the struct that ``latest_exposure`` reads.
        .repartition(*_PAIR_BUCKET_KEYS)
        .withColumns(lookback_cols)
        .filter("is_click AND NOT (follows_click AND previous_time = time)")
        .withColumn(
            "credited", expr(f"if(time - latest.time <= {window_ms:d}, latest, NULL)")
        )
        .selectExpr(
            "device",
            "content_id",
            "time AS click_time",
            "credited.time AS exposure_time",
            "time - credited.time AS delay_ms",
            "credited.algo_v",
        )
    )


def label_exposure_responses(
    interactions: DataFrame,
    window_ms: int = rules.CLICK_WINDOW_MS,
    copies_by: Sequence[str] = (),
) -> DataFrame:
    """Label each exposure in ``interactions`` with the next click within ``window_ms``, if any.

    ``interactions`` has one row per ``device``, ``content_id``, ``time`` and ``is_click``. The result
    adds the first ``click_time`` at or after the exposure, ``is_latest`` (that click came before
    the pair's next exposure) and the time ``slice``. If ``copies_by`` is given, the input may
    contain duplicates, and the first row ordered by those columns is kept.
    """
    lookahead_window = (
        Window.partitionBy(*_PAIR_BUCKET_KEYS)
        .orderBy(desc("time"), desc("is_click"), *copies_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lookahead_cols = {
        "next_click": F.min(expr("if(is_click, time, NULL)")).over(lookahead_window),
        "next_exposure": F.min(expr("if(is_click, NULL, time)")).over(lookahead_window),
    }
    label_cols = {
        "click_time": expr(f"if(next_click - time <= {window_ms:d}, next_click, NULL)"),
        "is_latest": expr("next_exposure IS NULL OR next_click < next_exposure"),
    }
    return (
        assign_time_slices(interactions, look_ahead_ms=window_ms)
        .withColumns(lookahead_cols)
        .filter("NOT is_click AND NOT is_copy AND NOT next_exposure <=> time")
        .withColumns(label_cols)
        .drop("is_click", "is_copy", *lookahead_cols)
    )


def click_rate_by_repetition(log: DataFrame, max_rank: int = 10) -> DataFrame:
    """Compute the click rate for a device's first, second, ... exposure to an item.

    Ranks are capped at ``max_rank``, which means that many exposures or more. Exposures that reach
    the cap within a time slice are pre-aggregated, so a pair's window processes at most
    ``max_rank`` rows per slice.
    """
    actions = timed_actions(log, rules.EXPOSURES_AND_CLICKS)
    interactions = actions.select("device", "content_id", "time", "is_click").distinct()

    def capped_row_number(*keys: str) -> Column:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("time"))
        return least(row_number, lit(max_rank))

    return (
        label_exposure_responses(interactions)
        .withColumn("nth", capped_row_number(*_PAIR_BUCKET_KEYS))
        .groupBy(*_PAIR_BUCKET_KEYS, "nth")
        .agg(
            expr("min(time) AS time"),
            expr("count(*) AS exposures"),
            expr("count_if(click_time IS NOT NULL AND is_latest) AS clicked"),
        )
        .withColumn("nth", capped_row_number("device", "content_id"))
        .groupBy("nth")
        .agg(*sum_counts("exposures", "clicked"))
        .withColumn("click_rate", expr("clicked / exposures"))
    )


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click with the device's last exposure to that item in the preceding 30 minutes.

    The credited recommender comes from the exposure, not from the click's own label.
    """
    return attribute_clicks(Feeds(spark, data_dir).log())


def exposure_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click rate for the first, second and later exposures of an item on the same device.

    A sharp drop marks the frequency at which showing the item again wastes a slot.
    """
    return click_rate_by_repetition(Feeds(spark, data_dir).log())
