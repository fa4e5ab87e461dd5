"""Stay (dwell) time prediction, so that ranking can favour time spent over clicks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, ln

from feedwright import rules
from feedwright.datasets.events import timed_actions
from feedwright.datasets.items import build_item_catalog, with_item_attributes
from feedwright.days import Day, day_start_ms
from feedwright.functions.numbers import parse_integer
from feedwright.models.effects import EffectModel
from feedwright.operators.ranking import first_row_per_key
from feedwright.sources import Feeds
from feedwright.workspace import new_staging_path, stage

logger = logging.getLogger(__name__)

FEATURES = {
    "page": ["page_name", "type"],
    "author": ["author_id"],
    "content": ["content_id"],
    "device": ["device"],
    "format_taste": ["device", "type"],
}

_STAY_KEY = ("device", "content_id", "time")


def build_stay_examples(event_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return deduplicated stay events with their features and log duration as the ``label``."""
    durations = (
        timed_actions(event_log, [rules.STAY_EVENT])
        .select(
            *_STAY_KEY,
            "page_name",
            parse_integer(col("duration_text")).alias("duration"),
        )
        .filter("duration > 0")
    )
    stays = first_row_per_key(durations, _STAY_KEY, [desc("duration"), "page_name"])
    return with_item_attributes(stays.withColumn("label", ln("duration")), catalog)


def train_stay_model(examples: DataFrame, cutoff_ms: int, location: str) -> EffectModel:
    """Train on the staged ``examples`` before ``cutoff_ms``."""
    train_df = examples.filter(col("time") < cutoff_ms)
    return EffectModel.fit(
        train_df, FEATURES, location, family="gaussian", row_key=_STAY_KEY, prior_rows=5
    )


def stay_time_model(
    spark: SparkSession,
    data_dir: str,
    holdout_date: Day = rules.DEFAULT_HOLDOUT_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on stay events before ``holdout_date`` and predict the log duration of the rest.

    The model is saved to ``model_dir``, which defaults to a shared staging path, and reloaded for
    scoring. The holdout RMSE is logged.
    """
    feeds = Feeds(spark, data_dir)
    holdout_ms = day_start_ms(holdout_date)
    examples = stage(
        build_stay_examples(feeds.log(), build_item_catalog(feeds.read("item_info"))),
        "stays",
    )
    location = model_dir or new_staging_path(spark, "stay-model")
    train_stay_model(examples, holdout_ms, location)

    holdout_df = examples.filter(col("time") >= holdout_ms)
    predictions = EffectModel.load(spark, location).predict(holdout_df, _STAY_KEY)
    scored = stage(
        predictions.selectExpr(
            "device",
            "content_id",
            "time AS event_time",
            "label AS log_duration",
            "prediction",
        ),
        "stay-predictions",
    )
    (rmse,) = scored.selectExpr("sqrt(avg(pow(prediction - log_duration, 2)))").first()
    logger.info(
        "stay model saved to %s; held-out root mean squared error: %s", location, rmse
    )
    return scored
