"""Predict the click probability of an exposure."""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedwright import rules
from feedwright.behaviour.responses import label_exposure_responses
from feedwright.datasets.events import timed_actions
from feedwright.datasets.items import (
    select_item_attributes,
    build_item_catalog,
    with_item_attributes,
)
from feedwright.days import Day, day_start_ms
from feedwright.models.effects import EffectModel
from feedwright.sources import Feeds
from feedwright.workspace import new_staging_path, stage

logger = logging.getLogger(__name__)

FEATURES = {
    "slot": ["position_text"],
    "recommender": ["algo_v"],
    "author": ["author_id"],
    "content": ["content_id"],
    "device": ["device"],
    "channel_taste": ["device", "channel"],
    "format_taste": ["device", "type"],
}

_EXPOSURE_KEY = ("device", "content_id", "time")
_CONTEXT_COLUMNS = ("position_text", "algo_v")
_SCORE_BINS = 10_000


class ClickMetrics(NamedTuple):
    """Exposure count, ROC AUC and log loss for click predictions. Undefined metrics are NaN."""

    exposures: int
    area_under_roc: float
    log_loss: float


def select_interactions(log: DataFrame) -> DataFrame:
    """Select exposure and click events, keeping only the columns needed to build examples."""
    actions = timed_actions(log, rules.EXPOSURES_AND_CLICKS)
    return actions.select(*_EXPOSURE_KEY, "is_click", *_CONTEXT_COLUMNS, "stat_date")


def build_click_examples(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each distinct exposure with its features and attributed ``click_time``, if any."""
    return examples_from_interactions(select_interactions(log), catalog)


def examples_from_interactions(
    interactions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Like ``build_click_examples``, but takes previously stored ``select_interactions`` output."""
    labelled_exposures = label_exposure_responses(
        interactions.drop("stat_date"), copies_by=_CONTEXT_COLUMNS
    )
    exposures = stage(
        labelled_exposures.select(*_EXPOSURE_KEY, *_CONTEXT_COLUMNS, "click_time"),
        "answered",
    )
    return with_item_attributes(
        exposures, stage(select_item_attributes(catalog), "traits")
    )


def train_click_model(
    examples: DataFrame, cutoff_ms: int, model_path: str
) -> EffectModel:
    """Train on staged ``examples`` as of ``cutoff_ms``, ignoring later exposures and clicks."""
    label = expr(f"if(click_time < {cutoff_ms:d}, 1d, 0d)")
    train_examples = examples.filter(col("time") < cutoff_ms).withColumn("label", label)
    return EffectModel.fit(
        train_examples,
        FEATURES,
        model_path,
        family="binomial",
        row_key=_EXPOSURE_KEY,
        prior_rows=20,
        subject="device",
    )


def click_metrics(scored: DataFrame) -> ClickMetrics:
    """Evaluate ``probability`` against ``clicked``. ROC AUC uses a fixed number of score bins."""
    bins = (
        scored.groupBy(expr(f"floor(probability * {_SCORE_BINS}) AS bin"))
        .agg(
            expr("count_if(clicked) AS clicked"),
            expr("count_if(NOT clicked) AS ignored"),
            expr("-sum(ln(if(clicked, probability, 1 - probability))) AS loss"),
        )
        .collect()
    )
    positives = negatives = concordant_pairs = 0
    for row in sorted(bins):
        concordant_pairs += row.clicked * (negatives + row.ignored / 2)
        positives += row.clicked
        negatives += row.ignored
    return ClickMetrics(
        exposures=positives + negatives,
        area_under_roc=(
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else math.nan
        ),
        log_loss=(
            sum(row.loss for row in bins) / (positives + negatives)
            if bins
            else math.nan
        ),
    )


def click_model(
    spark: SparkSession,
    data_dir: str,
    holdout_date: Day = rules.DEFAULT_HOLDOUT_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Train the click model on data before ``holdout_date`` and score exposures from then on.

    The model is saved to ``model_dir`` (by default under the shared staging directory) and reloaded
    for scoring. Holdout ROC AUC and log loss are logged.
    """
    feeds = Feeds(spark, data_dir)
    holdout_ms = day_start_ms(holdout_date)
    examples = stage(
        build_click_examples(feeds.log(), build_item_catalog(feeds.read("item_info"))),
        "exposures",
    )
    model_path = model_dir or new_staging_path(spark, "click-model")
    train_click_model(examples, holdout_ms, model_path)

    holdout_examples = examples.filter(col("time") >= holdout_ms)
    predictions = EffectModel.load(spark, model_path).predict(
        holdout_examples, _EXPOSURE_KEY
    )
    scored = stage(
        predictions.selectExpr(
            "device",
            "content_id",
            "time AS exposure_time",
            "click_time IS NOT NULL AS clicked",
            "prediction AS probability",
        ),
        "click-scores",
    )
    logger.info(
        "click model saved to %s; held out: %s", model_path, click_metrics(scored)
    )
    return scored
