"""Tests for the trained models: data leakage, persistence and evaluation metrics."""

import numpy as np
import pandas as pd
import pytest

from feedwright.datasets.items import build_item_catalog
from feedwright.days import HOUR_MS
from feedwright.models.clicks import (
    build_click_examples,
    click_metrics,
    train_click_model,
)
from feedwright.models.effects import EffectModel
from feedwright.models.segments import build_preference_segments
from tests.compare import assert_rows
from tests.guarantees import area_under_roc, log_loss
from tests.tables import CLICK_EVENT, EXPOSURE_EVENT, NOON_MS, event


def test_saved_model_recovers_effects_and_predicts_mean_for_unseen_values(
    spark, frame, tmp_path
):
    means = {"short": 1.0, "long": 5.0, None: 9.0}
    rows = [
        (row_id, page, mean) for row_id in range(200) for page, mean in means.items()
    ]
    EffectModel.fit(
        frame("id int, page string, label double", rows),
        {"page": ["page"]},
        str(tmp_path),
        family="gaussian",
        row_key=["id"],
        prior_rows=1,
    )
    test_df = frame("id int, page string", enumerate([*means, "new"]))
    predictions_df = (
        EffectModel.load(spark, str(tmp_path)).predict(test_df, ["id"]).drop("id")
    )
    assert dict(predictions_df.collect()) == pytest.approx(
        {**means, "new": 5.0}, abs=0.05
    )


def test_clicks_after_cutoff_do_not_leak_into_model(feeds_of, tmp_path):
    exposures = [
        (f"d{n % 7}", str(n % 5 + 1), NOON_MS - 1 - n // 10 * HOUR_MS)
        for n in range(120)
    ]
    history = [event(EXPOSURE_EVENT, *exposure) for exposure in exposures]
    history += [event(CLICK_EVENT, *exposure) for exposure in exposures[10::3]]
    future_clicks = [
        event(CLICK_EVENT, device, content, NOON_MS)
        for device, content, _ in exposures[:10]
    ]

    def train(log, name):
        feeds = feeds_of(action_log=log)
        examples_df = build_click_examples(
            feeds.log(), build_item_catalog(feeds.read("item_info"))
        )
        model = train_click_model(examples_df, NOON_MS, str(tmp_path / name))
        return [model.intercept, *model.weights]

    assert train(history + future_clicks, "with") == pytest.approx(
        train(history, "without")
    )


def test_click_metrics_match_reference_implementations(frame):
    rng = np.random.default_rng(0)
    probability = pd.Series(rng.integers(1, 100, 500) / 100)
    clicked = rng.random(500) < probability
    metrics = click_metrics(
        frame("clicked boolean, probability double", zip(clicked, probability))
    )
    expected = (
        500,
        area_under_roc(clicked, probability),
        log_loss(clicked, probability),
    )
    assert tuple(metrics) == pytest.approx(expected)


def test_rare_channels_keep_separate_dimensions_at_high_cardinality(
    spark, frame, tmp_path
):
    channels = [f"c{i}" for i in range(308)]
    catalog_df = frame("content_id string, channel string", zip(channels, channels))
    scores = [
        (f"u{user}", channel, 0.01) for user in range(80) for channel in channels[8:]
    ]
    scores += [(f"u{user}", channels[user % 8], 97.0) for user in range(80)]
    feedback_df = frame("imei string, item_id string, score double", scores)
    location = str(tmp_path / "means")
    segments = build_preference_segments(feedback_df, catalog_df, location).toPandas()

    assert segments.segment.nunique() == 8 and segments.distance.max() < 1e-6
    centroids_df = (
        spark.read.parquet(location).where("mean_share > 0.5").drop("segment")
    )
    assert_rows(centroids_df, [(channel, 0.97, 10) for channel in channels[:8]])
