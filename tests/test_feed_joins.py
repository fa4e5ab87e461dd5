"""Feed examples and candidates are processed with as few shuffles as possible."""

import pytest

from feedwright.behaviour.responses import label_exposure_responses
from feedwright.models.effects import EffectModel
from tests.compare import assert_rows, executed_plan


@pytest.mark.usefixtures("without_broadcasts")
def test_subject_features_share_one_join_without_changing_predictions(spark, tmp_path):
    df = spark.range(600).selectExpr(
        "id",
        "nullif(id % 7, 0) AS device",
        "nullif(id % 3, 0) AS type",
        "sqrt(id % 21) AS label",
    )
    features = {"device": ["device"], "taste": ["device", "type"]}

    def fit_and_predict(subject):
        location = str(tmp_path / str(subject))
        options = {"family": "gaussian", "prior_rows": 1}
        train_df = df.filter("id % 7 != 1 AND id % 21 != 2")
        EffectModel.fit(
            train_df, features, location, row_key=["id"], subject=subject, **options
        )
        return (
            EffectModel.load(spark, location)
            .predict(df, ["id"])
            .select("id", "prediction")
        )

    grouped_df = fit_and_predict("device")
    ungrouped_df = fit_and_predict(None)
    assert dict(grouped_df.collect()) == pytest.approx(dict(ungrouped_df.collect()))
    assert 2 * executed_plan(grouped_df).count("Join") == executed_plan(
        ungrouped_df
    ).count("Join")


def test_response_labeling_deduplicates_exposures(frame):
    schema = (
        "device string, content_id string, time bigint, is_click boolean, slot string"
    )
    rows = [
        (5, False, "2"),
        (5, False, "1"),
        (5, False, "1"),
        (5, True, "0"),
        (6, False, None),
    ]
    interactions_df = frame(schema, [("d", "c", *row) for row in rows * 2])
    labeled_df = label_exposure_responses(interactions_df, copies_by=["slot"])
    assert_rows(
        labeled_df.select("time", "slot", "click_time"), [(5, "1", 5), (6, None, None)]
    )
