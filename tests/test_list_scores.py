"""Tests for evaluating recommendations against holdout feedback."""

import math
import re

import pytest

from feedwright.recommend.evaluation import user_scores
from tests.compare import assert_rows, executed_plan


@pytest.mark.usefixtures("without_broadcasts")
def test_recommendations_join_targets_without_shuffling_by_user_and_item(frame):
    ranked_df = frame(
        "imei string, item_id string, rank int", [("u", "a", 1), ("u", "b", 2)]
    )
    targets_df = frame("imei string, item_id string", [("u", "b"), ("v", "a")])
    users_df = frame("imei string, targets bigint", [("u", 1), ("v", 1)])
    scores_df = user_scores({"plain": ranked_df}, targets_df, users_df, 2).select(
        "imei", "hits", "ndcg"
    )
    assert not re.search(
        r"hashpartitioning\(imei#\d+, item_id", executed_plan(scores_df)
    )
    assert_rows(scores_df, [("u", 1, 1 / math.log2(3)), ("v", 0, 0.0)])
