"""Candidate scores are summed and limited to the top k before being exploded into rows."""

import math

import pytest

from feedwright.recommend.by_tags import recommend_by_tags
from feedwright.recommend.lists import top_k_unseen
from tests.compare import assert_rows, executed_plan


def test_top_k_sums_candidate_scores_and_excludes_seen_items(frame):
    interests = [("u", "a", 1.0), ("u", "b", 2.0), ("v", "unknown", 1.0)]
    candidates = [
        ("a", "x", 9.0),
        ("a", "é", 0.1),
        ("b", "é", 0.1),
        ("a", "z", 0.3),
        ("b", "y", 0.1),
    ]
    recommendations_df = top_k_unseen(
        frame("imei string, key string, weight double", interests),
        frame("key string, item_id string, appeal double", candidates),
        frame("imei string, item_id string", [("u", "x"), ("w", "z")]),
        2,
    )
    assert_rows(recommendations_df, [("u", "z", 1, 0.3, 1), ("u", "é", 2, 0.3, 2)])


@pytest.mark.usefixtures("without_broadcasts")
def test_popular_item_candidates_are_not_shuffled(frame):
    popular_items = [(str(i), ["tag"], float(i)) for i in range(60)]
    recommendations_df = recommend_by_tags(
        frame("imei string, item_id string, rating double", [("u", "59", 1.0)]),
        frame(
            "content_id string, tag_ids array<string>, hot_value double", popular_items
        ),
        1,
    )
    assert "hashpartitioning(imei" not in executed_plan(recommendations_df)
    assert_rows(recommendations_df, [("u", "58", 1, math.log(60))])
