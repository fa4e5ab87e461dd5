"""Nearest-neighbour search stays exact without comparing all users who share a popular item."""

import random

from feedwright.recommend.nearest_users import (
    _build_inverted_index,
    _index_user_item_sets,
    find_nearest_users,
)
from tests.compare import assert_rows


def test_popular_item_posting_list_is_pruned_to_smallest_item_sets(spark):
    items_expr = "explode(array('hit', string(id div 2))) AS item_id"
    users_df = _index_user_item_sets(
        spark.range(20_000).selectExpr("string(id) AS imei", items_expr)
    )
    assert (
        _build_inverted_index(users_df, 20).selectExpr("max(size(numbers))").first()[0]
        < 200
    )


def test_neighbours_and_tie_breaking_match_brute_force(frame):
    rng = random.Random(0)
    weights = [1 / rank for rank in range(1, 301)]
    item_sets = {
        f"u{n}": set(rng.choices(range(300), weights, k=n % 9 + 1)) for n in range(600)
    }
    expected = []
    for user, user_items in item_sets.items():
        candidates = sorted(
            (
                -len(user_items & items) / len(user_items | items),
                len(items),
                other,
                len(user_items & items),
            )
            for other, items in item_sets.items()
            if other != user and user_items & items
        )
        top_k = sorted(
            (score, other, overlap) for score, _, other, overlap in candidates[:3]
        )
        expected += [
            (user, o, rank, n, -score) for rank, (score, o, n) in enumerate(top_k, 1)
        ]
    rows = [(user, str(item)) for user, items in item_sets.items() for item in items]
    assert_rows(
        find_nearest_users(frame("imei string, item_id string", rows), 3), expected
    )
