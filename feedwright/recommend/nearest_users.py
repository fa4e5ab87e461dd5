"""Exact k-nearest-neighbour search over users by Jaccard similarity.

Each user is compared with everyone who rated one of the same long-tail items. The most popular
items are instead encoded in a per-user bitmask (``hits``). Among users with the same bitmask, those
with the smallest item sets are the most similar to anyone who shares only popular items with them,
so a popular item's posting list is pruned to those users. The list is scanned only up to the
largest set size that can still reach the user's ``k``-th highest similarity.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, expr

from feedwright.datasets.feedback import get_positive_feedback, materialize_ratings
from feedwright.datatypes import TEXT
from feedwright.operators.joins import lookup_join
from feedwright.operators.lanes import (
    flatten_arrays,
    list_bounds,
    map_with_lists,
    concat_ranges,
    iter_row_slices,
)
from feedwright.operators.literals import array_literal
from feedwright.operators.ranking import top_k, with_rank
from feedwright.sources import Feeds
from feedwright.workspace import stage

# One bit per item; a positive bigint has 63 usable bits.
_MAX_POPULAR_ITEMS = 63
_PAIRS_SCHEMA = "imei string, other bigint, common_items bigint, jaccard double"


def find_nearest_users(ratings: DataFrame, k: int = 20) -> DataFrame:
    """Find each user's ``k`` nearest neighbours by Jaccard similarity. Stage ``ratings`` first.

    A neighbour must share at least one item; fewer than ``k`` are returned only if too few users
    qualify. Ties at the cutoff go to the smaller item set, then the lower id. The cost is quadratic
    in the number of users per long-tail item.
    """
    if k < 1:
        raise ValueError("k must be positive")
    users = _index_user_item_sets(ratings)
    neighbours = map_with_lists(
        users,
        "imei",
        _build_inverted_index(users, k),
        partial(_nearest_users_for_bucket, k=k),
        _PAIRS_SCHEMA,
    )
    imei_lookup = users.selectExpr("number AS other", "imei AS neighbour_imei")
    pairs = lookup_join(
        stage(neighbours, "partners"),
        imei_lookup,
        ["other"],
        spread_by=["imei"],
        broadcast=False,
    )
    nearest = top_k(pairs, ["imei"], [desc("jaccard"), "neighbour_imei"], k)
    return nearest.select("imei", "neighbour_imei", "rank", "common_items", "jaccard")


def user_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return each user's ``k`` most similar users by rated items, for user-based recommendations.

    Unlike a threshold similarity join, the output per user is bounded however many users match.
    """
    return find_nearest_users(
        materialize_ratings(get_positive_feedback(Feeds(spark, data_dir))), k
    )


def _index_user_item_sets(ratings: DataFrame) -> DataFrame:
    """Build each user's item set (``keys``, popular first) and popular-item bitmask (``hits``).

    Users are assigned a sequential ``number``, ordered by set size and then id.
    """
    user_items = ratings.filter("item_id IS NOT NULL").selectExpr(
        "imei", "string(item_id) AS item_id"
    )
    popular_rows = (
        user_items.groupBy("item_id")
        .count()
        .orderBy(desc("count"), "item_id")
        .take(_MAX_POPULAR_ITEMS)
    )
    popular_ids = array_literal((row.item_id for row in popular_rows), TEXT)
    item_sets = (
        user_items.withColumn(
            "place", array_position(popular_ids, col("item_id")).cast("int")
        )
        .groupBy("imei")
        .agg(
            expr(
                "sort_array(collect_set(struct(place = 0, place, item_id))).item_id AS keys"
            ),
            expr("bit_or(if(place > 0, shiftleft(1L, place - 1), 0L)) AS hits"),
        )
        .withColumn("size", F.size("keys"))
    )
    ranked = with_rank(stage(item_sets, "user-sets"), [], ["size", "imei"])
    return ranked.withColumnRenamed("rank", "number")


def _build_inverted_index(users: DataFrame, k: int) -> DataFrame:
    """Build each item's posting list of users, sorted by ``number``.

    Popular items keep only ``k + 1`` users per bitmask; the extra one allows for a self-match.
    """

    def explode_postings(df: DataFrame, start: str, length: str) -> DataFrame:
        key_sql = f"explode(slice(keys, {start}, {length})) AS key"
        return df.selectExpr(key_sql, "struct(number, size, hits) AS member")

    smallest_per_mask = top_k(users.filter("hits != 0"), ["hits"], ["number"], k + 1)
    return (
        explode_postings(users, "bit_count(hits) + 1", "size")
        .union(explode_postings(smallest_per_mask, "1", "bit_count(hits)"))
        .groupBy("key")
        .agg(expr("sort_array(collect_list(member)) AS users"))
        .selectExpr(
            "key",
            "users.number AS numbers",
            "users.size AS sizes",
            "users.hits AS marks",
        )
    )


def _nearest_users_for_bucket(users: pa.Table, audiences: pa.Table, k: int) -> pa.Table:
    """Find the ``k`` nearest neighbours of each user in a bucket."""
    user_ids, sizes, masks = (
        flatten_arrays(audiences[c]).to_numpy() for c in ("numbers", "sizes", "marks")
    )
    unique_ids, first_indices, postings = np.unique(
        user_ids, return_index=True, return_inverse=True
    )
    postings, user_sizes, user_masks = (
        postings.astype(np.int32),
        sizes[first_indices],
        masks[first_indices],
    )

    def select_top_k(
        candidates: np.ndarray,
        tail_overlap: np.ndarray,
        user_id: int,
        size: int,
        mask: int,
    ) -> tuple:
        overlap = tail_overlap + np.bitwise_count(user_masks[candidates] & mask)
        jaccard = (
            overlap
            / (size + user_sizes[candidates] - overlap)
            * (unique_ids[candidates] != user_id)
        )
        threshold = np.partition(jaccard, -k)[-k] if len(candidates) >= k else 0
        eligible = np.flatnonzero(jaccard >= threshold if threshold else jaccard)
        selected = eligible[np.lexsort((candidates[eligible], -jaccard[eligible]))[:k]]
        return (
            candidates[selected],
            tail_overlap[selected],
            overlap[selected],
            jaccard[selected],
            threshold,
        )

    def merge_candidates(
        candidates: np.ndarray, tail_overlap: np.ndarray, new_candidates: np.ndarray
    ) -> tuple:
        merged, indices = np.unique(
            np.append(candidates, new_candidates), return_index=True
        )
        return merged, np.append(tail_overlap, np.zeros_like(new_candidates))[indices]

    def find_neighbours(
        starts: np.ndarray, ends: np.ndarray, user_id: int, mask: int
    ) -> tuple:
        size, n_popular = len(starts), mask.bit_count()
        tail_postings = postings[concat_ranges(starts[n_popular:], ends[n_popular:])]
        nearest = select_top_k(
            *np.unique(tail_postings, return_counts=True), user_id, size, mask
        )
        # A candidate first found under a popular item shares at most that item and more popular ones.
        for max_overlap in range(n_popular, 0, -1):
            candidates, tail_overlap, _, _, threshold = nearest
            start = starts[max_overlap - 1]
            end = ends[max_overlap - 1]
            if max_overlap / size < threshold:
                break
            if max_overlap == 1:
                end = min(end, start + k + 1)
            elif threshold:
                max_size = min(
                    int(max_overlap / threshold + 1e-6) + max_overlap - size,
                    sizes[end - 1],
                )
                end = start + sizes[start:end].searchsorted(np.int32(max_size), "right")
            overlap = np.bitwise_count(masks[start:end] & mask)
            new_candidates = postings[start:end][
                overlap / (size + sizes[start:end] - overlap) >= threshold
            ]
            if len(new_candidates):
                nearest = select_top_k(
                    *merge_candidates(candidates, tail_overlap, new_candidates),
                    user_id,
                    size,
                    mask,
                )
        candidates, _, overlap, jaccard, _ = nearest
        return unique_ids[candidates], overlap, jaccard

    starts, ends = list_bounds(users, audiences, "numbers")
    queries = zip(
        iter_row_slices(users["keys"]),
        users["number"].to_pylist(),
        users["hits"].to_pylist(),
    )
    results = [
        find_neighbours(starts[key_slice], ends[key_slice], user_id, mask)
        for key_slice, user_id, mask in queries
    ]
    user_indices = np.arange(len(users)).repeat(
        [len(neighbour_ids) for neighbour_ids, *_ in results]
    )
    columns = [users["imei"].take(user_indices), *map(np.concatenate, zip(*results))]
    return pa.table(columns, ["imei", "other", "common_items", "jaccard"])
