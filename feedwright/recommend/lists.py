"""Build per-user recommendation lists from scored candidates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from feedwright.operators.hints import repartition_by_keys
from feedwright.operators.joins import lookup_join
from feedwright.operators.lanes import (
    flatten_arrays,
    list_bounds,
    map_with_lists,
    concat_ranges,
    iter_row_slices,
)
from feedwright.operators.ranking import Order, top_k, with_rank

_LIST_COLUMNS = ("method", "imei", "item_id", "rank")
_POSITIONS_PER_ROW = 1_024
_TOP_K_SCHEMA = "imei string, item_id string, rank int, score double, sources bigint"


def union_recommendations(lists: Mapping[str, DataFrame]) -> DataFrame:
    """Union the output of several recommenders, with each recommender's name in ``method``."""
    labelled_dfs = (df.withColumn("method", lit(name)) for name, df in lists.items())
    return reduce(DataFrame.union, (df.select(*_LIST_COLUMNS) for df in labelled_dfs))


def top_k_unseen(
    interests: DataFrame, candidates: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unseen items by ``score``.

    ``interests`` has a ``weight`` per ``imei`` and ``key``; ``candidates`` has an ``appeal`` per
    ``key`` and ``item_id``. The score is the sum of weight times appeal over the matching keys, and
    ``sources`` counts those keys. Scores are compared to nine decimals, with ties going to the
    lower id. Candidates are aggregated one user at a time, so only the final lists become rows.
    """
    users = (
        interests.selectExpr(
            "imei", "struct(key, double(weight) AS weight) AS interest"
        )
        .unionByName(seen.select("imei", "item_id"), allowMissingColumns=True)
        .repartition("imei")
        .groupBy("imei")
        .agg(
            expr("sort_array(collect_list(interest)) AS interests"),
            expr("collect_list(item_id) AS seen"),
        )
        .selectExpr(
            "imei", "interests.key AS keys", "interests.weight AS weights", "seen"
        )
    )
    candidate_lists = (
        candidates.groupBy("key")
        .agg(expr("collect_list(struct(item_id, appeal)) AS offers"))
        .selectExpr("key", "offers.item_id AS items", "offers.appeal AS appeals")
    )
    return map_with_lists(
        users, "imei", candidate_lists, partial(_top_k_for_bucket, k=k), _TOP_K_SCHEMA
    )


def first_k_unseen(
    items: DataFrame,
    order: Order,
    seen: DataFrame,
    k: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` unseen items of a shared ranking for each user in ``seen``.

    If ``group_cols`` is given, both tables must have those columns and each user gets the ranking
    of their own group. Only the first ``n + k`` positions are scanned for a user with ``n`` seen
    items, so the cost scales with the number of ratings rather than users times items. To include
    a user with no history, pass a row with a null ``item_id``.
    """
    ranked_items = with_rank(items, group_cols, order).withColumnRenamed(
        "rank", "position"
    )
    chunk_size = _POSITIONS_PER_ROW
    chunks = (
        seen.groupBy("imei", *group_cols)
        .agg(expr(f"count(*) + {k:d} AS depth"))
        .withColumn("start", expr(f"explode(sequence(1, depth, {chunk_size}))"))
    )
    user_positions = repartition_by_keys(chunks, "imei", "start").selectExpr(
        "imei",
        *group_cols,
        f"explode(sequence(start, least(start + {chunk_size - 1}, depth))) AS position",
    )
    candidates = lookup_join(
        user_positions, ranked_items, [*group_cols, "position"], spread_by=["imei"]
    )
    unseen = candidates.join(seen, ["imei", "item_id"], "left_anti")
    return top_k(unseen, ["imei"], ["position"], k).drop("position")


def _top_k_for_bucket(users: pa.Table, lists: pa.Table, k: int) -> pa.Table:
    item_ids = flatten_arrays(lists["items"]).unique().sort()
    item_codes = pc.index_in(flatten_arrays(lists["items"]), item_ids).to_numpy()
    seen_codes = (
        pc.index_in(flatten_arrays(users["seen"]), item_ids)
        .fill_null(len(item_ids))
        .to_numpy()
    )
    item_scores = flatten_arrays(lists["appeals"]).to_numpy()
    weights = flatten_arrays(users["weights"]).to_numpy()
    starts, ends = list_bounds(users, lists, "items")
    seen_by = np.full(len(item_ids) + 1, -1)
    results = []
    for user_idx, (key_slice, seen_slice) in enumerate(
        zip(iter_row_slices(users["keys"]), iter_row_slices(users["seen"]))
    ):
        offsets = concat_ranges(starts[key_slice], ends[key_slice])
        candidates, inverse = np.unique(item_codes[offsets], return_inverse=True)
        scores = np.bincount(
            inverse,
            weights[key_slice].repeat(ends[key_slice] - starts[key_slice])
            * item_scores[offsets],
        )
        seen_by[seen_codes[seen_slice]] = user_idx
        unseen = np.flatnonzero(seen_by[candidates] != user_idx)
        top_indices = unseen[
            np.argsort(-np.rint(scores[unseen] * 1e9), kind="stable")[: max(k, 0)]
        ]
        ranks = np.arange(1, len(top_indices) + 1, dtype=np.int32)
        source_counts = np.bincount(inverse)[top_indices]
        results.append(
            (
                np.full(len(top_indices), user_idx),
                candidates[top_indices],
                ranks,
                scores[top_indices],
                source_counts,
            )
        )
    user_indices, top_codes, ranks, scores, source_counts = map(
        np.concatenate, zip(*results)
    )
    columns = [
        users["imei"].take(user_indices),
        item_ids.take(top_codes),
        ranks,
        scores.astype(float),
        source_counts,
    ]
    return pa.table(columns, ["imei", "item_id", "rank", "score", "sources"])
