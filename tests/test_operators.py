"""Compare the generic operators with brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import desc

from feedwright.operators.baskets import basket_pairs
from feedwright.operators.communities import detect_communities
from feedwright.operators.graphs import symmetrize_edges, connected_components, pagerank
from feedwright.operators.joins import lookup_join
from feedwright.operators.ranking import with_rank
from feedwright.operators.timeline import as_of_join, assign_time_slices
from feedwright.session import settings
from tests.compare import assert_rows, executed_plan


def collect_groups(labels_df):
    groups = {}
    for node, leader in labels_df.select("node", "leader").collect():
        groups.setdefault(leader, []).append(node)
    return sorted(map(sorted, groups.values()))


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_without_hot_keys_matches_plain_join(frame, how):
    facts_df = frame("id int, key string", enumerate(["a"] * 30 + ["b", "c", None]))
    lookup_df = frame(
        "key string, value int", [("a", 1), ("a", 2), ("b", 3), ("d", 4), (None, 5)]
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how, spread_by=["id"])
    assert_rows(joined_df, facts_df.join(lookup_df, "key", how).collect())


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, frame, how):
    # Three hot keys: one with two lookup rows, one with none, and null.
    key_expr = (
        "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN -2 WHEN 2 THEN NULL ELSE id END AS key"
    )
    facts_df = spark.range(12_000, numPartitions=4).selectExpr("id", key_expr)
    lookup_df = frame(
        "key int, value int", [(-1, 1), (-1, 2), (3, 3), (-9, 4), (None, 5)]
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how, spread_by=["id"])
    assert "salt" in executed_plan(joined_df)
    assert_rows(joined_df, facts_df.join(lookup_df, "key", how).collect())


def test_full_outer_join_cannot_be_salted(spark):
    with pytest.raises(ValueError, match="once per salt"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full", spread_by=["id"])


def test_ranks_are_consecutive_across_partitions(spark, frame):
    rng = random.Random(0)
    rows = [(rng.choice("aaabc"), value) for value in rng.sample(range(1000), 200)]
    key_counts, expected = Counter(), []
    for key, value in sorted(rows, reverse=True):
        key_counts[key] += 1
        expected.append((key, value, key_counts[key]))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_rank(
            frame("key string, value int", rows), ["key"], [desc("value")]
        )
    assert_rows(ranked_df, expected)


def test_time_slice_covers_look_back_and_look_ahead_of_each_event(spark):
    events_df = spark.range(60).toDF("time")
    sliced = assign_time_slices(
        events_df, look_back_ms=3, look_ahead_ms=10, slice_ms=10
    ).collect()
    originals = [row for row in sliced if not row.is_copy]
    assert sorted(row.time for row in originals) == list(range(60))
    for row in originals:
        times_in_slice = {other.time for other in sliced if other.slice == row.slice}
        assert (
            set(range(max(row.time - 3, 0), min(row.time + 11, 60))) <= times_in_slice
        )


@pytest.mark.parametrize("slice_ms", [1, 7, 1000])
def test_as_of_join_finds_the_latest_version(frame, slice_ms):
    rng = random.Random(1)
    versions = [
        (key, time, time) for key in "ab" for time in rng.sample(range(-50, 50), 12)
    ]
    probes = [
        (rng.choice("aaabc"), rng.randint(-60, 60), number) for number in range(300)
    ]

    def get_version_as_of(key, time):
        return max((t for k, t, _ in versions if k == key and t <= time), default=None)

    joined_df = as_of_join(
        frame("key string, time bigint, number int", probes),
        frame("key string, time bigint, since bigint", versions),
        "key",
        spread_by=["number"],
        slice_ms=slice_ms,
    )
    assert_rows(
        joined_df, [(*probe, get_version_as_of(*probe[:2])) for probe in probes]
    )


@pytest.mark.parametrize("slice_items", [1, 4, 100])
def test_sliced_baskets_emit_each_pair_once(frame, slice_items):
    baskets = {"large": range(25), "small": [3, 40], "single": [1]}
    rows = [(name, item) for name, items in baskets.items() for item in items]
    pairs_df = basket_pairs(
        frame("name string, item_id int", rows), ["name"], slice_items
    )
    expected = [
        (name, *pair)
        for name, items in baskets.items()
        for pair in combinations(items, 2)
    ]
    assert_rows(pairs_df.select("name", "first.item_id", "second.item_id"), expected)


def test_connected_components_handles_long_chains_and_large_stars(frame):
    chain = list(range(300))
    star = list(range(1000, 1200))
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        (5000, 5000),
        (1, 0),
    ]
    components_df = connected_components(frame("source int, target int", edges))
    assert collect_groups(components_df) == [chain, star, [5000]]


def test_pagerank_is_within_tolerance_with_cycle_and_dangling_nodes(frame):
    edges = [(0, 1, 1.0), (1, 0, 1.0), (2, 0, 0.25), (2, 3, 0.75)]
    transition_matrix = np.zeros((5, 5))
    transition_matrix[:, [3, 4]] = 0.2
    for source, target, probability in edges:
        transition_matrix[target, source] = probability
    expected = np.linalg.solve(np.eye(5) - 0.6 * transition_matrix, np.full(5, 0.4 / 5))

    edges_df = frame("source int, target int, probability double", edges)
    scores = dict(
        pagerank(frame("node int", zip(range(5))), edges_df, damping=0.6).collect()
    )
    assert scores == pytest.approx(dict(enumerate(expected)), rel=1e-3)


def test_loosely_linked_cliques_form_separate_communities(frame):
    cliques = [list(range(start, start + 6)) for start in (0, 10, 20)]
    edges = [(*pair, 1.0) for clique in cliques for pair in combinations(clique, 2)]
    edges_df = frame("source int, target int, weight double", [*edges, (0, 10, 0.2)])
    assert (
        collect_groups(detect_communities(symmetrize_edges(edges_df, "weight")))
        == cliques
    )
