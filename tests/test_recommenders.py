"""Compare recommenders with brute force on ratings with a hot item, bots and duplicate baskets."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from feedwright.operators.baskets import Baskets, basket_pairs
from feedwright.recommend.association import mine_association_rules, candidate_triples
from feedwright.recommend.by_tags import related_by_tags
from feedwright.recommend.lists import first_k_unseen
from feedwright.recommend.nearest_users import find_nearest_users
from feedwright.recommend.neighbours import find_nearest_items
from feedwright.recommend.similar_users import candidate_pairs, similar_user_pairs
from feedwright.workspace import stage
from tests.compare import assert_rows
from tests.guarantees import check_nearest_users

ITEMS = [f"i{i}" for i in range(40)]


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(0)
    weights = [1 / (rank + 1) for rank in range(len(ITEMS))]
    humans = {
        f"u{n}": set(rng.choices(ITEMS, weights, k=rng.randint(1, 12)))
        for n in range(70)
    }
    bot_sizes = [40, 40, 30, 25, 20]
    bots = {f"m{n}": set(rng.sample(ITEMS, size)) for n, size in enumerate(bot_sizes)}
    duplicates = {f"c{n}": set(ITEMS[: 5 + n % 2]) for n in range(7)}
    return humans | bots | duplicates | {"loner": {"rare"}}


@pytest.fixture
def ratings_of(frame):
    def build_ratings(baskets):
        rows = [
            (user, item) for user, items in baskets.items() for item in sorted(items)
        ]
        return frame("imei string, item_id string", rows)

    return build_ratings


@pytest.mark.parametrize("heavy_above", [0, 15, 35, 100])
def test_nearest_items_are_exact_for_any_heavy_user_threshold(
    baskets, ratings_of, heavy_above
):
    users = {
        item: {user for user in baskets if item in baskets[user]} for item in ITEMS
    }
    expected = []
    for item in ITEMS:
        overlap = {
            other: len(users[item] & users[other]) for other in ITEMS if other != item
        }
        cosine = {
            o: n / math.sqrt(len(users[item]) * len(users[o]))
            for o, n in overlap.items()
        }
        nearest = sorted(overlap, key=lambda other: (-round(cosine[other], 9), other))[
            :4
        ]
        expected += [
            (item, o, rank, overlap[o], cosine[o]) for rank, o in enumerate(nearest, 1)
        ]
    assert_rows(
        find_nearest_items(ratings_of(baskets), k=4, heavy_above=heavy_above), expected
    )


def test_duplicate_baskets_generate_pairs_once(ratings_of):
    bot_baskets = [
        [f"i{item}" for item in range(start, start + 300)] for start in (0, 100, 200)
    ]
    prepared = Baskets.of(
        ratings_of({f"m{n}": bot_baskets[n % 3] for n in range(150)}), min_users=2
    )
    assert basket_pairs(prepared.light, ["imei", "copies"]).count() == 3 * math.comb(
        300, 2
    )
    assert {row.users for row in prepared.shared_pairs().collect()} == {50, 100, 150}


def test_single_heavy_user_adds_support_but_cannot_create_a_pair(ratings_of):
    ratings_df = ratings_of({"machine": "abcd", "one": "ab", "two": "c", "three": "d"})
    expected = [("a", "b", 1, 2, 1.0), ("b", "a", 1, 2, 1.0)]
    assert_rows(find_nearest_items(ratings_df, heavy_above=3), expected)


@pytest.mark.parametrize("heavy_above", [15, 100])
def test_association_rules_are_exact_for_any_heavy_user_threshold(
    baskets, ratings_of, heavy_above
):
    support = Counter(
        itemset
        for items in baskets.values()
        for size in (1, 2, 3)
        for itemset in combinations(sorted(items), size)
    )
    expected = []
    for itemset, user_count in support.items():
        for consequent in itemset if len(itemset) > 1 and user_count >= 5 else ():
            antecedent = tuple(item for item in itemset if item != consequent)
            confidence = user_count / support[antecedent]
            lift = confidence * len(baskets) / support[(consequent,)]
            if confidence >= 0.5:
                expected.append(
                    (",".join(antecedent), consequent, user_count, confidence, lift)
                )
    assert_rows(
        mine_association_rules(ratings_of(baskets), heavy_above=heavy_above), expected
    )


def test_triples_with_an_infrequent_third_pair_are_pruned_before_counting(ratings_of):
    # Every other item forms a frequent pair with a; (y, z) is the only frequent pair without a.
    user_items = {
        f"u{n}": {"a", *pair} for n, pair in enumerate(combinations("bcdefg", 2))
    }
    prepared = Baskets.of(
        ratings_of(user_items | {"one": "ayz", "two": "ayz"}), min_users=2
    )
    triples_df = candidate_triples(prepared.light_pairs(), prepared.shared_pairs())
    assert_rows(triples_df, [(2, "a", "y", "z", 0)])


@pytest.mark.parametrize("min_jaccard", [0.3, 0.5])
def test_similar_user_pairs_match_brute_force(baskets, ratings_of, min_jaccard):
    expected = []
    for left, right in combinations(
        sorted(user for user in baskets if len(baskets[user]) >= 5), 2
    ):
        overlap = baskets[left] & baskets[right]
        union = baskets[left] | baskets[right]
        if len(overlap) / len(union) >= min_jaccard:
            expected.append((left, right, len(overlap), len(overlap) / len(union)))
    assert_rows(similar_user_pairs(ratings_of(baskets), min_jaccard), expected)


@pytest.mark.parametrize("hits", [3, 5])
def test_items_rated_by_all_users_generate_no_candidates(ratings_of, hits):
    # Each user shares their seven remaining items with exactly one other user.
    niche = {f"u{n}": {f"own{n // 2}-{item}" for item in range(7)} for n in range(1000)}
    ratings_df = ratings_of(
        {user: items | set(ITEMS[:hits]) for user, items in niche.items()}
    )
    users_df = ratings_df.groupBy("imei").agg(expr("count(*) AS size"))
    assert candidate_pairs(ratings_df, users_df, 0.3, 5).count() == 500


@pytest.mark.parametrize("k", [1, 30])
def test_nearest_users_are_complete_and_accurate_with_bots_and_duplicates(
    baskets, ratings_of, k
):
    duplicates = {f"crowd{n}": set(ITEMS[:3]) for n in range(500)}
    ratings_df = ratings_of(baskets | duplicates | {"one": {"x", "y"}, "two": {"y"}})
    check_nearest_users(
        find_nearest_users(ratings_df, k).toPandas(), ratings_df.toPandas(), k
    )


@pytest.mark.parametrize(("users", "rated"), [(4000, 30), (120, 200)])
def test_nearest_users_are_accurate_in_a_dense_cluster(ratings_of, users, rated):
    rng = random.Random(0)
    user_items = {
        f"u{n}": {"hit", *map(str, rng.sample(range(300), rated))} for n in range(users)
    }
    ratings_df = stage(ratings_of(user_items), "ratings")
    neighbours_pdf = find_nearest_users(ratings_df).toArrow().to_pandas()
    check_nearest_users(neighbours_pdf, ratings_df.toArrow().to_pandas(), 20)


@pytest.mark.parametrize("users", [12_000, 100_000])
def test_nearest_users_match_brute_force_at_scale(spark, users):
    rng = np.random.default_rng(0)
    popularity = 1 / np.arange(1, 6001)
    raters = np.arange(users).repeat(rng.integers(10, 41, users))
    sampled_items = rng.choice(6000, len(raters), p=popularity / popularity.sum())
    user, item = np.divmod(np.unique(raters * 6000 + sampled_items), 6000)
    df = spark.createDataFrame(pa.table({"imei": user, "item_id": item}))
    result_df = find_nearest_users(
        stage(df.selectExpr("string(imei)", "string(item_id)"), "ratings")
    )
    sample_pdf = (
        result_df.where("int(imei) < 100").orderBy(expr("int(imei)"), "rank").toPandas()
    )

    basket_sizes = np.bincount(user)
    optimal_scores = []
    for uid in range(100):
        overlap = np.bincount(
            user[np.isin(item, item[user == uid]) & (user != uid)], None, users
        )
        jaccard = overlap / (basket_sizes[uid] + basket_sizes - overlap)
        neighbours = sample_pdf[sample_pdf.imei == str(uid)]
        assert list(neighbours.jaccard) == list(
            jaccard[neighbours.neighbour_imei.astype(int)]
        )
        optimal_scores.append(np.sort(jaccard)[-20:].sum())
    assert sample_pdf.jaccard.sum() / sum(optimal_scores) == pytest.approx(1)


def test_first_k_unseen_returns_remaining_items_when_most_are_seen(spark):
    items_df = spark.range(3000).toDF("item_id")
    seen_df = items_df.where("item_id NOT IN (7, 2998)").withColumn(
        "imei", lit("machine")
    )
    unseen_df = first_k_unseen(items_df, ["item_id"], seen_df, 3).select(
        "item_id", "rank"
    )
    assert_rows(unseen_df, [(7, 1), (2998, 2)])


@pytest.mark.parametrize("longest", [6, 180])
def test_related_contents_are_near_optimal_for_any_tag_list_length(frame, longest):
    rng = random.Random(2)
    themes = [["", *(f"{theme}{tag}" for tag in range(longest + 2))] for theme in "abc"]
    tags = {
        f"c{n}": set(rng.sample(rng.choice(themes), n % (longest + 1)))
        for n in range(200)
    }
    tags |= {f"copy{n}": {"a1", "a2", "a3"} for n in range(30)}
    jaccard = {
        id_a: {
            id_b: len(a & b) / len(a | b)
            for id_b, b in tags.items()
            if a & b and id_b != id_a
        }
        for id_a, a in tags.items()
    }
    rows = [(content_id, list(tag_ids)) for content_id, tag_ids in tags.items()]
    related = related_by_tags(
        frame("content_id string, tag_ids array<string>", rows)
    ).collect()
    assert all(
        row.jaccard == jaccard[row.content_id][row.related_id] for row in related
    )
    optimal_score = sum(
        sum(sorted(scores.values())[-10:]) for scores in jaccard.values()
    )
    assert sum(row.jaccard for row in related) >= 0.95 * optimal_score
