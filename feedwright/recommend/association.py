"""Association rule mining over user ratings, with antecedents of one or two items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedwright.datasets.feedback import get_positive_feedback, materialize_ratings
from feedwright.operators.baskets import HEAVY_BASKET_ITEMS, Baskets, basket_pairs
from feedwright.operators.joins import prefilter_by_key_hash, lookup_join
from feedwright.sources import Feeds
from feedwright.workspace import stage


def mine_association_rules(
    ratings: DataFrame,
    min_users: int = 5,
    min_confidence: float = 0.5,
    heavy_above: int = HEAVY_BASKET_ITEMS,
) -> DataFrame:
    """Return all rules that meet the support and confidence thresholds, with their ``lift``.

    A two-item ``antecedent`` is sorted and comma-separated. Itemsets are generated level by level
    because FP-growth cannot be capped at three items. Fewer than ``min_users`` users are treated as
    heavy, so every frequent itemset still appears in a light basket. Stage ``ratings`` first.
    """
    baskets = Baskets.of(ratings, min_users, heavy_above, max_heavy=min_users - 1)
    light_pairs = stage(baskets.light_pairs(), "basket-pairs")
    frequent_pairs = stage(baskets.shared_pairs(light_pairs), "frequent-pairs")
    frequent_triples = (
        candidate_triples(light_pairs, frequent_pairs)
        .groupBy("anchor", "first", "second")
        .agg(expr("sum(copies) + max(heavy_users) AS users"))
        .filter(col("users") >= min_users)
    )
    pair_rules = frequent_pairs.selectExpr(
        "stack(2, first, second, second, first) AS (antecedent, consequent)", "users"
    )
    triple_rules = stage(frequent_triples, "frequent-triples").selectExpr(
        """stack(3,
            anchor || ',' || first, second,
            anchor || ',' || second, first,
            first || ',' || second, anchor)""",
        "users",
    )
    antecedent_support = baskets.items.selectExpr(
        "item_id AS antecedent", "audience AS holders"
    ).union(frequent_pairs.selectExpr("first || ',' || second", "users"))
    confident_rules = (
        lookup_join(
            pair_rules.union(triple_rules),
            antecedent_support,
            ["antecedent"],
            spread_by=["consequent"],
        )
        .withColumn("confidence", expr("users / holders"))
        .filter(col("confidence") >= min_confidence)
    )
    consequent_support = baskets.items.selectExpr("item_id AS consequent", "audience")
    base_rate = col("audience") / ratings.selectExpr("count(DISTINCT imei)").scalar()
    return (
        lookup_join(
            confident_rules,
            consequent_support,
            ["consequent"],
            spread_by=["antecedent"],
        )
        .withColumn("lift", col("confidence") / base_rate)
        .select("antecedent", "consequent", "users", "confidence", "lift")
    )


def candidate_triples(light_pairs: DataFrame, frequent_pairs: DataFrame) -> DataFrame:
    """Generate each basket's triples (``anchor`` < ``first`` < ``second``) from frequent pairs.

    ``light_pairs`` holds the item pairs of each basket. Only items that form a frequent pair with
    the anchor are combined. The third pair is prefiltered by hash before any shuffle, so the result
    may include a few false positives.
    """
    anchor_pairs = light_pairs.selectExpr(
        "imei",
        "copies",
        "first.item_id AS anchor",
        "second.item_id",
        "first.heavy_bits & second.heavy_bits AS heavy_bits",
    )
    frequent_keys = frequent_pairs.selectExpr("first AS anchor", "second AS item_id")
    pruned_pairs = lookup_join(
        anchor_pairs,
        frequent_keys,
        frequent_keys.columns,
        "left_semi",
        spread_by=["imei"],
    )
    extensions = basket_pairs(
        stage(pruned_pairs, "companions"), ["imei", "copies", "anchor"]
    )
    triples = extensions.selectExpr(
        "copies",
        "anchor",
        "first.item_id AS first",
        "second.item_id AS second",
        "bit_count(first.heavy_bits & second.heavy_bits) AS heavy_users",
    )
    return prefilter_by_key_hash(triples, frequent_pairs, ["first", "second"])


def item_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with one- or two-item antecedents for explainable recommendations.

    A rule requires a support of at least five users and a confidence of at least 0.5.
    """
    return mine_association_rules(
        materialize_ratings(get_positive_feedback(Feeds(spark, data_dir)))
    )
