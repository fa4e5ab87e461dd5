"""Exact item co-occurrence counts, with bounded work per task.

A basket is the set of ``item_id`` values for a key, usually a user. The number of pairs is
quadratic in basket size. Four optimisations reduce or distribute the work without changing counts:

* items below the minimum support are pruned first;
* identical baskets are deduplicated and weighted by their number of copies;
* the largest baskets generate no pairs. Each is one bit in a per-item bitmask, and the number of
  bits shared by an itemset is added to its count;
* other large baskets are split into slices, and each pair of slices is a separate unit of work.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    bit_count,
    col,
    desc,
    explode,
    expr,
    struct,
)

from feedwright.datatypes import TEXT
from feedwright.operators.hints import repartition_by_keys
from feedwright.operators.joins import hash_bucket, lookup_join
from feedwright.operators.literals import array_literal
from feedwright.workspace import stage

SLICE_ITEMS = 128
HEAVY_BASKET_ITEMS = 256
# Each heavy basket takes one bit of a positive bigint.
MAX_HEAVY_BASKETS = 63


def basket_pairs(
    df: DataFrame, basket_keys: Sequence[str], slice_items: int = SLICE_ITEMS
) -> DataFrame:
    """Return each basket's key and member pairs, with the lower ``item_id`` as ``first``.

    A member is a struct of the non-key columns.
    """
    large_baskets = (
        df.groupBy(*basket_keys)
        .agg(expr(f"ceil(count(*) / {slice_items:d}) AS slices"))
        .filter("slices > 1")
    )
    member = struct(*(name for name in df.columns if name not in basket_keys))
    sliced = (
        lookup_join(
            df.withColumn("member", member),
            large_baskets,
            basket_keys,
            "left",
            spread_by=["item_id"],
        )
        .fillna({"slices": 1})
        .withColumn("slice", hash_bucket(["item_id"], col("slices")))
        .withColumn("partner", expr("explode(sequence(0, slices - 1))"))
        .selectExpr(
            "*", "least(slice, partner) AS low", "greatest(slice, partner) AS high"
        )
    )
    slice_pair_keys = [*basket_keys, "low", "high"]
    return (
        repartition_by_keys(sliced, *slice_pair_keys)
        .groupBy(*slice_pair_keys)
        .agg(
            expr("collect_list(if(slice = low, member, NULL)) AS ones"),
            expr("collect_list(if(slice = high, member, NULL)) AS others"),
        )
        .withColumn("one", explode("ones"))
        .withColumn("other", explode("others"))
        .withColumn("in_order", expr("one.item_id < other.item_id"))
        .filter("low != high OR in_order")
        .selectExpr(
            *basket_keys,
            "if(in_order, one, other) AS first",
            "if(in_order, other, one) AS second",
        )
    )


@dataclass(frozen=True)
class Baskets:
    """User baskets prepared for mining itemsets shared by at least ``min_users`` users.

    ``items`` holds each frequent ``item_id`` with its user count (``audience``) and a bitmask
    (``heavy_bits``) of the heavy users who have it. ``light`` joins these rows to the remaining
    users, keeping one representative for all ``copies`` of a basket.
    """

    light: DataFrame
    items: DataFrame
    min_users: int
    heavy_users: int

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        min_users: int,
        heavy_threshold: int = HEAVY_BASKET_ITEMS,
        max_heavy: int = MAX_HEAVY_BASKETS,
    ) -> Baskets:
        """Build baskets. Up to ``max_heavy`` users above ``heavy_threshold`` ratings are heavy."""
        sizes = ratings.groupBy("imei").count().filter(col("count") > heavy_threshold)
        largest = sizes.orderBy(desc("count"), "imei").take(
            min(max_heavy, MAX_HEAVY_BASKETS)
        )
        heavy_ids = array_literal((row.imei for row in largest), TEXT)
        indexed = ratings.withColumn(
            "place", array_position(heavy_ids, col("imei")).cast("int")
        )
        item_stats = indexed.groupBy("item_id").agg(
            expr("count(*) AS audience"),
            expr("bit_or(if(place > 0, shiftleft(1L, place - 1), 0L)) AS heavy_bits"),
        )
        items = stage(item_stats.filter(col("audience") >= min_users), "audiences")
        light_ratings = indexed.filter("place = 0").select("imei", "item_id")
        light = stage(
            lookup_join(light_ratings, items, ["item_id"], spread_by=["imei"]),
            "baskets",
        )
        return cls(
            stage(_deduplicate_baskets(light), "baskets"),
            items,
            min_users,
            len(largest),
        )

    def light_pairs(self) -> DataFrame:
        """Return the ``basket_pairs`` of the light users."""
        return basket_pairs(self.light, ["imei", "copies"])

    def shared_pairs(self, light_pairs: DataFrame | None = None) -> DataFrame:
        """Return item pairs shared by at least ``min_users`` users, including a light user.

        The result has the item ids ``first`` and ``second``, the product of their ``audiences`` and
        the exact number of ``users``. Pass ``light_pairs`` if they are already materialised.
        """
        return (
            (self.light_pairs() if light_pairs is None else light_pairs)
            .selectExpr(
                "copies",
                "first.item_id AS first",
                "second.item_id AS second",
                "double(first.audience) * second.audience AS audiences",
                "bit_count(first.heavy_bits & second.heavy_bits) AS heavy_users",
            )
            .groupBy("first", "second", "audiences")
            .agg(expr("sum(copies) + max(heavy_users) AS users"))
            .filter(col("users") >= self.min_users)
        )

    def heavy_overlaps(self, sources: DataFrame) -> DataFrame:
        """Pair each bitmask in ``sources`` with every ``target`` bitmask sharing enough ``users``.

        Items with equal ``heavy_bits`` are interchangeable here, so three heavy users produce at
        most seven bitmasks regardless of item count. Many heavy users produce nearly one bitmask
        per item, so pass only the sources that are needed.
        """

        def explode_set_bits(items: DataFrame, alias: str) -> DataFrame:
            frequent_items = items.filter(bit_count("heavy_bits") >= self.min_users)
            return (
                frequent_items.selectExpr(f"heavy_bits AS {alias}")
                .distinct()
                .withColumn(
                    "bit", expr(f"explode(sequence(0, {self.heavy_users - 1}))")
                )
                .filter(f"getbit({alias}, bit) = 1")
            )

        source_bits = repartition_by_keys(
            stage(explode_set_bits(sources, "source"), "holdings"), "source", "bit"
        )
        target_bits = stage(explode_set_bits(self.items, "target"), "holdings")
        # Two bitmasks match once per shared bit; deduplicate by keeping only the highest bit.
        return (
            lookup_join(source_bits, target_bits, ["bit"], spread_by=["source"])
            .filter("shiftright(source & target, bit) = 1")
            .selectExpr(
                "source", "target", "bigint(bit_count(source & target)) AS users"
            )
            .filter(col("users") >= self.min_users)
        )


def _deduplicate_baskets(members: DataFrame) -> DataFrame:
    """Keep one user's rows per distinct basket and add the number of ``copies``."""
    digest = expr(
        "array(bit_xor(xxhash64(item_id)), bit_xor(xxhash64(1, item_id))) AS digest"
    )
    representatives = (
        members.groupBy("imei")
        .agg(digest)
        .groupBy("digest")
        .agg(expr("min(imei) AS imei"), expr("count(*) AS copies"))
        .drop("digest")
    )
    return lookup_join(
        members, representatives, ["imei"], spread_by=["item_id"], sized_like=members
    )
