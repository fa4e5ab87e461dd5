"""Diversity reranking with maximal marginal relevance (MMR; Carbonell and Goldstein, 1998)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedwright import rules
from feedwright.datasets.items import get_listed_items, get_tag_sets
from feedwright.days import Day
from feedwright.operators.joins import lookup_join
from feedwright.recommend.neighbours import item_based_recommendations
from feedwright.sources import Feeds
from feedwright.workspace import stage

# One greedy MMR step: assign the next rank to the best unselected entry, then update the redundancy
# of the remaining entries against it. Entries are index-aligned with the user's candidates.
_GREEDY_STEP_SQL = """
    transform(
        array(array_min(transform(entries, (entry, n) -> struct(
            entry.rank, round(entry.redundancy - entry.relevance, 9), n AS n
        ))).n),
        best -> transform(entries, (entry, n) -> struct(
            if(n = best, place, entry.rank) AS rank,
            entry.relevance AS relevance,
            if(n = best OR entry.rank > 0, entry.redundancy, greatest(entry.redundancy, try_divide(
                size(array_intersect(offers[n].tag_ids, offers[best].tag_ids)),
                size(array_union(offers[n].tag_ids, offers[best].tag_ids))
            ))) AS redundancy
        ))
    )[0]
"""


def rerank_for_diversity(
    recommendations: DataFrame, tagged_items: DataFrame, k: int = 10
) -> DataFrame:
    """Greedily select ``k`` items per user, maximizing ``relevance`` minus ``redundancy``.

    ``recommendations`` holds a short list per user, with ``imei``, ``item_id``, ``rank`` and
    ``score``. Relevance is the score divided by the user's maximum score. Redundancy is the maximum
    Jaccard similarity between an item's tags and those of any item already selected.
    """
    item_tags = tagged_items.selectExpr("content_id AS item_id", "tag_ids")
    candidate_sql = (
        "struct(rank, item_id, score, coalesce(tag_ids, array()) AS tag_ids)"
    )
    initial_state_sql = """transform(offers.score, score -> struct(
        0 AS rank, score / array_max(offers.score) AS relevance, 0d AS redundancy
    ))"""
    ranks_sql = f"sequence(1, least({k:d}, size(offers)))"
    rerank_sql = f"aggregate({ranks_sql}, {initial_state_sql}, (entries, place) -> {_GREEDY_STEP_SQL})"
    return (
        lookup_join(recommendations, item_tags, ["item_id"], "left", spread_by=["imei"])
        .groupBy("imei")
        .agg(expr(f"sort_array(collect_list({candidate_sql})) AS offers"))
        .selectExpr(
            "imei", f"inline(arrays_zip(offers, {rerank_sql})) AS (offer, entry)"
        )
        .filter("entry.rank > 0")
        .selectExpr(
            "imei",
            "entry.rank",
            "offer.item_id",
            "offer.rank AS source_rank",
            "entry.relevance",
            "entry.redundancy",
        )
    )


def diversity_rerank(
    spark: SparkSession, data_dir: str, job_date: Day = rules.DEFAULT_JOB_DATE
) -> DataFrame:
    """Select ten of each user's item-based recommendations, balancing relevance and diversity."""
    recommendations = stage(
        item_based_recommendations(spark, data_dir, job_date), "lists"
    )
    return rerank_for_diversity(
        recommendations,
        get_tag_sets(get_listed_items(Feeds(spark, data_dir), job_date)),
    )
