"""An exact Jaccard self-join on word shingles that returns document groups instead of pairs.

1. Prefix filtering: similar sets share some of their rarest shingles. Each such shingle maps to a
   *block* keyed by the minimum hash of the texts containing it, so a group of near duplicates is
   compared in a few blocks instead of once per shingle.
2. Within a block, each set queries an inverted index of the others using DivideSkip.
3. A large block is first searched in overlapping partitions, which connects most near duplicates in
   linear time. Only texts outside its largest component are then compared with all others, in tiles.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from feedwright.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from feedwright.llm.divide_skip import InvertedIndex
from feedwright.llm.groups import (
    explode_block_tiles,
    with_component_id,
    with_component_leader,
)
from feedwright.llm.shingles import (
    SHINGLES_PER_EXTRA_KEY,
    ShingleFrequencyOrder,
    ShingledTexts,
    to_sorted_sets,
)
from feedwright.llm.tasks import Batches, fingerprint, broadcast_object
from feedwright.llm.words import split_batches_by_bytes
from feedwright.operators.graphs import connected_components
from feedwright.operators.hints import repartition_by_keys
from feedwright.operators.joins import hash_bucket
from feedwright.operators.ranking import first_row_per_key
from feedwright.workspace import stage, stage_and_measure

# Target number of texts per block partition; a long text counts once per 1,000 shingles.
TEXTS_PER_PARTITION = 1000

_TILE_KEYS = ["block", "low", "high"]


def group_by_jaccard_similarity(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    part_texts: int = TEXTS_PER_PARTITION,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    Each ``text`` is split on whitespace, with A-Z lowercased. Its shingles are its distinct
    sequences of ``width`` words; a shorter text forms a single shingle. Two documents are linked if
    their Jaccard similarity is at least ``threshold``, compared using integer arithmetic. There are
    no false negatives.

    Null texts and texts without words never match. Identical texts are deduplicated before the
    search. Each input row produces one output row, and ``component_id`` is null only if every id in
    the group is null. Other columns are ignored.
    """
    members = _assign_groups(docs, width, threshold, part_texts)
    return with_component_id(members, "doc_id").select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    part_texts: int = TEXTS_PER_PARTITION,
) -> DataFrame:
    """Keep the full row with the smallest id from each ``group_by_jaccard_similarity`` group.

    Null ids sort last and ties are broken by hash. Texts without words are all retained, except
    that rows with the same id and text are deduplicated.
    """
    members = _assign_groups(docs, width, threshold, part_texts)
    grouped = members.withColumn("leader", coalesce("leader", "row"))
    retained_keys = first_row_per_key(
        grouped, ["leader"], [asc_nulls_last("doc_id"), "row"]
    ).select("row")
    keyed_docs = docs.select(_row_key().alias("row"), struct("*").alias("doc"))
    deduplicated = first_row_per_key(
        keyed_docs, ["row"], [xxhash64(col("doc").cast("string"))]
    )
    return deduplicated.join(retained_keys, "row", "left_semi").select("doc.*")


def _row_key() -> Column:
    return fingerprint("doc_id", isnull("text"), "text")


def _assign_groups(
    docs: DataFrame, width: int, threshold: float, part_texts: int
) -> DataFrame:
    """Return each row's ``node`` and component ``leader``, both null if its text has no words."""
    if not (0 < threshold <= 1 and width > 0):
        raise ValueError(
            "the threshold must lie above 0 and up to 1, and the width be positive"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        col("doc_id").cast("bigint"),
        _row_key().alias("row"),
        fingerprint("text").alias("node"),
        "text",
    )
    prefixes = _with_prefixes(texts, width, exact_threshold)
    entries = _build_candidate_blocks(prefixes, exact_threshold)
    block_stats = entries.groupBy("block").agg(
        _partition_count(part_texts).alias("parts"), count("*").alias("n")
    )
    candidates, max_partitions = stage_and_measure(
        entries.join(stage(block_stats.filter("n > 1").drop("n"), "parts"), "block"),
        "blocks",
        "coalesce(max(parts), 0)",
    )
    candidate_rows = texts.join(candidates.hint("shuffle_hash"), "row", "left_semi")
    candidate_texts = stage(
        candidate_rows.select("node", "text").distinct(), "suspects"
    )

    links = _search(
        _assign_overlapping_partitions(candidates),
        candidate_texts,
        width,
        exact_threshold,
    )
    leaders = stage(connected_components(links), "leaders")
    if max_partitions > 1:
        tiles = _build_remaining_tiles(
            candidates.filter("parts > 1"), leaders, part_texts
        )
        links = _search(tiles, candidate_texts, width, exact_threshold)
        links, n_links = stage_and_measure(links, "links", "count(*)")
        if n_links:
            leaders = connected_components(
                links.union(leaders.select("node", "leader"))
            )
    doc_nodes = prefixes.selectExpr(
        "doc_id", "row", "n_shingles", "if(n_shingles > 0, node, NULL) AS node"
    )
    return with_component_leader(doc_nodes, leaders, "doc_id")


def _with_prefixes(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    broadcast_order = broadcast_object(
        texts.sparkSession, ShingleFrequencyOrder.measure(texts.select("text"), width)
    )

    def compute_prefixes(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            shingled = ShingledTexts(batch["text"], width)
            _, sizes = to_sorted_sets(shingled.hashes.copy(), shingled.counts)
            keys, lengths = broadcast_order.value.prefixes(shingled, sizes, threshold)
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes)
            )
            yield with_counts.append_column(
                "prefix", to_list_array(keys.view(np.int64), lengths)
            )

    schema = "doc_id bigint, row binary, node binary, n_shingles bigint, prefix array<bigint>"
    return stage(texts.mapInArrow(compute_prefixes, schema), "prefixes")


def _build_candidate_blocks(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each candidate ``node`` once per ``block``, with one ``row`` key and its ``weight``.

    Similar texts share at least ``needed`` prefix keys. Each can therefore skip blocks that together
    hold fewer than half that many of its keys, which are mostly coincidental matches, and the pair
    will still share a block.
    """
    tagged = prefixes.withColumn("tag", xxhash64("node"))
    prefix_keys = tagged.select("tag", explode("prefix").alias("key"))
    shared_keys = (
        prefix_keys.groupBy("key")
        .agg(F.min("tag").alias("block"), F.max("tag").alias("last"))
        .filter("block != last")
        .drop("last")
    )
    grouped_keys = prefix_keys.join(
        stage(shared_keys, "shared").hint("shuffle_hash"), "key"
    ).groupBy("tag", "block")
    min_match_size = f"n_shingles * {threshold.numerator} div {threshold.denominator}"
    nodes = tagged.groupBy("tag", "node", "n_shingles").agg(
        F.min("row").alias("row"),
        # Scale by the row count, since every duplicate of a text contributes its keys.
        expr(
            f"count(*) * (1 + {min_match_size} div {SHINGLES_PER_EXTRA_KEY}) AS needed"
        ),
    )
    node_window = Window.partitionBy("tag", "node")
    return (
        grouped_keys.agg(count("*").alias("keys"))
        .join(nodes, "tag")
        .withColumn("in_all", F.sum("keys").over(node_window))
        .withColumn("so_far", F.sum("keys").over(node_window.orderBy("keys", "block")))
        .filter("in_all >= needed AND 2 * so_far >= needed")
        .select("block", "node", "row", ceil(col("n_shingles") / 1000).alias("weight"))
    )


def _partition_count(part_texts: int) -> Column:
    """Compute a group's partition count from its total weight, capped at one per two texts."""
    return ceil(least(F.sum("weight") / part_texts, count("*") / 2))


def _assign_overlapping_partitions(entries: DataFrame) -> DataFrame:
    """Assign each entry to up to two partitions of its block, so components merge across them."""
    partition_ids = array(
        *(hash_bucket(["node", lit(seed)], col("parts")) for seed in (1, 2))
    )
    partitioned = entries.select(
        "block", "node", explode(array_distinct(partition_ids)).alias("part")
    )
    return partitioned.selectExpr("*", "node AS leader", "part AS low", "part AS high")


def _build_remaining_tiles(
    entries: DataFrame, leaders: DataFrame, part_texts: int
) -> DataFrame:
    """Build tiles pairing each text outside a block's largest component with all its other texts.

    Partitions of the largest component have negative ids and are never paired with each other.
    """
    members = with_component_leader(entries.drop("parts"), leaders, "block")
    component_sizes = members.groupBy("block", "leader").count()
    largest_components = first_row_per_key(
        component_sizes, ["block"], [desc("count"), "leader"]
    )
    flagged = members.join(
        largest_components.selectExpr("block", "leader AS main"), "block"
    )
    flagged = stage(
        flagged.withColumn("stray", expr("leader != main")).drop("main"), "sides"
    )
    partition_counts = (
        flagged.groupBy("block", "stray")
        .agg(_partition_count(part_texts).alias("parts"))
        .groupBy("block")
        .agg(
            expr("max(if(stray, parts, 0)) AS stray_parts"),
            expr("max(if(stray, 0, parts)) AS main_parts"),
        )
        .filter("stray_parts > 0")
    )
    partition_expr = "if(stray, pmod(xxhash64(node), stray_parts), -1 - pmod(xxhash64(node), main_parts))"
    paired_partitions = expr("sequence(if(stray, -main_parts, 0), stray_parts - 1)")
    partitioned = flagged.join(partition_counts, "block").withColumn(
        "part", expr(partition_expr)
    )
    return partitioned.select(
        "block",
        "node",
        "part",
        "leader",
        explode_block_tiles(col("part"), paired_partitions),
    )


def _search(
    tiles: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return links connecting each tile's similar texts, skipping pairs that share a ``leader``."""

    def search_tile(tile: pa.Table) -> pa.Table:
        shingled = ShingledTexts(tile["text"].combine_chunks(), width)
        tokens, sizes = to_sorted_sets(shingled.hashes, shingled.counts)
        order = np.argsort(sizes)
        index = InvertedIndex(
            tokens[concat_ranges(sizes_to_offsets(sizes)[order], sizes[order])],
            sizes[order],
        )
        leaders = tile["leader"].combine_chunks().take(order).dictionary_encode()
        old_groups = leaders.indices.to_numpy()
        partition_ids = (
            order
            if tile["low"][0] == tile["high"][0]
            else tile["part"].to_numpy()[order]
        )
        new_groups = index.roots(threshold, old_groups, partition_ids)
        endpoints = (
            leaders.dictionary.take(groups[old_groups != new_groups])
            for groups in (old_groups, new_groups)
        )
        return pa.table(list(endpoints), ["source", "target"])

    tile_texts = repartition_by_keys(
        tiles.join(texts, "node").drop("node"), *_TILE_KEYS
    )
    return (
        tile_texts.groupBy(*_TILE_KEYS)
        .applyInArrow(search_tile, "source binary, target binary")
        .distinct()
    )
