"""Near-duplicate detection for embeddings within k-means cells (after Abbas et al., 2023)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    expr,
    first,
    mode,
    size,
    when,
)

from feedwright.llm.arrays import to_list_array
from feedwright.llm.cells import (
    fit_centroids,
    is_in_core,
    find_nearest_cells,
    normalize_vectors,
)
from feedwright.llm.groups import (
    explode_block_tiles,
    union_components,
    with_component_id,
    with_component_leader,
)
from feedwright.llm.tasks import fingerprint, broadcast_object
from feedwright.operators.graphs import connected_components
from feedwright.operators.hints import repartition_by_keys
from feedwright.operators.joins import hash_bucket, with_group_totals
from feedwright.workspace import stage, stage_and_measure

_BATCH_ROWS = 256
_MIN_SAMPLES_PER_CELL = 8
_VALID_EMBEDDING_FILTER = """
    forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)
"""


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    probes: int = 5,
    sample_values: int = 2**23,
    block_rows: int = 2048,
) -> DataFrame:
    """Group vectors with cosine similarity >= ``threshold`` and flag one per group to keep.

    For each input row (``vec_id``, ``embedding``), return ``vec_id``, ``n_links`` (the number of
    other rows linked directly), ``component_id`` (the smallest id in its connected component) and
    ``kept``.

    Centroids are fitted on a sample of at most ``sample_values`` scalar values. Each vector is
    assigned to its ``probes`` nearest cells, and vectors sharing a cell are compared in double
    precision. There are no false positives, but a few links may be missed. Identical vectors are
    deduplicated before comparison. A cell larger than ``block_rows`` is split into blocks, and each
    pair of blocks (a tile) is a unit of work that emits counts and a spanning forest, never all its
    pairs. Vectors within half the threshold angle of a centroid form its core and all match each
    other. They are counted instead of compared, so a dense cluster of near duplicates takes linear
    time regardless of its size.

    Null, empty and zero vectors never match, nor do those with a null or non-finite element.
    Vectors of different dimensions never match each other. Duplicate rows link to each other and
    get the same ``kept`` value. A row with a null id is never kept. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    node = when(expr(_VALID_EMBEDDING_FILTER), fingerprint("embedding")).alias("node")
    keyed_vectors = vectors.select("vec_id", "embedding", node)
    points, n_points = stage_and_measure(
        keyed_vectors.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(first("embedding").alias("embedding"), count("*").alias("copies")),
        "vectors",
        "count(*)",
    )
    centroids = _fit_centroids_by_dimension(
        points, n_points, sample_values, probes, threshold
    )
    assigned = with_cells(points, centroids, probes, threshold)
    tile_links = _compare_within_tiles(
        assign_cell_tiles(assigned, block_rows), threshold
    )
    links = stage(tile_links.unionByName(_count_core_links(assigned)), "links")
    leaders = connected_components(
        links.filter("node != root").selectExpr("node AS source", "root AS target")
    )
    degrees = (
        links.select("node", "links")
        .union(points.filter("copies > 1").selectExpr("node", "copies - 1"))
        .groupBy("node")
        .agg(F.sum("links").alias("n_links"))
    )
    linked_nodes = degrees.join(leaders, "node", "left")
    members = with_component_leader(
        keyed_vectors.drop("embedding"), linked_nodes, "vec_id"
    )
    return with_component_id(members, "vec_id").selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "component_id",
        "coalesce(vec_id = component_id, false) AS kept",
    )


def sample_vectors(points: DataFrame, n_points: int, sample_values: int) -> pa.Array:
    """Sample embeddings by hash, returning at most ``sample_values`` scalar values in total.

    The most common dimension determines the sample size, and the longest vectors are dropped if the
    sample exceeds the budget. This prevents one oversized vector from shrinking the sample, which
    would force all the others into a few cells.
    """
    dimension = size("embedding").alias("length")
    modal_dimension = (
        points.select(dimension).agg(mode("length", deterministic=True)).first()[0] or 1
    )
    target_rows = sample_values // modal_dimension
    sample = points.filter(hash_bucket(["node"], max(n_points, 1)) < target_rows)
    sample = sample.select(dimension, "node", "embedding").orderBy("length", "node")
    dimensions = (
        sample.select("length").limit(target_rows).toArrow()["length"].to_numpy()
    )
    row_limit = int(np.searchsorted(np.cumsum(dimensions), sample_values, "right"))
    return sample.limit(row_limit).toArrow()["embedding"].combine_chunks()


def with_cells(
    points: DataFrame, centroids: dict[int, np.ndarray], probes: int, threshold: float
) -> DataFrame:
    """Add each embedding's ``length``, nearest ``cells`` and ``core`` (-1 if it is in no core)."""
    broadcast_centroids = broadcast_object(points.sparkSession, centroids)

    def assign_cells(vectors: pa.Array) -> pa.Array:
        cells = np.empty((len(vectors), probes), np.int32)
        cores = np.empty(len(vectors), np.int32)
        for dimension, indices, unit_vectors in _group_by_dimension(vectors):
            # A dimension too rare to appear in the sample falls back to a single cell.
            dim_centroids = broadcast_centroids.value.get(
                dimension, np.eye(1, dimension, dtype=np.float32)
            )
            cells[indices] = find_nearest_cells(
                unit_vectors.astype(np.float32), dim_centroids, probes, threshold
            )
            primary_cells = cells[indices, 0]
            cores[indices] = np.where(
                is_in_core(unit_vectors, dim_centroids[primary_cells], threshold),
                primary_cells,
                -1,
            )
        cell_lists = to_list_array(cells.ravel(), np.full(len(cells), probes))
        return pa.StructArray.from_arrays([cell_lists, cores], ["cells", "core"])

    assignment = arrow_udf(assign_cells, "cells array<int>, core int")("embedding")
    assigned = points.withColumns({"length": size("embedding"), "place": assignment})
    return stage(assigned.select(*points.columns, "length", "place.*"), "cells")


def assign_cell_tiles(points: DataFrame, block_rows: int) -> DataFrame:
    """Replicate ``with_cells`` rows to each tile (``cell``, ``low``, ``high``) of their ``block``.

    Blocks in a cell's largest core have negative ids and are never paired with each other.
    """
    entries = points.withColumn("cell", explode("cells")).filter("cell >= 0")
    # At most one row per centroid (bounded by the sample size), plus one per unsampled dimension.
    block_counts = (
        entries.groupBy("length", "cell", "core")
        .count()
        .groupBy("length", "cell")
        .agg(
            expr("max(struct(if(core >= 0, count, 0) AS rows, core)) AS main"),
            expr("sum(count) AS rows"),
        )
        .selectExpr(
            "length",
            "cell",
            "nullif(main.core, -1) AS main_core",
            f"ceil(main.rows / {block_rows:d}) AS core_blocks",
            f"ceil((rows - main.rows) / {block_rows:d}) AS blocks",
        )
        .filter("blocks > 0")
    )
    block = when(
        expr("core = main_core"), -1 - hash_bucket(["node"], col("core_blocks"))
    ).otherwise(hash_bucket(["node"], col("blocks")))
    paired_blocks = expr("sequence(if(block < 0, 0L, -core_blocks), blocks - 1)")
    blocked = entries.join(broadcast(block_counts), ["length", "cell"]).withColumn(
        "block", block
    )
    return blocked.select(
        *entries.columns, "block", explode_block_tiles(col("block"), paired_blocks)
    )


def _group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct dimension with the indices of its vectors and their normalized values."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions).tolist():
        indices = np.flatnonzero(dimensions == dimension)
        yield dimension, indices, normalize_vectors(vectors.take(indices))


def _fit_centroids_by_dimension(
    points: DataFrame, n_points: int, sample_values: int, probes: int, threshold: float
) -> dict[int, np.ndarray]:
    """Fit centroids per dimension, with a cell count that balances assignment and search costs."""
    sample = sample_vectors(points, n_points, sample_values)
    centroids = {}
    for dimension, _, unit_vectors in _group_by_dimension(sample):
        target_cells = probes * math.sqrt(
            n_points * len(unit_vectors) / len(sample) / 2
        )
        n_cells = math.ceil(
            min(target_cells, len(unit_vectors) / _MIN_SAMPLES_PER_CELL)
        )
        centroids[dimension] = fit_centroids(
            unit_vectors.astype(np.float32), n_cells, threshold
        )
    return centroids


def _count_core_links(points: DataFrame) -> DataFrame:
    """Return each core ``node`` with its core's ``root`` and its count of ``links`` in the core."""
    members = points.filter("core >= 0").select("length", "core", "node", "copies")
    aggregates = [F.min("node").alias("root"), F.sum("copies").alias("rows")]
    with_totals = with_group_totals(
        members, ["length", "core"], aggregates, spread_by=["node"]
    )
    return with_totals.selectExpr("node", "root", "rows - copies AS links").filter(
        "links > 0"
    )


def _compare_within_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the link count and local component ``root`` of each linked ``node`` in each tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right in _iter_similar_pairs(tile, threshold):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = union_components(roots, left, right)
        result = pa.table(
            {
                "node": tile["node"],
                "root": tile["node"].take(roots),
                "links": link_counts,
            }
        )
        return result.filter(link_counts > 0)

    tile_keys = ["length", "cell", "low", "high"]
    grouped = repartition_by_keys(tiles, *tile_keys).groupBy(*tile_keys)
    return grouped.applyInArrow(compare_tile, "node binary, root binary, links bigint")


def _iter_similar_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of similar pairs, skipping pairs that share a core or a lower-numbered cell."""
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    unit_vectors = normalize_vectors(tile["embedding"].combine_chunks())
    blocks = tile["block"].to_numpy()
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    lower_cells = np.where((cells >= 0) & (cells < cell), cells, -2)
    left_indices = np.flatnonzero(blocks == low)
    right_indices = np.flatnonzero(blocks == high)
    right_matrix = unit_vectors[right_indices].T
    cores = tile["core"].to_numpy()
    for start in range(0, len(left_indices), _BATCH_ROWS):
        batch = left_indices[start : start + _BATCH_ROWS]
        is_match = unit_vectors[batch] @ right_matrix >= threshold
        is_match &= (cores[batch, None] != cores[right_indices]) | (
            cores[right_indices] < 0
        )
        if low == high:
            is_match &= batch[:, None] < right_indices
        left, right = np.nonzero(is_match)
        left, right = batch[left], right_indices[right]
        for probe in lower_cells.T:
            is_new_pair = (cells[right] != probe[left, None]).all(axis=1)
            left = left[is_new_pair]
            right = right[is_new_pair]
        yield left, right
