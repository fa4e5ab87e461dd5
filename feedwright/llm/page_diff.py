"""Extract the main text of web pages by diffing each against its nearest neighbours in URL order.

Pages from the same site and directory share a template. The lines a page has in common with its
neighbours, in the same order, are treated as that template.
"""

from __future__ import annotations

import os.path
import zlib
from collections.abc import Sequence
from functools import reduce
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    expr,
    lower,
    regexp_extract,
    struct,
)

from feedwright.llm.html_lines import FURNITURE, PLAIN, PROSE, page_lines
from feedwright.llm.tasks import fingerprint, map_texts
from feedwright.operators.joins import lookup_join
from feedwright.operators.ranking import first_row_per_key, with_rank
from feedwright.workspace import stage, stage_and_measure

# Captures the host and the path with query. Ignores scheme, user info, "www.", port and fragment.
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(?i:www\.)?([^/?#:]+)[^/?#]*([^#]*)"
)
# The search distance for a non-duplicate neighbour grows by this factor on each iteration.
_SEARCH_GROWTH_FACTOR = 8

_OUTLINE_TYPE = pa.struct(
    {"lines": pa.list_(pa.int32()), "content": pa.list_(pa.bool_())}
)
_EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "n_shared": pa.int32(), "n_marked": pa.int32()}
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, with blank lines between blocks.

    Pages are sorted by path within each host. Each page is aligned with the neighbour that shares
    more of its directory path, or with both on a tie, and the matching lines are removed
    (``n_shared``). Markup resolves the cases that diffing cannot: prose inside an ``article`` or
    ``main`` element is kept even if a neighbour repeats it, and marked boilerplate that varies
    between pages, such as adverts and comments, is removed (``n_marked``). A neighbour containing
    all of a page's content is a duplicate and is skipped in favour of the next non-duplicate. Pages
    with the same host and content all use the neighbours of the first such page.

    A range sort of the line hashes distributes each host across many tasks; the pages themselves
    are shuffled once.

    Null HTML produces empty text. A page with no host or no neighbour is cleaned using markup only.
    Each input row produces one output row, and duplicate rows are not each other's neighbours.
    Pages with the same URL are ordered by a hash. Other columns are ignored.
    """
    keyed_pages = pages.select(
        "page_id", "url", "html", fingerprint("url", "html").alias("page")
    )
    templates = _find_shared_lines(_build_outlines(keyed_pages))

    def extract_batch(html: pa.Array, shared_lines: pa.Array) -> pa.Array:
        rows = zip(html, shared_lines.to_pylist())
        return pa.array(
            [_extract_page_text(page.as_py(), indices or []) for page, indices in rows],
            _EXTRACTION_TYPE,
        )

    extracted = arrow_udf(extract_batch, "text string, n_shared int, n_marked int")(
        "html", "shared"
    )
    joined = keyed_pages.join(templates.hint("shuffle_hash"), "page", "left")
    return joined.withColumn("main", extracted).select("page_id", "url", "main.*")


def find_lcs_indices(lines: Sequence[int], other_lines: Sequence[int]) -> list[int]:
    """Return the indices in ``lines`` of a longest common subsequence (LCS) with ``other_lines``.

    Runs Hirschberg's linear-space algorithm on the lines present in both inputs.
    """
    common = set(lines) & set(other_lines)
    original_indices = [i for i, line in enumerate(lines) if line in common]
    lines, other_lines = (
        [line for line in side if line in common] for side in (lines, other_lines)
    )
    if len(lines) <= 1 or lines == other_lines:
        return original_indices
    mid = len(lines) // 2
    prefix_lengths = _compute_lcs_lengths(lines[:mid], other_lines)
    suffix_lengths = _compute_lcs_lengths(lines[mid:][::-1], other_lines[::-1])[::-1]
    split = max(
        range(len(other_lines) + 1), key=lambda i: prefix_lengths[i] + suffix_lengths[i]
    )
    lcs_indices = find_lcs_indices(lines[:mid], other_lines[:split])
    lcs_indices += [mid + i for i in find_lcs_indices(lines[mid:], other_lines[split:])]
    return [original_indices[i] for i in lcs_indices]


def _compute_lcs_lengths(lines: list[int], other_lines: list[int]) -> list[int]:
    """Compute the LCS length of ``lines`` with each prefix of ``other_lines`` (bit-parallel)."""
    masks: dict[int, int] = {}
    for i, line in enumerate(lines):
        masks[line] = masks.get(line, 0) | 1 << i
    full_mask = state = (1 << len(lines)) - 1
    lengths = [0]
    for line in other_lines:
        matched = state & masks.get(line, 0)
        state = (state + matched | state - matched) & full_mask
        lengths.append(len(lines) - state.bit_count())
    return lengths


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Return each distinct page's line hashes and a ``body`` fingerprint of host and content."""

    def hash_lines(html: pa.Array) -> pa.Array:
        rows = [
            (
                [zlib.crc32(line.text.encode()) - 2**31 for line in lines],
                [line.kind != FURNITURE for line in lines],
            )
            for lines in map(page_lines, html.to_pylist())
        ]
        return pa.array(rows, _OUTLINE_TYPE)

    host, path = (regexp_extract("url", _URL_PATTERN, group) for group in (1, 2))
    outlines = pages.filter(host != "").select(
        "page",
        lower(host).alias("host"),
        path.alias("path"),
        map_texts("html", hash_lines, "lines array<int>, content array<boolean>").alias(
            "outline"
        ),
    )
    deduplicated = first_row_per_key(
        outlines.select("page", "host", "path", "outline.*"), ["page"], ["path"]
    )
    body_key = fingerprint(
        "host", expr("filter(lines, (line, place) -> content[place])")
    )
    return stage(deduplicated, "outlines").withColumn("body", body_key)


def _find_shared_lines(outlines: DataFrame) -> DataFrame:
    """Return each ``page`` with the indices of the lines ``shared`` with its neighbours."""
    deduplicated = first_row_per_key(outlines, ["body"], ["path", "page"]).drop("page")
    ranked_pages = with_rank(deduplicated, [], ["host", "path", "body"])
    other_pages = ranked_pages.selectExpr(
        "rank AS other_rank", "struct(path, lines) AS other"
    )
    neighbours = (
        _find_nearest_non_duplicates(ranked_pages)
        .join(other_pages, "other_rank")
        .groupBy("body")
        .agg(collect_list("other").alias("neighbours"))
    )
    with_neighbours = lookup_join(outlines, neighbours, ["body"], spread_by=["page"])

    def diff_pages(pages: pa.Array, neighbours: pa.Array) -> pa.Array:
        rows = (
            _find_template_lines(page.as_py(), page_neighbours.as_py())
            for page, page_neighbours in zip(pages, neighbours)
        )
        return pa.array(rows, pa.list_(pa.int32()))

    shared_indices = arrow_udf(diff_pages, "array<int>")(
        struct("path", "lines"), "neighbours"
    )
    return stage(
        with_neighbours.select("page", shared_indices.alias("shared")), "templates"
    )


def _find_nearest_non_duplicates(ranked_pages: DataFrame) -> DataFrame:
    """Find the ``other_rank`` of the nearest same-host non-duplicate on each side of a ``body``.

    If only duplicates are found, the search range widens until the host's pages are exhausted.
    """

    def flag_duplicates(pages: pa.Array, neighbour_lines: pa.Array) -> pa.Array:
        rows = (
            _is_duplicate_page(page.as_py(), other_lines.as_py())
            for page, other_lines in zip(pages, neighbour_lines)
        )
        return pa.array(rows, pa.bool_())

    is_duplicate = arrow_udf(flag_duplicates, "boolean")(
        struct("lines", "content"), "other_lines"
    )
    other_pages = ranked_pages.selectExpr(
        "host", "rank AS other_rank", "lines AS other_lines"
    )
    with_content = ranked_pages.filter("array_contains(content, true)")
    pending_searches = all_searches = with_content.selectExpr(
        "*", "explode(array(-1, 1)) AS side"
    )
    results, min_distance, max_distance = [], 1, 1
    while True:
        candidates = (
            pending_searches.selectExpr(
                "*",
                f"explode(sequence({min_distance:d}L, {max_distance:d}L)) AS distance",
            )
            .selectExpr("*", "rank + side * distance AS other_rank")
            .join(other_pages, ["host", "other_rank"])
            .select(
                "body", "side", "distance", "other_rank", is_duplicate.alias("is_copy")
            )
        )
        nearest = candidates.groupBy("body", "side").agg(
            expr(
                "min_by(other_rank, distance) FILTER (WHERE NOT is_copy) AS other_rank"
            ),
            expr(
                f"bool_and(is_copy) AND max(distance) = {max_distance:d} AS unsettled"
            ),
        )
        nearest, num_unresolved = stage_and_measure(
            nearest, "neighbours", "count_if(unsettled)"
        )
        results.append(nearest.select("body", "other_rank").dropna())
        if not num_unresolved:
            return reduce(lambda acc, df: acc.union(df), results)
        pending_searches = all_searches.join(
            nearest.filter("unsettled"), ["body", "side"], "left_semi"
        )
        min_distance = max_distance + 1
        max_distance = max_distance * _SEARCH_GROWTH_FACTOR


def _is_duplicate_page(page: dict, other_lines: list[int]) -> bool:
    """Return whether all of the page's content lines align with ``other_lines``."""
    lines = page["lines"]
    content_mask = page["content"]
    if not set(compress(lines, content_mask)) <= set(other_lines):
        return False
    return sum(content_mask[i] for i in find_lcs_indices(lines, other_lines)) == sum(
        content_mask
    )


def _find_template_lines(page: dict, neighbours: list[dict]) -> list[int]:
    shared_by_depth: dict[int, set[int]] = {}
    for neighbour in neighbours:
        shared_indices = set(find_lcs_indices(page["lines"], neighbour["lines"]))
        common_depth = os.path.commonprefix([page["path"], neighbour["path"]]).count(
            "/"
        )
        shared_by_depth[common_depth] = (
            shared_by_depth.get(common_depth, shared_indices) & shared_indices
        )
    return sorted(shared_by_depth[max(shared_by_depth)])


def _extract_page_text(
    html: str | None, shared_indices: list[int]
) -> tuple[str, int, int]:
    lines = page_lines(html)
    template_indices = set(shared_indices)
    candidate_lines = [
        line
        for i, line in enumerate(lines)
        if i not in template_indices or line.kind == PROSE
    ]
    text_blocks = [line.text for line in candidate_lines if line.kind in (PLAIN, PROSE)]
    return (
        "\n\n".join(text_blocks),
        len(lines) - len(candidate_lines),
        len(candidate_lines) - len(text_blocks),
    )
