"""Tests for DivideSkip and Jaccard clustering, checked against brute-force results."""

from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwright.llm.divide_skip import divide_skip
from feedwright.llm.jaccard_join import (
    drop_near_duplicates,
    group_by_jaccard_similarity,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    doc_rows,
    apply_random_edits,
    edge_case_documents,
    prose,
    min_component_ids,
    tokenize_words,
)

SORTED_INT_SETS = st.sets(st.integers(0, 12), min_size=1).map(sorted)


def shingles(text, width):
    words = tokenize_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_clusters(pairs, width, percent):
    ids = [doc_id for doc_id, _ in pairs]
    shingle_sets = [shingles(text, width) for _, text in pairs]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= percent * (len(left) + len(right) - overlap)
    ]
    return list(zip(ids, map(len, shingle_sets), min_component_ids(ids, edges)))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(SORTED_INT_SETS, st.integers(1, 30)), max_size=12),
    st.integers(1, 120),
    SORTED_INT_SETS,
)
def test_divide_skip_matches_brute_force_counts(postings, min_overlap, candidate_ids):
    counts = Counter(
        doc_id for doc_ids, weight in postings for doc_id in doc_ids * weight
    )
    postings.sort(key=lambda posting: -len(posting[0]))
    expected = [
        (doc_id, counts[doc_id])
        for doc_id in candidate_ids
        if counts[doc_id] >= min_overlap
    ]
    assert list(divide_skip(postings, min_overlap, candidate_ids)) == expected


@pytest.mark.parametrize(
    ("width", "percent", "part_texts"), [(3, 90, 1000), (5, 80, 6), (1, 60, 5)]
)
def test_clusters_match_brute_force(docs_of, dice, width, percent, part_texts):
    base = prose(dice, 150)
    passage = prose(dice, 60)
    chain_words = prose(dice, 300, 10**6).split()
    texts = [apply_random_edits(dice, base, dice.randrange(5)) for _ in range(80)]
    texts += [f"{passage} {prose(dice, dice.randrange(12))}" for _ in range(40)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 5)]
    texts += [prose(dice, dice.randrange(1, 9), 9) for _ in range(80)]
    # Boundary cases sharing 9/10 and 8/10 shingles, and texts differing only in case and whitespace.
    texts += [" ".join("abcdefghijklmn"[: count + width - 1]) for count in (10, 9, 8)]
    texts += ["X  y", "x\nY", "x y x y x y x y", "x y x y x y"]
    pairs = [*enumerate(dice.sample(texts, len(texts))), *edge_case_documents(dice)]
    actual = group_by_jaccard_similarity(
        docs_of(pairs), width, percent / 100, part_texts=part_texts
    )
    assert_rows(actual, brute_force_jaccard_clusters(pairs, width, percent))


def test_deduplication_keeps_one_complete_row_per_cluster(docs_of, dice):
    base, other = prose(dice, 200), prose(dice, 30)
    expected = [
        (1, base),
        (1, other),
        (5, None),
        (5, ""),
        (6, ""),
        (None, prose(dice, 9)),
    ]
    duplicates = [
        (1, base),
        (2, apply_random_edits(dice, base, 1)),
        (None, base),
        (3, other.upper()),
    ]
    assert_rows(
        drop_near_duplicates(docs_of(duplicates + expected)), doc_rows(expected)
    )


def test_empty_input_returns_no_rows(docs_of):
    assert group_by_jaccard_similarity(docs_of([])).collect() == []
