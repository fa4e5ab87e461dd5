"""Tests comparing the FM-index and benchmark overlap detection with a brute-force scan."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwright.llm.decontamination import text_without_overlap, with_overlap
from feedwright.llm.fm_index import FMIndex
from tests.llm.corpus import edge_case_documents, prose, tokenize_words

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_overlap(text, items):
    ngram_index = {}
    for item_id, item_text in items:
        words = tokenize_words(item_text, WORD_PATTERN)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids - {None}
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids)),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 2, 5]), max_size=150),
    st.lists(
        st.lists(st.sampled_from([1, 1, 2, 3, 5]), min_size=1, max_size=5), min_size=1
    ),
)
def test_fm_index_locates_every_occurrence(text, phrases):
    lengths = np.array(list(map(len, phrases)))
    index = FMIndex(np.array([*text, 0]), alphabet=6)
    occurrences = index.occurrences(
        np.concatenate(phrases), np.cumsum(lengths), lengths
    )
    assert sorted(zip(*occurrences)) == [
        (phrase_idx, start)
        for phrase_idx, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("part_bytes", [2**20, 900])
def test_overlap_matches_brute_force_regardless_of_benchmark_partitioning(
    frame, docs_of, dice, part_bytes
):
    items = [(n, prose(dice, dice.choice([1, 4, 13, 20, 40]), 60)) for n in range(25)]
    items += [
        items[3],
        (30, items[4][1]),
        (None, "w1 w2"),
        (31, None),
        (32, "?!"),
        (33, "東京 😀"),
    ]

    def sample_excerpt():
        words = (dice.choice(items)[1] or "").upper().split()
        return dice.choice([" ", ",\n"]).join(words[dice.randrange(3) :])

    pairs = [
        (
            n,
            f"{sample_excerpt()} {prose(dice, dice.randrange(400), 90)} {sample_excerpt()}",
        )
        for n in range(150)
    ]
    pairs += edge_case_documents(dice)
    rows = with_overlap(
        docs_of(pairs), frame(ITEMS_SCHEMA, items), part_bytes=part_bytes
    ).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        actual = (
            row.overlap[name]
            for name in ("n_words", "n_hit", "item_ids", "contaminated")
        )
        assert tuple(actual) == brute_force_overlap(row.text, items)


def test_removes_overlapping_spans_from_text(frame, docs_of):
    items = frame(ITEMS_SCHEMA, [(1, "b c"), (2, "c dé")])
    overlap_df = with_overlap(docs_of([(1, "é: B, c dé! e b c")]), items)
    assert overlap_df.select(text_without_overlap()).first()[0] == "é: ! e "


def test_empty_tables(frame, docs_of):
    overlap = (
        with_overlap(docs_of([(1, "a b")]), frame(ITEMS_SCHEMA, [])).first().overlap
    )
    assert (overlap.n_words, overlap.n_hit, overlap.contaminated) == (2, 0, False)
    assert with_overlap(docs_of([]), frame(ITEMS_SCHEMA, [(1, "a")])).collect() == []
