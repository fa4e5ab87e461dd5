"""Tests for tokenization, cutting-stock planning and sequence packing."""

import os
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedwright.llm.cutting_stock import (
    find_best_patterns,
    solve_lp_relaxation,
    plan_bins,
)
from feedwright.llm.packing import tokenize_into_pieces, assemble_sequences, pack_pieces
from feedwright.llm.tokens import Encoder
from tests.llm.corpus import edge_case_documents, prose


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_memoized_encoder_matches_tokenizer_ids(name, by_word):
    path = get_tokenizer_path(f"{name}.json")
    encoder = Encoder(path, memo_words=50)
    tokenizer = Tokenizer.from_file(path)
    assert encoder.by_word == by_word
    fragments = st.sampled_from(
        [*"aZ .,'s1\n\u00a0\u030cJΣİ東\x00", "<|endoftext|>", "longerword"]
    )

    @settings(max_examples=150, deadline=None)
    @given(
        st.lists(
            st.none() | st.lists(fragments, max_size=30).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def check(texts):
        ids, sizes = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert (ids.tolist(), sizes.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    check()


def test_pricing_finds_highest_value_pattern():
    sizes = np.array([3, 4, 7, 9])
    prices = np.array([0.14, 0.21, 0.36, -0.1])
    feasible_patterns = [
        counts for counts in product(range(7), repeat=4) if sizes @ counts <= 20
    ]
    best_patterns = find_best_patterns(sizes, prices, 20)
    assert (best_patterns @ sizes <= 20).all()
    assert (best_patterns @ prices).max() == pytest.approx(
        (feasible_patterns @ prices).max()
    )


def test_plan_is_optimal_where_first_fit_needs_two_ninths_more_bins():
    demand = np.zeros(100, np.int64)
    demand[[50, 26, 25, 22]] = 6000, 6000, 6000, 12000
    assert solve_lp_relaxation(demand)[1].sum() == pytest.approx(9000)
    assert sum(bins for _, bins in plan_bins(demand)) == 9000


@pytest.mark.parametrize("items", [0, 1, 300, 10**10])
def test_plan_meets_demand_exactly_with_bounded_waste(items):
    sizes = np.arange(1, 65)
    demand = np.random.default_rng(0).multinomial(
        items, (1 / sizes) / (1 / sizes).sum()
    )
    plan = plan_bins(demand)
    assert (sum(pattern * bins for pattern, bins in plan) == demand).all()
    assert all(pattern @ sizes <= 64 for pattern, _ in plan)
    assert sum(bins for _, bins in plan) <= demand @ sizes / 64 * 1.001 + 3


def test_search_converges_on_realistic_document_lengths():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 0.9, 20_000).astype(int) % 2048 + 1
    )
    demand = np.bincount(-(-lengths // 8), minlength=257)[1:]
    assert sum(bins for _, bins in plan_bins(demand)) <= 1.007 * lengths.sum() / 2048


def test_documents_round_trip_through_packed_sequences(docs_of, dice):
    pairs = [
        (n, prose(dice, dice.randrange(1, 300))) for n in range(300)
    ] + edge_case_documents(dice)
    pieces = tokenize_into_pieces(
        docs_of(pairs), get_tokenizer_path(), end_id=1, capacity=512
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "1 AS rank", "2 AS size", "3 AS offset"), 512
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 0, 512).collect()
    }

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in pairs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected += [
            (doc_id, start, len(ids), ids[start : start + 512])
            for start in range(0, len(ids), 512)
        ]
    actual, token_counts = [], defaultdict(int)
    for piece in sorted(packed.collect(), key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id] and (
            piece.rank,
            piece.size,
        ) == (1, 2)
        token_counts[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual.append((piece.doc_id, piece.start, piece.doc_tokens, ids.tolist()))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    for sequence_id, n_tokens in token_counts.items():
        assert len(sequences[sequence_id].ids) == 4 * (
            n_tokens if n_tokens.bit_count() == 1 else 512
        )
    assert (
        max(token_counts.values()) <= 512
        and 512 * len(token_counts) - sum(token_counts.values()) < 512 * 20
    )


def test_empty_input_returns_no_pieces(docs_of):
    assert (
        pack_pieces(
            tokenize_into_pieces(docs_of([]), get_tokenizer_path(), 1)
        ).collect()
        == []
    )


def test_rejects_oversized_and_null_length_pieces(frame):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(frame("length int", [(1,), (4000,), (None,)]))
