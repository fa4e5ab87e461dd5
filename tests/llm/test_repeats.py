"""Test suffix arrays, the run-length index and substring deduplication against brute force."""

from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwright.llm.repeats import remove_repeated_substrings
from feedwright.llm.run_index import RunLengthIndex
from feedwright.llm.suffixes import build_suffix_array
from tests.llm.corpus import apply_random_edits, edge_case_documents, prose

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes),
    min_size=1,
    max_size=5,
)


def build_run_index(strings):
    return RunLengthIndex(
        np.frombuffer(b"".join(strings), np.uint8), np.array(list(map(len, strings)))
    )


def brute_force_remove_repeats(documents, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    substring_counts = Counter(
        text[pos : pos + min_length]
        for _, text in texts
        for pos in range(len(text) - min_length + 1)
    )
    for doc_id, text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - min_length + 1):
            if substring_counts[text[pos : pos + min_length]] > 1:
                repeat_mask[pos : pos + min_length] = True
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(text)), repeat_mask.item)
            if is_repeat
        ]
        remaining_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, len(text), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining_bytes


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 2, 2**30]), max_size=80))
def test_suffix_array_is_sorted_with_separators_ordered_by_position(symbols):
    text = [*symbols, 0]
    sort_keys = [symbol or pos - len(text) for pos, symbol in enumerate(text)]
    expected = sorted(range(len(text)), key=lambda start: sort_keys[start:])
    assert build_suffix_array(np.array(text)).tolist() == expected


@settings(deadline=None)
@given(BYTE_STRING_LISTS)
def test_matching_statistics_equal_longest_match_at_other_positions(strings):
    index = build_run_index(strings)
    suffixes = {
        start + offset: string[offset:]
        for start, string in zip(index.starts, strings)
        for offset in range(len(string))
    }
    expected = {
        pos: max(
            (
                len(commonprefix([suffix, other]))
                for other_pos, other in suffixes.items()
                if other_pos != pos
            ),
            default=0,
        )
        for pos, suffix in suffixes.items()
    }
    assert {
        pos: length
        for step in index.matching_statistics()
        for pos, length in zip(*step)
    } == expected


def test_each_duplicate_adds_one_run_to_index(dice):
    text = prose(dice, 200).encode()
    assert (
        len(build_run_index([text] * 50).first_rows)
        == len(build_run_index([text]).first_rows) + 49
    )


@pytest.mark.parametrize(("length", "bucket_segments"), [(200, 512), (60, 2)])
def test_repeated_substring_removal_matches_brute_force(
    docs_of, dice, length, bucket_segments
):
    base = prose(dice, 400)
    passage = prose(dice, 50)
    repeated_text = prose(dice, 60)
    texts = [
        base,
        base,
        *(apply_random_edits(dice, base, num_edits) for num_edits in (1, 5, 20)),
    ]
    for _ in range(60):
        texts.append(
            f"{prose(dice, 30)} {passage[: dice.randrange(300)]} {prose(dice, 30)}"
        )
    texts += ["a" * 900, "xy" * 100, "uv" * 101, f"{repeated_text} | {repeated_text}"]
    texts += ["東" * 66 + "京", "東" * 66 + "亮"]
    texts += [prose(dice, 20) + base[:150], base[150:300] + prose(dice, 20)]
    documents = [*enumerate(texts), *edge_case_documents(dice)]
    results = remove_repeated_substrings(
        docs_of(documents), length, bucket_segments=bucket_segments
    ).collect()
    actual = [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in results
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_remove_repeats(documents, length), key=repr
    )


def test_empty_input_returns_no_rows(docs_of):
    assert remove_repeated_substrings(docs_of([])).collect() == []
