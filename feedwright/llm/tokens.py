"""Encode text columns as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedwright.llm.arrays import HashIndex, sizes_to_offsets, concat_ranges
from feedwright.llm.words import Words, split_words

# A worker clears its token id cache once it holds more than this many words.
MAX_CACHED_WORDS = 2**21

_WORDS_PER_CALL = 8192
_PROBE_TEXT = " One, two.\n\nThree  4,5 it's\tdone. Été, 東京! "


class Encoder:
    """Encodes texts as the tokenizer would, without special tokens, padding or truncation.

    A tokenizer that drops whitespace and splits on punctuation encodes each word independently of
    its context. In that case each distinct word is tokenized once and cached, which avoids most of
    the work. Any other tokenizer is run on the full texts.
    """

    def __init__(
        self, tokenizer_file: str | Path, memo_words: int = MAX_CACHED_WORDS
    ) -> None:
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo_words = memo_words
        self._forget()
        probe_words = _decode_words(
            _split_trailing_punctuation(pa.array([_PROBE_TEXT])), slice(None)
        )
        self.by_word = np.array_equal(
            self._ask([_PROBE_TEXT])[0], self._ask(probe_words)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls count as empty."""
        if not self.by_word:
            return self._ask(texts.fill_null("").to_pylist())
        if len(self._hashes) > self._memo_words:
            self._forget()
        words = _split_trailing_punctuation(texts)
        hashes = words.hashes()
        entries = self._entries[self._index.find(hashes)]
        cache_misses = np.flatnonzero(entries < 0)
        if len(cache_misses):
            new_hashes, first_idx, inverse_idx = np.unique(
                hashes[cache_misses], return_index=True, return_inverse=True
            )
            entries[cache_misses] = len(self._hashes) + inverse_idx
            self._learn(new_hashes, _decode_words(words, cache_misses[first_idx]))
        starts = self._offsets[entries]
        sizes = self._offsets[entries + 1] - starts
        tokens_per_text = np.diff(
            sizes_to_offsets(sizes)[sizes_to_offsets(words.counts)]
        )
        return self._ids[concat_ranges(starts, sizes)], tokens_per_text

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        id_lists = [
            encoding.ids
            for start in range(0, len(texts), _WORDS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _WORDS_PER_CALL], add_special_tokens=False
            )
        ]
        ids = np.fromiter(itertools.chain.from_iterable(id_lists), np.uint32)
        return ids, np.fromiter(map(len, id_lists), np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes = self._ask(words)
        insert_idx = np.searchsorted(self._hashes, hashes)
        self._entries = np.insert(
            self._entries, insert_idx, len(self._hashes) + np.arange(len(words))
        )
        self._hashes = np.insert(self._hashes, insert_idx, hashes)
        self._index = HashIndex(self._hashes)
        self._offsets = np.concatenate(
            (self._offsets, len(self._ids) + np.cumsum(sizes))
        )
        self._ids = np.concatenate((self._ids, ids))

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._index = HashIndex(self._hashes)
        # Cache entry index for each hash; the trailing -1 is the sentinel for cache misses.
        self._entries = np.array([-1])
        self._offsets = np.zeros(1, np.int64)
        self._ids = np.empty(0, np.uint32)


def _split_trailing_punctuation(texts: pa.Array) -> Words:
    """Split texts into words, treating a trailing full stop or comma after a-z as its own word."""
    words = split_words(texts)
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[words.ends - 2]
    punctuated_idx = np.flatnonzero(
        np.isin(last_byte, list(b".,")) & (prev_byte - np.uint8(ord("a")) < 26)
    )
    split_points = words.ends[punctuated_idx] - 1
    return words._replace(
        starts=np.insert(words.starts, punctuated_idx + 1, split_points),
        ends=np.insert(words.ends, punctuated_idx, split_points),
    )


def _decode_words(words: Words, indices: np.ndarray | slice) -> list[str]:
    data = words.data.tobytes()
    spans = zip(words.starts[indices].tolist(), words.ends[indices].tolist())
    return [data[start:end].decode() for start, end in spans]
