"""Synthetic documents and brute-force reference implementations shared by the operator tests."""

import random
import re
import string

# The extra columns deliberately collide with column names the operators use internally.
DOCS_SCHEMA = "doc_id bigint, text string, node string, row int, doc string, spans int, overlap int"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def doc_rows(pairs):
    return [(doc_id, text, "n", 1, "d", 2, 3) for doc_id, text in pairs]


def prose(rng: random.Random, length: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(length))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"é{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents(rng: random.Random) -> list[tuple]:
    """Return documents with nulls, empty and very long texts, duplicate ids and a duplicate row."""
    duplicate_row = (9004, prose(rng, 60))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (9003, prose(rng, 200_000, 10**6)),
        duplicate_row,
        duplicate_row,
        (9004, prose(rng, 50)),
        (None, prose(rng, 50)),
        (9005, "É\x00ü\u00a0東京 😀 UPPER upper"),
    ]


def tokenize_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_LOWER))


def min_component_ids(ids, edges):
    """Return the smallest non-null id in each node's connected component. Edges are index pairs."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
