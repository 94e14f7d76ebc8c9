"""Tests for exact deduplication against a brute-force reference."""

import re

import pytest

from patronage.llm.exact_dedup import find_exact_duplicates, compute_fingerprints
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows

LONG_TEXT = generate_text(1, 60_000, "cc")
TEXTS = [
    None,
    "",
    " ",
    "\n\t",
    "a b",
    "a \r\n b",
    "a\vb",
    " a b",
    "A b",
    "a b",
    "\0",
    "\0\0",
    "ab",
    "ba",
]
TEXTS += [
    LONG_TEXT,
    LONG_TEXT.replace(" ", "  "),
    LONG_TEXT[:-1] + "ы",
    "ы" + LONG_TEXT[1:],
    *["hot text"] * 300,
]


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), set()).add(
            doc_id
        )
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for ids in groups.values()
        for doc_id in ids
    ]


def test_matches_brute_force_with_duplicate_rows_and_null_id(spark):
    rows = list(enumerate(TEXTS))
    assert_same_rows(
        find_exact_duplicates(documents(spark, [*rows, *rows[:16], (None, "a b")])),
        brute_force(rows),
    )


def test_resolves_fingerprint_collisions_by_comparing_chunks(spark):
    rows = list(
        enumerate(
            [
                "same start, a",
                "same start, c",
                "same start, e",
                "same start, c",
                "same start, a",
            ]
        )
    )
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows), chunk_bytes=4, primes=[2]),
        brute_force(rows),
    )


def test_fingerprint_is_independent_of_chunk_size(spark):
    docs = documents(spark, enumerate([None, "abc", generate_text(2, 300, "cc")]))
    assert_same_rows(
        compute_fingerprints(docs, chunk_bytes=7), compute_fingerprints(docs)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_rejects_chunk_size_that_could_overflow(spark):
    with pytest.raises(ValueError, match="Chunks"):
        compute_fingerprints(documents(spark, []), chunk_bytes=2**30)
