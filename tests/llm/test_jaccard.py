"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest

from patronage.llm import jaccard
from tests.llm.corpus import (
    documents,
    generate_text,
    brute_force_components,
    split_words,
)
from tests.support import assert_same_rows


def brute_force(rows, width, percent):
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingle_sets[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    pairs = combinations((item for item in shingle_sets.items() if item[1]), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 100 * len(left & right) >= percent * len(left | right)
    ]
    components = brute_force_components(shingle_sets, edges)
    return [
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def generate_near_duplicates():
    """Generate clusters of texts through small cumulative edits, so that many pairs are near the threshold."""
    rng, texts = random.Random(0), []
    for cluster_id in range(12):
        versions = [generate_text(cluster_id, rng.choice([12, 40, 70, 150])).split()]
        for _ in range(rng.choice([2, 10, 40])):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(0, 2)):
                position = rng.randrange(len(words))
                words[position : position + rng.randint(0, 1)] = [
                    f"new{rng.randrange(5)}"
                ] * rng.randint(0, 1)
            versions.append(words)
        texts += map(" ".join, versions[1:])
    long_text = generate_text(99, 40_000)
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        "one ",
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        "a " * 9,
        "a " * 30,
    ]
    texts += [long_text, long_text + " x"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "percent", "block_rows"), [(3, 90, 256), (5, 80, 4), (1, 50, 16)]
)
def test_matches_brute_force_with_duplicate_rows(spark, width, percent, block_rows):
    rows = generate_near_duplicates()
    docs = documents(spark, [*rows, *rows[:30], (None, "one")])
    actual = jaccard.find_jaccard_components(
        docs, shingle_words=width, threshold=percent / 100, block_rows=block_rows
    )
    assert_same_rows(actual, brute_force(rows, width, percent))


def test_chain_of_pairs_at_exact_threshold_forms_one_component(spark):
    rows = [
        (7 * offset % 30, " ".join(f"w{i}" for i in range(offset, offset + 19)))
        for offset in range(30)
    ]
    rows += [
        (100 + offset, " ".join(f"v{i}" for i in range(offset, offset + 18)))
        for offset in range(2)
    ]
    actual = jaccard.find_jaccard_components(
        documents(spark, rows), shingle_words=1, threshold=0.9, fragments=3
    )
    assert_same_rows(
        actual,
        [*((doc_id, 19, 0) for doc_id in range(30)), (100, 18, 100), (101, 18, 101)],
    )


def test_large_near_duplicate_cluster_skips_block_comparison(spark, monkeypatch):
    pair_counts = []
    block_pairs = jaccard._block_pairs

    def block_pairs_spy(postings):
        pair_counts.append(block_pairs(postings).count())
        return block_pairs(postings)

    monkeypatch.setattr(jaccard, "_block_pairs", block_pairs_spy)
    rows = [
        (doc_id, f"{generate_text(1, 100)} own{doc_id % 1500}")
        for doc_id in range(2000)
    ]
    actual = jaccard.find_jaccard_components(documents(spark, rows))
    assert actual.filter("component_id = 0").count() == 2000 and pair_counts == [0]


def test_uses_largest_shingle_set_when_texts_share_an_id(spark):
    short_text = generate_text(1, 60)
    long_text = generate_text(2, 90)
    rows = [
        (1, short_text),
        (1, long_text),
        (2, short_text),
        (3, short_text + " ka"),
        (4, long_text + " ka"),
    ]
    assert_same_rows(
        jaccard.find_jaccard_components(documents(spark, rows)),
        brute_force(rows, 5, 80),
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.find_jaccard_components(documents(spark, [])).count() == 0
