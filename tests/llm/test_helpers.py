"""Tests for the helpers shared by the corpus operators."""

import random
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.llm import steps
from patronage.llm.batches import slices
from patronage.llm.blocks import pack_blocks, unpack_blocks
from patronage.llm.components import find_connected_components
from patronage.llm.words import tokenize_letter_runs, hash_words
from tests.llm.corpus import brute_force_components, split_words
from tests.support import assert_same_rows, make_dataframe

TEXTS = st.lists(st.text("aZéЖ語 \t\n\x1c .1🦜", max_size=12), max_size=6)
LONGS = st.integers(-(2**63), 2**63 - 1)


@given(TEXTS)
def test_tokenize_letter_runs_matches_regex(texts):
    words = tokenize_letter_runs(pa.array(["skipped", *texts]).slice(1))
    tokens = [
        word.decode("utf-32-le")
        for word in words.distinct.take(words.tokens).to_pylist()
    ]
    actual = [tokens[start:end] for start, end in pairwise(words.bounds)]
    assert actual == [regex.findall(r"\p{L}+", text.lower()) for text in texts]


@given(TEXTS)
@example(
    [
        " ".join(
            "a" * length + suffix
            for length in range(50)
            for suffix in ["", "b", "B", "\0"]
        ),
        "a" * 8,
        "A" * 40,
    ]
)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["skipped", *texts]).slice(1))
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    words = split_words(" ".join(texts))
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def round_trip(records):
    groups, blocks = pack_blocks(*np.array(records, np.int64).reshape(-1, 3).T)
    block_indices, keys, values = unpack_blocks(blocks, values=1)
    return list(zip(groups[block_indices].tolist(), keys.tolist(), values.tolist()))


@given(st.lists(st.tuples(st.sampled_from([0, 1, 2**40]), LONGS, LONGS)))
def test_block_round_trip_preserves_order_within_groups(records):
    assert round_trip(records) == sorted(records, key=itemgetter(0))


def test_large_group_is_split_into_compact_blocks():
    keys = np.arange(100_000) * 100
    _, blocks = pack_blocks(np.zeros_like(keys), keys, np.ones_like(keys))
    assert (
        len(blocks) > 1
        and blocks.nbytes < 2.1 * len(keys)
        and np.array_equal(unpack_blocks(blocks, values=1)[1], keys)
    )


@given(st.lists(st.integers(0, 3000)))
def test_slices_preserve_all_rows_and_have_bounded_size(lengths):
    batch = pa.record_batch(
        {"text": pa.array(["x" * length for length in lengths], pa.string())}
    )
    chunks = [
        [len(text) for text in chunk["text"].to_pylist()]
        for chunk in slices([batch], "text", 1000)
    ]
    assert sum(chunks, []) == lengths and all(
        chunk and sum(chunk[1:]) <= 1000 for chunk in chunks
    )


def test_connected_components_of_chain_star_and_random_graphs_across_tasks(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((199, leaf) for leaf in range(100, 199)),
        (7, 7),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    actual = find_connected_components(
        make_dataframe(spark, "a long, b long", edges), links_per_task=50
    )
    assert_same_rows(
        actual,
        [
            item
            for item in brute_force_components(range(300), edges).items()
            if item[0] != item[1]
        ],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000)
    ids = spark.range(0, 20_000, 10).select(F.col("id").cast("int"))
    matched_ids = {row.id for row in steps.bloom_filter_by_ids(df, ids, "id").collect()}
    assert matched_ids >= set(range(0, 20_000, 10)) and len(matched_ids) < 2020


def test_balanced_sample_respects_size_limit_and_keeps_all_minority_class_rows(spark):
    labels = spark.range(5000).withColumn("label", (F.col("id") < 20).cast("int"))
    assert_same_rows(
        steps.sample_balanced_by_label(labels, {0: 4980, 1: 20}, 100)
        .groupBy("label")
        .count(),
        [(0, 80), (1, 20)],
    )
