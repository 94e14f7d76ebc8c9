"""Tests for source targets against an iterative reference implementation, and for mixing schedule invariants."""

import re
from collections import Counter

import pytest

from patronage.llm import mixing
from patronage.settings import session_settings
from tests.llm.corpus import documents, get_physical_plan, generate_text, split_words
from tests.support import assert_same_rows, make_dataframe

SOURCES = ["hot"] * 60 + ["B"] * 3 + ["a"] * 25 + ["é"] * 30 + [None] * 12
ROWS = [
    (doc_id, generate_text(doc_id, 5 + doc_id % 40), None, source)
    for doc_id, source in enumerate(SOURCES)
]
ROWS += [
    (200, None, None, "void"),
    (201, " \n", None, "a"),
    (202, generate_text(0, 3000), None, "hot"),
]
BLOCK_SIZE = 16


def brute_force_targets(total_share, max_epochs):
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        remaining, uncapped = total_share * sizes.total() - sum(capped.values()), [
            source for source in sources if source not in capped
        ]
        targets = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * float(sizes[source])
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return [
                (source, sizes[source], target)
                for source, target in (targets | capped).items()
            ]
        capped |= newly_capped


@pytest.fixture(scope="module")
def sizes(spark):
    return mixing.compute_document_sizes(
        documents(spark, [*ROWS, *ROWS[:5], (None, "no id", None, "a")])
    )


@pytest.fixture(scope="module")
def targets(sizes):
    return mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1)), total_share=1.5
    )


@pytest.fixture(scope="module")
def spans(sizes, targets):
    return (
        mixing.mix(sizes, targets, block_words=BLOCK_SIZE)
        .orderBy("slot", "offset")
        .collect()
    )


@pytest.mark.parametrize(("share", "epochs"), [(1.5, 2), (0.1, 1), (3, 2)])
def test_targets_match_iterative_redistribution(sizes, share, epochs):
    targets_df = mixing.compute_source_targets(
        sizes,
        mixing.assign_cyclic_weights(sizes, (5, 2, 1)),
        total_share=share,
        max_epochs=epochs,
    )
    assert_same_rows(targets_df, brute_force_targets(share, epochs))


def test_source_without_weight_gets_no_allocation(spark, sizes):
    weights_df = make_dataframe(
        spark, "source string, weight double", [("hot", 1.0), ("a", 0.0), ("é", None)]
    )
    allocated_sources = {
        row.source
        for row in mixing.compute_source_targets(sizes, weights_df)
        .where("target != 0")
        .collect()
    }
    assert allocated_sources == {"hot"}


def test_sources_meet_targets_without_exceeding_document_size_per_epoch(spans, targets):
    words_by_source = Counter()
    words_by_doc_epoch = Counter()
    for span in spans:
        assert span.start == words_by_doc_epoch[span.id, span.epoch] and span.epoch < 2
        words_by_source[span.source] += span.words
        words_by_doc_epoch[span.id, span.epoch] += span.words
    assert words_by_source == Counter(
        {row.source: int(row.target) for row in targets.collect()}
    )
    doc_sizes = {doc_id: len(split_words(text)) for doc_id, text, *_ in ROWS}
    assert all(
        words <= doc_sizes[doc_id] for (doc_id, _), words in words_by_doc_epoch.items()
    )
    assert sum(
        words < doc_sizes[doc_id] for (doc_id, _), words in words_by_doc_epoch.items()
    ) <= len(words_by_source)


def test_slots_have_equal_size_and_every_prefix_approximates_target_shares(spans):
    words_by_slot, source_by_slot = Counter(), {}
    for span in spans:
        assert (
            span.offset == words_by_slot[span.slot]
            and source_by_slot.setdefault(span.slot, span.source) == span.source
        )
        words_by_slot[span.slot] += span.words
    total_counts = Counter(source_by_slot.values())
    prefix_counts = Counter()
    assert sum(count != BLOCK_SIZE for count in words_by_slot.values()) <= len(
        total_counts
    )
    for prefix_length, source in enumerate(source_by_slot.values(), 1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[name] - prefix_length * total / len(source_by_slot)) < 4
            for name, total in total_counts.items()
        )


def test_mix_depends_on_seed_but_not_partitioning(spark, sizes, targets, spans):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(
            mixing.mix(sizes.repartition(5), targets, block_words=BLOCK_SIZE), spans
        )
    assert set(
        mixing.mix(sizes, targets, block_words=BLOCK_SIZE, seed=1).collect()
    ) != set(spans)


def test_returns_whole_documents_in_mix_order(spark, sizes, targets, spans):
    docs_df = documents(spark, ROWS + ROWS[:5])
    mixed_df = mixing.get_mixed_documents(
        docs_df, mixing.mix(sizes, targets, block_words=BLOCK_SIZE)
    )
    assert mixed_df.columns == docs_df.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        key[0] for key in {(span.id, span.epoch): 0 for span in spans}
    ]


def test_empty_input_returns_empty_mix_without_python_udfs(spark, stored_plans):
    sizes_df = mixing.compute_document_sizes(documents(spark, []))
    result_df = mixing.mix(
        sizes_df,
        mixing.compute_source_targets(
            sizes_df, mixing.assign_cyclic_weights(sizes_df, [1])
        ),
    )
    assert result_df.count() == 0 and not re.search(
        "Python|Pandas|InArrow", "".join([*stored_plans, get_physical_plan(result_df)])
    )
