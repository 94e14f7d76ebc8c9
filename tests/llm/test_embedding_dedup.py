"""Tests for NN-descent embedding deduplication against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import embedding_dedup
from patronage.llm.embedding_dedup import (
    SearchConfig,
    build_similarity_graph,
    find_near_duplicates,
)
from patronage.operators.groups import union_all
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.support import assert_same_rows, make_dataframe


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_dataframe(
            spark, "vec_id long, embedding array<double>, label int", rows
        ).coalesce(2)
    )


def brute_force(matrix, labels):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = brute_force_components(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    ]


def test_matches_brute_force_on_pairs_chains_and_clusters_exceeding_neighbour_or_tile_limits(
    spark,
):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(300, 24))
    pairs = base[:60] + 0.3 * rng.normal(size=(60, 24))
    cluster = base[60] + 0.15 * rng.normal(size=(160, 24))
    chain = [
        np.cos(angle) * base[61] + np.sin(angle) * base[62]
        for angle in np.arange(20) * 0.13
    ]
    matrix = np.vstack(
        [base, pairs, cluster, chain, np.repeat(cluster[:1], 30, axis=0)]
    )
    labels = np.arange(len(matrix)) % 2

    rows = list(zip(range(len(matrix)), matrix.tolist(), labels.tolist()))
    graph = build_similarity_graph(
        embeddings(spark, rows + rows[:9]),
        SearchConfig(neighbours=4, tile_rows=16, min_recall=1.0),
    )
    assert graph.recall == 1.0
    assert_same_rows(find_near_duplicates(graph), brute_force(matrix, labels))


def test_partially_linked_dense_clusters_have_exact_counts_without_materializing_all_pairs(
    spark,
):
    rng = np.random.default_rng(2)
    centre_a = np.eye(24)[0]
    centre_b = 0.935 * np.eye(24)[0] + 0.355 * np.eye(24)[1]
    clusters = [
        (centre_a, 0.012, 900),
        (centre_b, 0.012, 300),
        (centre_a, 0.08, 30),
        (0, 1, 100),
    ]
    matrix = np.vstack(
        [centre + std * rng.normal(size=(size, 24)) for centre, std, size in clusters]
    )
    matrix = rng.permutation(np.vstack([matrix, matrix[::7]]))

    graph = build_similarity_graph(
        embeddings(spark, enumerate(matrix.tolist())),
        SearchConfig(tile_rows=200),
        label_col=None,
    )
    expected = brute_force(matrix, np.zeros(len(matrix)))
    assert_same_rows(find_near_duplicates(graph), expected)
    assert graph.links.count() < sum(n_links for _, n_links, *_ in expected) / 100


def test_invalid_or_incomparable_vectors_are_isolated_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (30, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1e-300], 1),
        (None, [1.0, 1.0], 1),
    ]
    rows += [(40, [1.0, -1.0], 1), (41, [1.0, -1.0], 1)]
    duplicates = [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert_same_rows(
        find_near_duplicates(build_similarity_graph(embeddings(spark, rows))),
        singletons + duplicates,
    )


def test_audit_raises_on_low_recall(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(200, 64))
    matrix = np.vstack([base, base + rng.normal(size=(200, 64))])
    low_recall_config = SearchConfig(
        threshold=0.6, neighbours=1, tile_rows=2, max_starts=1
    )
    with pytest.raises(RuntimeError, match="Recall"):
        build_similarity_graph(
            embeddings(spark, enumerate(matrix.tolist())),
            low_recall_config,
            label_col=None,
        )


def test_audit_sample_expands_to_include_the_only_linked_pair(spark):
    matrix = np.random.default_rng(4).normal(size=(9000, 64))
    last_sampled_ids = [
        row.id
        for row in spark.range(9000)
        .orderBy(F.shiftrightunsigned(F.xxhash64("id"), 11))
        .tail(2)
    ]
    matrix[last_sampled_ids[0]] = matrix[last_sampled_ids[1]] + 0.1
    rows = [(vec_id, 0, vector, 0.0) for vec_id, vector in enumerate(matrix.tolist())]
    vectors = make_dataframe(
        spark, "id long, space long, vector array<double>, radius double", rows
    )
    ground_truth = union_all(
        embedding_dedup._build_audit_ground_truth(vectors, SearchConfig())
    )
    assert_same_rows(ground_truth, [(vec_id, 1) for vec_id in last_sampled_ids])


def test_neighbour_lists_converge_and_recall_is_none_without_links(spark, monkeypatch):
    new_entry_counts = []
    update = embedding_dedup._update

    def update_spy(*args, **kwargs):
        graph, changed = update(*args, **kwargs)
        new_entry_counts.append(graph.filter("is_new").count())
        return graph, changed

    monkeypatch.setattr(embedding_dedup, "_update", update_spy)
    rows = enumerate(np.random.default_rng(3).normal(size=(40, 24)).tolist())
    graph = build_similarity_graph(
        embeddings(spark, rows), SearchConfig(tile_rows=8), label_col=None
    )
    assert new_entry_counts[1] > 0 and new_entry_counts[-1] == 0
    assert graph.recall is None


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(build_similarity_graph(embeddings(spark, []))).count() == 0
    )
