"""Tests for the co-purchase network. Results must not depend on the bulk basket size threshold."""

from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage import Shop
from patronage.baskets import communities as communities_module
from patronage.baskets import network as network_module
from patronage.baskets.centrality import compute_page_rank, compute_product_centrality
from patronage.baskets.communities import detect_product_communities
from patronage.baskets.network import CoPurchaseNetwork, materialize_basket_items
from patronage.definitions import load_sql_definitions
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_tuples,
    sample_dir,
    write_tables,
)


def load_delivered_baskets(data_dir) -> list[list[str]]:
    baskets = connect_duckdb(data_dir).sql(
        "SELECT list(DISTINCT product_id) FROM raw_order_items WHERE product_id IS NOT NULL"
        " AND order_id IN (SELECT order_id FROM raw_orders WHERE order_status = 'delivered') GROUP BY order_id"
    )
    return [basket for (basket,) in baskets.fetchall()]


def brute_force_links(data_dir) -> Counter:
    return Counter(
        pair
        for basket in load_delivered_baskets(data_dir)
        for pair in permutations(basket, 2)
    )


def make_shop_from_baskets(spark, data_dir, baskets) -> Shop:
    tables = {
        "orders": [(f"o{i}", "c", "delivered") for i in range(len(baskets))],
        "order_items": [
            (f"o{i}", 1, product)
            for i, basket in enumerate(baskets)
            for product in basket
        ],
    }
    return Shop.from_raw(spark, write_tables(data_dir, tables))


def assert_is_page_rank(result_df, edge_weights):
    products = sorted({product for product, _ in edge_weights})
    weights = np.array(
        [[edge_weights[product, other] for other in products] for product in products]
    )
    n_products = len(products)
    expected_ranks = np.linalg.solve(
        np.eye(n_products) - 0.85 * weights / weights.sum(axis=0),
        np.full(n_products, 0.15 / n_products),
    )
    rows = sorted(collect_tuples(result_df))
    assert [row[:3] for row in rows] == list(
        zip(products, (weights > 0).sum(axis=0), weights.sum(axis=0))
    )
    assert [row[3] for row in rows] == pytest.approx(expected_ranks, rel=0.001)


@pytest.mark.parametrize("largest_paired_basket", [1, 3])
def test_top_partners_from_bulk_baskets_match_reference_sql(
    spark, awkward_dir, largest_paired_basket
):
    network = CoPurchaseNetwork(
        Shop.from_raw(spark, awkward_dir), largest_paired_basket=largest_paired_basket
    )
    assert_matches_sql(
        network.top_partners(),
        load_sql_definitions()["products_bought_together"],
        awkward_dir,
    )


def test_top_partners_include_basket_too_large_for_pairwise_expansion(spark, tmp_path):
    catalogue = [f"p{i:05}" for i in range(50_000)]
    partners = (
        CoPurchaseNetwork(
            make_shop_from_baskets(spark, tmp_path, [catalogue, ["p00002", "p49999"]])
        )
        .top_partners(2)
        .collect()
    )
    assert len(partners) == 2 * len(catalogue)
    assert sorted(row[1:] for row in partners if row.product_id == "p00002") == [
        (1, "p49999", 2, 1.0),
        (2, "p00000", 1, 0.5),
    ]


def test_overlapping_bulk_baskets_are_exact_without_materializing_pairs(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_materialize = network_module.materialize

    def materialize_and_count(df):
        row_counts.append((materialized_df := original_materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(network_module, "materialize", materialize_and_count)
    rng = Random(0)
    catalogue = [f"p{i}" for i in range(700)]
    baskets = [rng.sample(catalogue, size) for size in [350] * 16 + [3] * 50]
    network = CoPurchaseNetwork(make_shop_from_baskets(spark, tmp_path, baskets))
    assert_matches_sql(
        network.top_partners(),
        load_sql_definitions()["products_bought_together"],
        str(tmp_path),
    )
    expected_degrees = Counter(product for product, _ in brute_force_links(tmp_path))
    assert (
        dict(
            collect_tuples(
                network.degrees(network.ordinary_pairs()), "product_id", "neighbors"
            )
        )
        == expected_degrees
    )
    assert max(row_counts) <= sum(map(len, baskets))


@pytest.mark.parametrize("largest_paired_basket", [3, 300])
def test_centrality_matches_exact_page_rank(spark, awkward_dir, largest_paired_basket):
    network = CoPurchaseNetwork(
        Shop.from_raw(spark, awkward_dir), largest_paired_basket=largest_paired_basket
    )
    assert_is_page_rank(compute_page_rank(network), brute_force_links(awkward_dir))


def test_centrality_converges_on_star_graph_with_long_path(spark, tmp_path):
    baskets = [["t0", f"leaf{i}"] for i in range(300)]
    baskets += [[f"t{i}", f"t{i + 1}"] for i in range(20)] + [["alone"]]
    shop = make_shop_from_baskets(spark, tmp_path, [*baskets, [None, "", "t3", "t3"]])
    assert_is_page_rank(compute_product_centrality(shop), brute_force_links(tmp_path))


def test_detects_planted_communities_despite_hub_product(spark, tmp_path):
    rng = Random(0)
    clusters = [[f"{prefix}{i}" for i in range(8)] for prefix in "abcd"]
    baskets = [
        rng.sample(rng.choice(clusters), 3) + ["top"] * (i % 3 == 0) for i in range(400)
    ]
    shop = make_shop_from_baskets(spark, tmp_path, [*baskets, clusters[0], ["alone"]])
    rows = collect_tuples(detect_product_communities(materialize_basket_items(shop)))

    community_by_product = {product: community_id for product, community_id, _ in rows}
    assert [
        {community_by_product[product] for product in cluster} for cluster in clusters
    ] == [{"a0"}, {"b0"}, {"c0"}, {"d0"}]
    assert ("alone", "alone", 1) in rows
    assert {community_id: size for _, community_id, size in rows} == Counter(
        community_by_product.values()
    )


def test_small_baskets_produce_same_ring_edges_without_window_sort(
    spark, tmp_path, monkeypatch, capsys
):
    baskets = [[f"p{i}" for i in range(size)] for size in (1, 2, 3, 4, 5, 9, 30)]
    items_df = materialize_basket_items(
        make_shop_from_baskets(spark, tmp_path, baskets)
    ).withColumn("node", F.xxhash64("product_id"))
    edges_df = communities_module._build_ring_edges(items_df, 6)
    edges_df.explain()
    assert "Window" not in capsys.readouterr().out
    for size_threshold in (0, 4):
        monkeypatch.setattr(communities_module, "LARGEST_LISTED_BASKET", size_threshold)
        assert_same_rows(communities_module._build_ring_edges(items_df, 6), edges_df)


def test_modularity_on_sample_data_meets_sequential_baseline(spark):
    communities_df = detect_product_communities(
        materialize_basket_items(Shop.from_raw(spark, sample_dir("sf0.1")))
    )
    community_by_product = dict(
        collect_tuples(communities_df, "product_id", "community_id")
    )
    baskets = [
        Counter(map(community_by_product.get, basket))
        for basket in load_delivered_baskets(sample_dir("sf0.1"))
        if basket[1:]
    ]
    internal_weight = sum(
        count * (count - 1) / (basket.total() - 1)
        for basket in baskets
        for count in basket.values()
    )
    volumes = Counter(
        community_id for basket in baskets for community_id in basket.elements()
    )
    total_volume = volumes.total()
    assert (
        internal_weight / total_volume
        - sum((volume / total_volume) ** 2 for volume in volumes.values())
        >= 0.275
    )
