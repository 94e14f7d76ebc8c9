"""Weighted PageRank on the co-purchase network."""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.baskets.network import CoPurchaseNetwork
from patronage.operators.groups import union_all
from patronage.operators.joins import repeated_join, salted_join
from patronage.shop import Shop
from patronage.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_and_measure,
)


def compute_product_centrality(
    shop: Shop, *, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Run :func:`compute_page_rank` on a shop's products.

    Every iteration reads all edges, so product ids are mapped to compact numeric surrogate keys.
    """
    products = shop.order_items.select("product_id").dropna().distinct()
    id_mapping = materialize(
        products.withColumn("number", F.monotonically_increasing_id())
    )
    indexed_items = salted_join(
        shop.order_items, id_mapping, "product_id", hot=shop.hot_keys("order_items")
    )
    lines = indexed_items.select("order_id", F.col("number").alias("product_id"))
    ranks = compute_page_rank(
        CoPurchaseNetwork(shop.replacing(order_items=lines)),
        damping=damping,
        tolerance=tolerance,
    )
    return id_mapping.join(
        ranks.withColumnRenamed("product_id", "number"), "number"
    ).drop("number")


def compute_page_rank(
    network: CoPurchaseNetwork, *, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank of every non-isolated product, each to within a relative error of ``tolerance``.

    Edges are undirected, so the iteration matrix has real eigenvalues and Chebyshev acceleration applies. It needs
    about a third as many iterations as plain power iteration. Ranks are scaled to a mean of 1 while iterating and
    normalized at the end.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    pairs = materialize(network.ordinary_pairs())
    degrees, stats = materialize_and_measure(
        network.degrees(pairs), products=F.count("*"), mean=F.avg("link_weight")
    )
    if not stats["products"]:
        return degrees.withColumn("centrality", F.lit(0.0))

    initial_rank = 1 - damping + damping * F.col("link_weight") / stats["mean"]
    state = materialize(
        degrees.withColumns({"rank": initial_rank, "earlier_rank": initial_rank})
    )
    updated_rank = F.col("stepped")
    clamped_rank = F.greatest(updated_rank, F.lit(1 - damping))
    with _rank_propagation_step(network, pairs) as with_inflow:
        for momentum in _chebyshev_weights(damping):
            previous_state = state
            next_state = (
                with_inflow(state)
                .withColumn("stepped", 1 - damping + damping * F.col("inflow"))
                .select(
                    *degrees.columns,
                    updated_rank,
                    (
                        F.col("earlier_rank")
                        + momentum * (updated_rank - F.col("earlier_rank"))
                    ).alias("rank"),
                    F.col("rank").alias("earlier_rank"),
                )
            )
            state, convergence = materialize_and_measure(
                next_state,
                residual=F.max(
                    F.abs(updated_rank - F.col("earlier_rank")) / clamped_rank
                ),
                spread=F.max(clamped_rank / F.col("link_weight"))
                / F.min(clamped_rank / F.col("link_weight")),
            )
            drop_materialized(previous_state)
            # Error bound: a residual can persist only until damping offsets the max/min ratio of rank per edge weight.
            error_factor = math.log(convergence["spread"], 1 / damping) + 1 / (
                1 - damping
            )
            if convergence["residual"] * error_factor <= tolerance:
                break
    drop_materialized(pairs, degrees)
    return state.select(
        *degrees.columns, (updated_rank / stats["products"]).alias("centrality")
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


@contextmanager
def _rank_propagation_step(
    network: CoPurchaseNetwork, pairs: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that distributes rank along edges and adds each product's incoming total as ``inflow``."""

    def with_inflow(state: DataFrame) -> DataFrame:
        shares = state.select(
            "product_id", (F.col("rank") / F.col("link_weight")).alias("share")
        )
        inflows = [
            join_pairs(shares).selectExpr(
                "other_product_id AS product_id", "share * shared_orders AS inflow"
            )
        ]
        if network.has_bulk:
            # In a bulk basket, each product receives the basket's total share minus its own.
            item_shares = join_bulk_by_product(shares)
            basket_totals = item_shares.groupBy("order_id").agg(
                F.sum("share").alias("inflow")
            )
            inflows += [
                join_bulk_by_order(basket_totals),
                item_shares.selectExpr("product_id", "-share AS inflow"),
            ]
        state_aggs = (
            F.max(name).alias(name)
            for name in ("neighbors", "link_weight", "rank", "earlier_rank")
        )
        return (
            union_all([state, *inflows])
            .groupBy("product_id")
            .agg(F.sum("inflow").alias("inflow"), *state_aggs)
        )

    with ExitStack() as stack:
        join_pairs = stack.enter_context(repeated_join(pairs, "product_id"))
        if network.has_bulk:
            join_bulk_by_product = stack.enter_context(
                repeated_join(network.bulk_items, "product_id")
            )
            join_bulk_by_order = stack.enter_context(
                repeated_join(network.bulk_items, "order_id")
            )
        yield with_inflow
