"""Community detection on co-purchased products, independent of catalogue categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.communities import find_communities
from patronage.operators.groups import union_all
from patronage.operators.joins import matching, anti_join
from patronage.operators.sequence import with_sequence
from patronage.sources.scratch import materialize

# Rings for baskets up to this size are built from a single-row array. Larger baskets get the same rings via a sort.
LARGEST_LISTED_BASKET = 10_000
# Up to this many products, every permutation gives the same ring.
_MAX_CLIQUE_RING_SIZE = 3


def detect_product_communities(
    items: DataFrame, *, rings: int = 6, tolerance: float = 0.005
) -> DataFrame:
    """Return each product's community id (the smallest product id in the community) and community size.

    Each basket, regardless of size, connects its products in ``rings`` cycles, each shuffled independently. Every
    product in the basket therefore gets the same total edge weight, spread evenly over the others in expectation, and
    the graph grows linearly with the order lines. Iteration stops when the modularity gain falls below ``tolerance``.
    A product that was never bought with another forms a singleton community.
    """
    # Use the hash of the product id as the node id. A collision would only put two products in the same community.
    items = items.withColumn("node", F.xxhash64("product_id"))
    labels = find_communities(_build_ring_edges(items, rings), tolerance=tolerance)
    nodes = items.select("product_id", "node").distinct()
    members = materialize(
        nodes.join(labels, "node", "left").withColumn(
            "community", F.coalesce("community", "node")
        )
    )
    communities = members.groupBy("community").agg(
        F.min("product_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return members.join(materialize(communities), "community").select(
        "product_id", "community_id", "community_size"
    )


def _build_ring_edges(items: DataFrame, rings: int) -> DataFrame:
    basket_sizes = items.groupBy("order_id").count()
    large = materialize(
        basket_sizes.filter(F.col("count") > LARGEST_LISTED_BASKET).select("order_id")
    )
    if large.isEmpty():
        pairs = _ring_neighbours_from_arrays(items, rings)
    else:
        array_pairs = _ring_neighbours_from_arrays(
            anti_join(items, large, "order_id"), rings
        )
        pairs = union_all(
            [
                array_pairs,
                _ring_neighbours_from_sort(
                    materialize(matching(items, large, "order_id")), rings
                ),
            ]
        )
    endpoints = F.least("node", "next").alias("low"), F.greatest("node", "next").alias(
        "high"
    )
    edges = (
        pairs.filter("node != next")
        .groupBy(*endpoints)
        .agg(F.sum("weight").alias("weight"))
    )
    return edges.select(
        F.stack(F.lit(2), "low", "high", "high", "low").alias("source", "target"),
        "weight",
    )


def _ring_hashes(rings: int) -> Column:
    return F.array(
        *(F.xxhash64(F.lit(ring_index), "order_id") for ring_index in range(rings))
    )


def _ring_neighbours_from_arrays(items: DataFrame, rings: int) -> DataFrame:
    """Pair each ``node`` with the ``next`` in its ring. ``weight`` is the number of rings the pair represents."""
    baskets = (
        items.groupBy("order_id")
        .agg(F.collect_list("node").alias("nodes"))
        .filter(F.size("nodes") > 1)
    )
    is_clique = F.size("nodes") <= _MAX_CLIQUE_RING_SIZE
    seeded = baskets.select(
        "nodes",
        F.when(is_clique, rings).otherwise(1).alias("weight"),
        F.explode(
            F.when(is_clique, _ring_hashes(1)).otherwise(_ring_hashes(rings))
        ).alias("ring"),
    )
    shuffled = F.sort_array(
        F.transform(
            "nodes", lambda node: F.struct(F.xxhash64("ring", node), node.alias("node"))
        )
    )
    ring_nodes = seeded.select(
        "weight",
        F.when(is_clique, F.col("nodes")).otherwise(shuffled["node"]).alias("node"),
    )
    next_nodes = F.concat(F.slice("node", 2, F.size("node")), F.slice("node", 1, 1))
    return ring_nodes.withColumn("next", next_nodes).select(
        F.inline(F.arrays_zip("node", "next")), "weight"
    )


def _ring_neighbours_from_sort(items: DataFrame, rings: int) -> DataFrame:
    """Like :func:`_ring_neighbours_from_arrays`, for materialized baskets that may be too large for one task."""
    members = items.select("node", F.explode(_ring_hashes(rings)).alias("ring"))
    sequenced = with_sequence(
        members,
        [F.xxhash64("ring", "node"), F.col("node")],
        within="ring",
        value=F.col("node"),
    )
    return sequenced.selectExpr(
        "node", "coalesce(sequence.following, sequence.first) AS next", "1 AS weight"
    )
