"""Connected components by randomized contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import hot_keys, salted_join
from patronage.sources.scratch import drop_materialized, materialize

_ENDPOINT_COLUMNS = ("left", "right")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component``, given a two-column table of undirected edges.

    A component is labelled with its smallest node ID. In each iteration, every node merges into the node with the
    smallest hash among itself and its neighbours. This shrinks the graph by a constant fraction regardless of its
    shape, so the iteration count is logarithmic in the size of the largest component, and a hub is only ever the key
    of an aggregation or a salted join (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(_deduplicate_edges(edge_list.toDF(*_ENDPOINT_COLUMNS)))
    mappings = []
    for iteration in count():
        mappings.append(materialize(_choose_targets(edges, iteration)))
        edges, previous_edges = materialize(_contract_edges(edges, mappings[-1])), edges
        drop_materialized(previous_edges)
        if edges.isEmpty():
            break

    # Compose the mappings in reverse order so that each join is only as large as that iteration's graph.
    assignments = mappings.pop()
    while mappings:
        final_targets = assignments.toDF("target", "final")
        resolved = mappings.pop().join(final_targets, "target", "left")
        assignments = resolved.select(
            "node", F.coalesce("final", "target").alias("target")
        )

    assignments = materialize(assignments)
    component_ids = materialize(
        assignments.groupBy("target").agg(F.min("node").alias("component"))
    )
    return salted_join(assignments, component_ids, "target").select("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("left") != F.col("right"))
    return non_loops.select(
        F.least(*_ENDPOINT_COLUMNS).alias("left"),
        F.greatest(*_ENDPOINT_COLUMNS).alias("right"),
    ).distinct()


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("end")
        )
        for column in _ENDPOINT_COLUMNS
    ]
    candidates = edges.select(
        F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("node"),
        F.least(*endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer").end.alias("target"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    hot = hot_keys(edges, *_ENDPOINT_COLUMNS)
    for column in _ENDPOINT_COLUMNS:
        edges = (
            salted_join(edges, mapping.toDF(column, "target"), column, hot=hot)
            .drop(column)
            .withColumnRenamed("target", column)
        )
    return _deduplicate_edges(edges)
