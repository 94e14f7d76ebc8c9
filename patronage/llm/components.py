"""Connected components over the edges found by the near-duplicate operators."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.steps import store, materialize_with_metrics
from patronage.sources.scratch import drop_materialized


def find_connected_components(
    links: DataFrame, *, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``id`` of a two-column undirected edge list to ``component_id``, its component's smallest id.

    In each iteration, every task contracts its partition into star graphs, then every edge is rewired to the smallest
    known neighbours of its endpoints. This halves all paths, and a high-degree node is only ever used as the key of an
    aggregation or a plain join.
    """
    edges, metrics = materialize_with_metrics(
        links.toDF("id", "parent"), links=F.count("*")
    )
    while True:
        num_partitions = max(1, math.ceil(metrics["links"] / links_per_task))
        stars = store(
            edges.repartition(num_partitions).mapInArrow(_contract_edges, edges.schema)
        )
        min_parents = store(
            stars.groupBy("id")
            .agg(F.min("parent").alias("lowest"))
            .coalesce(num_partitions)
        )
        joined = stars.join(min_parents, "id").join(
            min_parents.toDF("parent", "onward"), "parent", "left"
        )
        is_min_parent = F.col("parent") == F.col("lowest")
        rewired = joined.select(
            F.when(is_min_parent, F.col("id")).otherwise(F.col("lowest")).alias("id"),
            F.coalesce("onward", "parent").alias("parent"),
        )
        drop_materialized(edges)
        if (
            joined.filter(~is_min_parent | F.col("onward").isNotNull())
            .coalesce(num_partitions)
            .isEmpty()
        ):
            drop_materialized(stars)
            return min_parents.toDF("id", "component_id")
        edges, metrics = materialize_with_metrics(rewired, links=F.count("*"))
        drop_materialized(stars, min_parents)


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        yield pa.record_batch(
            list(compute_star_edges(*(col.to_numpy() for col in edges.columns))),
            schema=edges.schema,
        )
