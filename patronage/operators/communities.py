"""Community detection on a weighted graph using a parallel variant of the Louvain method.

Nodes move to the neighbouring community with the largest modularity gain. On convergence, each community is contracted
into one node of a coarser graph and the search repeats (Blondel et al., "Fast unfolding of communities in large
networks", 2008). Unlike label propagation, this does not let a hub collapse the graph into a single community.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.groups import union_all
from patronage.operators.joins import hot_keys, null_safe_join, repeated_join
from patronage.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_and_measure,
)

# Simultaneous moves can cancel each other's gains, so a level also ends after this many consecutive stalled sweeps.
_MAX_STALLED_SWEEPS = 3


class _Graph(NamedTuple):
    """A reusable join to the edges on ``target``, and the hashes of hub nodes with too many edges for one task."""

    join: Callable[[DataFrame], DataFrame]
    hubs: list[int]

    def summed(self, edges: DataFrame, *group_cols: str) -> DataFrame:
        """Sum weights by source and ``group_cols``, partitioning by source alone to avoid downstream shuffles."""

        def sum_weights(df: DataFrame) -> DataFrame:
            return df.groupBy("source", *group_cols).agg(
                F.sum("weight").alias("weight")
            )

        if self.hubs:
            is_hub = F.xxhash64("source").isin(self.hubs)
            edges = union_all(
                [edges.filter(~is_hub), sum_weights(edges.filter(is_hub))]
            )
        return sum_weights(edges.repartition("source"))


@contextmanager
def _prepare_graph(edges: DataFrame) -> Iterator[_Graph]:
    with repeated_join(edges, "target") as join:
        yield _Graph(join, list(hot_keys(edges, "source")["source"]))


def find_communities(edges: DataFrame, *, tolerance: float = 0.005) -> DataFrame:
    """Assign each ``node`` to a ``community``, labelled with one of the graph's node IDs.

    ``edges`` has ``source``, ``target`` and an integer ``weight``, and lists each edge once in each direction.
    Both sweeps and levels stop when their modularity gain falls below ``tolerance``. A final refinement reruns local
    moving on the original nodes, starting from the communities found.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    edges, metrics = materialize_and_measure(edges, total=F.sum("weight"))
    nodes = materialize(
        edges.groupBy(F.col("source").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
    )
    search = _CommunitySearch(metrics["total"] or 1, tolerance)
    with _prepare_graph(edges) as graph:
        assignments, _ = search.settle(graph, search.levels(graph, nodes))
    drop_materialized(edges, nodes)
    return assignments.select("node", "community")


class _CommunitySearch:
    def __init__(self, total_weight: int, tolerance: float):
        self.total_weight = total_weight
        self.tolerance = tolerance
        self.draws = count()

    def levels(self, graph: _Graph, nodes: DataFrame) -> DataFrame:
        """Run this level and all coarser ones recursively, and return the materialized community assignments."""
        state, gain = self.settle(
            graph, materialize(nodes.withColumn("community", F.col("node")))
        )
        if gain < self.tolerance:
            return state
        # Keep only inter-community edges. Internal edges are still counted in the community's degree.
        weights = graph.summed(
            graph.join(state.selectExpr("node AS target", "community")), "community"
        )
        labelled = weights.join(
            state.selectExpr("node AS source", "community AS home").hint(
                "shuffle_hash"
            ),
            "source",
        )
        community_edges = (
            labelled.filter("home != community")
            .groupBy("home", "community")
            .sum("weight")
        )
        edges = materialize(community_edges.toDF("source", "target", "weight"))
        with _prepare_graph(edges) as coarse_graph:
            coarse_state = self.levels(
                coarse_graph,
                state.groupBy("community").sum("degree").toDF("node", "degree"),
            )
        mapping = coarse_state.selectExpr("node AS community", "community AS final")
        assignments = materialize(
            state.join(mapping, "community").selectExpr(
                "node", "degree", "final AS community"
            )
        )
        drop_materialized(state, edges, coarse_state)
        return assignments

    def settle(self, graph: _Graph, state: DataFrame) -> tuple[DataFrame, float]:
        """Run local moving on a materialized ``state`` until it stops improving. Return the new state and the gain."""
        total_gain = 0.0
        best_modularity = -math.inf
        stalled_sweeps = 0
        while stalled_sweeps < _MAX_STALLED_SWEEPS:
            # Update one random half of the nodes at a time. Moving all at once would make neighbours oscillate.
            seed = next(self.draws)
            gain = 0.0
            modularity = 0.0
            for batch in range(2):
                next_state, metrics = materialize_and_measure(
                    self._move(graph, state, seed, batch),
                    gain=F.sum("gain"),
                    standing=F.sum("standing"),
                )
                drop_materialized(state)
                state = next_state
                gain = gain + 2 * (metrics["gain"] or 0)
                modularity = modularity + (metrics["standing"] or 0)
            total_gain += gain
            if gain < self.tolerance:
                break
            stalled_sweeps, best_modularity = (
                (0, modularity)
                if modularity > best_modularity + self.tolerance / 2
                else (stalled_sweeps + 1, best_modularity)
            )
        return state, total_gain

    def _move(
        self, graph: _Graph, state: DataFrame, seed: int, batch: int
    ) -> DataFrame:
        """Assign each node in ``batch`` to the highest-scoring of its current and neighbouring communities.

        A node's score is its edge weight into the community minus its expected weight to the other members, divided
        by the total weight. The scores in the current communities (``standing``) sum to approximately the modularity.
        """
        in_batch = f"pmod(xxhash64('{seed}', source), 2) = {batch}"
        volumes = state.groupBy("community").agg(F.sum("degree").alias("volume"))
        nodes = null_safe_join(
            state.select("node", "degree", "community"), volumes, ["community"], "inner"
        )
        neighbour_communities = graph.join(
            nodes.selectExpr("node AS target", "community", "volume")
        ).filter(in_batch)
        current_communities = nodes.selectExpr(
            "node AS source", "community", "volume", "0 AS weight"
        )
        weights = graph.summed(
            union_all([neighbour_communities, current_communities]),
            "community",
            "volume",
        )
        assignments = state.selectExpr("node AS source", "degree", "community AS home")
        candidates = weights.join(assignments.hint("shuffle_hash"), "source")

        expected_weight = f"degree * ((volume - if(community = home, degree, 0)) / {self.total_weight})"
        score = f"(weight - {expected_weight}) / {self.total_weight}"
        moves = candidates.groupBy("source").agg(
            F.max("degree").alias("degree"),
            F.expr(
                f"max(struct({score} AS score, community = home, xxhash64(source, community), community)) AS best"
            ),
            F.expr(f"max(if(community = home, {score}, NULL)) AS own"),
        )
        current_score = f"if({in_batch}, own, 0) AS standing"
        return moves.selectExpr(
            "source AS node",
            "degree",
            "best.community",
            "best.score - own AS gain",
            current_score,
        )
