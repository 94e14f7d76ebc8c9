"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Random hyperplane LSH initializes each vector's neighbour list. Each iteration then joins neighbours of neighbours:
all vectors that share a hub are compared pairwise, and each keeps its nearest candidates so far. A list saturated
with links (pairs that meet the similarity threshold) grows to hold them all. On convergence, recall is audited against
brute force, and the search restarts with new hyperplanes until it reaches the target.

Exact duplicates and dense clusters of near-duplicates are each collapsed into one ball, so neighbour lists do not grow
with cluster size. The search measures the angular ``gap`` between balls, which for two single vectors is their angle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.balls import build_ball_cover, settle
from patronage.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    compute_columns,
    slices,
)
from patronage.llm.components import find_connected_components
from patronage.llm.directions import (
    VALUES_PER_BATCH,
    compute_angular_gaps,
    compute_hyperplane_hashes,
    normalize_rows,
)
from patronage.llm.steps import store, materialize_with_metrics
from patronage.operators.groups import union_all
from patronage.operators.joins import salted_join
from patronage.sources.scratch import drop_materialized

_TABLES_PER_RESTART = 8
_CODE_BITS = 40
_AUDIT_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for the nearest-neighbour search.

    ``neighbours`` is the size of a neighbour list unless the vector has more links. About ``tile_rows`` vectors are
    compared at once. ``crowd`` is the minimum number of near-duplicates needed to form a ball.

    The recall audit samples ``audit_share`` of the vectors by hash (at least about ``audit_rows``) and compares them
    with all rows. The sample grows until it contains ``audit_linked`` vectors with links, or all vectors. Recall is the
    fraction of true links found, averaged over the sampled vectors that have any. The search fails if recall is still
    below ``min_recall`` after ``max_starts`` attempts.
    """

    threshold: float = 0.93
    neighbours: int = 8
    tile_rows: int = 512
    audit_rows: int = 2000
    min_recall: float = 0.99
    max_starts: int = 32
    crowd: int = 16
    audit_share: float = 0.05
    audit_linked: int = 300

    @property
    def max_angle(self) -> float:
        """The maximum angle, in radians, between two linked vectors."""
        return float(np.arccos(self.threshold))


@dataclass(frozen=True)
class SimilarityGraph:
    """Each ``id`` with its ``n_links`` and ``representative``, the links between representatives, and audited recall.

    Vectors that share a representative are all linked to each other; invalid vectors have no representative. Two
    representatives (``id`` less than ``neighbour``) are linked if any of their vectors are, and ``cosine`` is the
    similarity of their centroids. ``recall`` is None if a full audit finds no two representatives within the threshold.
    """

    members: DataFrame
    links: DataFrame
    recall: float | None


def build_similarity_graph(
    rows: DataFrame,
    search: SearchConfig = SearchConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> SimilarityGraph:
    """Search for vector pairs whose cosine similarity, computed in double precision, is at least the threshold.

    Only vectors with the same dimension and label are compared; pass ``label_col=None`` to ignore labels. A row gets no
    links if its label is null, or if its vector is null, empty, all zeros or has a null or non-finite component.
    Duplicate rows count once, rows with a null id are dropped, and ties between neighbours are broken by id.
    """
    label = F.col(label_col) if label_col else F.lit(0)
    vector = F.col(vector_col)
    if dict(rows.dtypes)[vector_col] != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    space = F.when(is_valid, F.xxhash64(label, F.size(vector)))
    inputs = rows.select(
        F.col(id_col).alias("id"), space.alias("space"), vector.alias("vector")
    ).filter("id IS NOT NULL")
    by_vector = inputs.filter("space IS NOT NULL").groupBy("space", "vector")
    points = store(
        by_vector.agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies"))
    )
    matched = inputs.join(
        points.selectExpr("space", "vector", "id AS point"), ["space", "vector"], "left"
    )
    id_to_point = store(matched.groupBy("id").agg(F.min("point").alias("point")))

    cover = build_ball_cover(points, search.max_angle, search.crowd)
    candidates, recall = _run_nn_descent(cover.balls, search)
    links, counts = settle(cover, candidates, search.max_angle, search.tile_rows)
    point_counts = counts.selectExpr("id AS point", "n_links", "ball AS representative")
    members = store(
        salted_join(id_to_point, point_counts, "point", "left")
        .drop("point")
        .fillna({"n_links": 0})
    )
    drop_materialized(points, id_to_point, candidates)
    return SimilarityGraph(members, links, recall)


def find_near_duplicates(
    graph: SimilarityGraph, *, id_col: str = "vec_id"
) -> DataFrame:
    """Return each vector's id, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept`` flag.

    Exact duplicates are linked to each other and to all copies of their neighbours. Empty input gives an empty result.
    """
    components = find_connected_components(
        graph.links.select("id", "neighbour")
    ).withColumnRenamed("id", "representative")
    component = F.coalesce("component_id", "representative", "id")
    return salted_join(graph.members, components, "representative", "left").select(
        F.col("id").alias(id_col),
        "n_links",
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def _run_nn_descent(
    vectors: DataFrame, search: SearchConfig
) -> tuple[DataFrame, float | None]:
    """Return the pairs found within the angle threshold, each with its ``gap``, and the audited recall."""
    true_links = _build_audit_ground_truth(vectors, search)
    graph = None
    for start in range(search.max_starts):
        graph, changed = _update(
            graph,
            _assign_lsh_buckets(vectors, search, start),
            vectors,
            search,
            across_parts=False,
        )
        while changed:
            graph, changed = _update(
                graph, _build_neighbourhoods(graph), vectors, search, across_parts=True
            )
        recall = _estimate_recall(graph.filter("is_link"), union_all(true_links))
        if recall is None or recall >= search.min_recall:
            by_pair = graph.filter("is_link").groupBy(
                F.least("id", "neighbour"), F.greatest("id", "neighbour")
            )
            candidates = store(by_pair.agg(F.min("gap")).toDF("id", "neighbour", "gap"))
            drop_materialized(graph, *true_links)
            return candidates, recall
    raise RuntimeError(
        f"Recall stayed below {search.min_recall}. Allow more starts, neighbours or rows in a tile."
    )


def _assign_lsh_buckets(
    vectors: DataFrame, search: SearchConfig, start: int
) -> DataFrame:
    """Assign each vector to one LSH bucket (``hub``) per table, using enough hash bits for about a tile per bucket."""

    def hash_vectors(batch: pa.ListArray) -> list[pa.Array]:
        hashes = compute_hyperplane_hashes(
            batch, _TABLES_PER_RESTART, _CODE_BITS, seed=start
        )
        return [
            to_list_array(
                hashes.ravel(), np.arange(len(batch) + 1) * _TABLES_PER_RESTART
            )
        ]

    num_buckets = F.pow(
        2, F.greatest(F.ceil(F.log2(F.count("*") / search.tile_rows)), F.lit(0))
    ).cast("long")
    hashed = compute_columns(
        vectors,
        F.col("vector"),
        ["id", "space"],
        "codes array<long>",
        hash_vectors,
        VALUES_PER_BATCH,
    )
    with_counts = hashed.join(
        store(vectors.groupBy("space").agg(num_buckets.alias("cells"))), "space"
    )
    exploded = with_counts.select(
        "*", F.posexplode("codes").alias("table", "code")
    ).filter("cells > 1 OR `table` = 0")
    bucket = F.xxhash64("space", F.lit(start), "table", F.col("code") % F.col("cells"))
    return exploded.select(bucket.alias("hub"), "id", F.lit(True).alias("is_new"))


def _build_neighbourhoods(graph: DataFrame) -> DataFrame:
    """Build the neighbourhood of each ``hub``: the hub itself, its neighbours and its reverse neighbours.

    Linked vectors merge their neighbour lists under the smallest id, so a near-duplicate cluster is compared once
    rather than once per member. Links are symmetric and need no reverse edges.
    """
    forward = graph.select(
        F.col("leader").alias("hub"),
        F.explode(F.array("id", "neighbour")).alias("id"),
        "is_new",
    )
    reverse = graph.filter(~F.col("is_link")).select("neighbour", "id", "is_new")
    return (
        forward.union(reverse).groupBy("hub", "id").agg(F.max("is_new").alias("is_new"))
    )


def _update(
    graph: DataFrame | None,
    groups: DataFrame,
    vectors: DataFrame,
    search: SearchConfig,
    *,
    across_parts: bool,
) -> tuple[DataFrame, bool]:
    """Compare the members of every hub that has a new member. Return the updated graph and whether it changed.

    Large hubs are hash-partitioned. Members are compared within each part, and also between parts if ``across_parts``.
    """
    groups = store(groups)
    num_parts = F.ceil(F.count("*") / search.tile_rows).alias("parts")
    changed_hubs = store(
        groups.groupBy("hub")
        .agg(num_parts, F.max("is_new").alias("changed"))
        .filter("changed")
    )
    partitioned = groups.join(changed_hubs, "hub").withColumn(
        "part", F.pmod(F.xxhash64("hub", "id"), "parts")
    )
    other_part = (
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        if across_parts
        else F.col("part")
    )

    if graph is None:
        with_worst_gap = vectors.withColumn("worst", F.lit(None))
    else:
        kth_neighbours = graph.filter(F.col("rank") == search.neighbours)
        with_worst_gap = vectors.join(
            kth_neighbours.selectExpr("id", "gap AS worst"), "id", "left"
        )
    member = F.struct(
        "id", "part", F.coalesce("worst", F.pi()).alias("worst"), "radius", "vector"
    )
    tiled = partitioned.join(with_worst_gap, "id").withColumn("other", other_part)
    tiles = tiled.groupBy(
        "space", "hub", F.least("part", "other"), F.greatest("part", "other")
    )
    schema = vectors.select(
        "id", F.col("id").alias("neighbour"), F.lit(0.0).alias("gap")
    ).schema.toNullable()
    members = tiles.agg(F.collect_list(member).alias("members")).select("members")
    candidates = members.mapInArrow(
        partial(_compare_within_tiles, search), schema
    ).withColumn("is_new", F.lit(True))

    if graph is not None:
        candidates = candidates.union(graph.select(*schema.names, F.lit(False)))
    updated, metrics = materialize_with_metrics(
        _select_nearest_neighbours(candidates, search), entries=F.count_if("is_new")
    )
    drop_materialized(groups, changed_hubs, *([] if graph is None else [graph]))
    return updated, metrics["entries"] > 0


def _compare_within_tiles(
    search: SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each member's links within its tile, plus the nearest candidates that qualify for its neighbour list."""
    for batch in slices(batches, "members", VALUES_PER_BATCH):
        ids, *numeric_cols, vectors = batch["members"].flatten().flatten()
        parts, worst_gaps, radii, values = (
            column.to_numpy() for column in (*numeric_cols, vectors.flatten())
        )
        offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
        buffer = []
        num_buffered = 0
        for start, end in pairwise(
            lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        ):
            unit_vectors = normalize_rows(
                values[offsets[start] : offsets[end]], end - start
            )
            tile_parts = parts[start:end]
            gaps = compute_angular_gaps(
                unit_vectors, radii[start:end], unit_vectors, radii[start:end]
            )
            np.fill_diagonal(gaps, np.inf)
            if tile_parts.min() != tile_parts.max():
                gaps[tile_parts[:, None] == tile_parts] = np.inf
            kth = min(search.neighbours, end - start) - 1
            cutoffs = np.minimum(
                np.partition(gaps, kth, axis=1)[:, kth], worst_gaps[start:end]
            )
            rows, columns = np.nonzero(
                gaps <= cutoffs.clip(min=search.max_angle)[:, None]
            )
            buffer.append((rows + start, columns + start, gaps[rows, columns]))
            num_buffered += len(rows)
            if num_buffered >= VALUES_PER_BATCH or end == len(ids):
                rows, columns, gaps = map(np.concatenate, zip(*buffer))
                yield pa.record_batch(
                    {"id": ids.take(rows), "neighbour": ids.take(columns), "gap": gaps}
                )
                buffer, num_buffered = [], 0


def _select_nearest_neighbours(
    candidates: DataFrame, search: SearchConfig
) -> DataFrame:
    """Keep each vector's k nearest neighbours, or all of its links if it has more than k."""
    by_pair = candidates.repartition("id").groupBy("id", "neighbour")
    deduped = by_pair.agg(F.min("gap").alias("gap"), F.min("is_new").alias("is_new"))
    rank_window = Window.partitionBy("id").orderBy("gap", "neighbour")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_link = F.col("gap") <= search.max_angle
    min_linked_id = F.least(
        "id", F.min(F.when(is_link, F.col("neighbour"))).over(full_window)
    )
    ranked = deduped.withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "is_link": is_link,
            "leader": min_linked_id,
        }
    )
    return ranked.filter(F.col("is_link") | (F.col("rank") <= search.neighbours))


def _build_audit_ground_truth(
    vectors: DataFrame, search: SearchConfig
) -> list[DataFrame]:
    """Materialize the nonzero true link counts of each sampling round. All are empty only if no vector has a link."""
    if not (search.audit_share > 0 and search.audit_linked > 0):
        raise ValueError(
            "The audit needs a share of the vectors, and at least one with links."
        )
    sample_key = F.shiftrightunsigned(F.xxhash64("id"), 11) / 2.0**53
    samples = []
    num_linked = 0
    low = 0.0
    high = max(search.audit_share, search.audit_rows / max(vectors.count(), 1))
    while low < 1 and num_linked < search.audit_linked:
        sample, metrics = materialize_with_metrics(
            _count_true_links(
                vectors, (sample_key >= low) & (sample_key < high), search
            ),
            ids=F.count("*"),
        )
        samples.append(sample)
        num_linked = num_linked + metrics["ids"]
        low = high
        high = 4 * high
    return samples


def _count_true_links(
    vectors: DataFrame, is_audited: Column, search: SearchConfig
) -> DataFrame:
    """Count each audited vector's links by blockwise comparison with all rows, omitting vectors without links."""
    # The margin excludes borderline pairs that rounding could put on either side of the threshold.
    strict_max_angle = search.max_angle - 1e-12

    def count_links(tile: pa.Table) -> pa.Table:
        unit_vectors = normalize_rows(
            tile["vector"].combine_chunks().flatten().to_numpy(), len(tile)
        )
        is_query = tile["is_query"].to_numpy()
        radii = tile["radius"].to_numpy()
        hits = np.zeros(len(tile), np.int64)
        queries = np.flatnonzero(is_query)
        targets = (unit_vectors[~is_query], radii[~is_query])
        for batch in np.array_split(
            queries, len(queries) * len(tile) // VALUES_PER_BATCH + 1
        ):
            hits[batch] = (
                compute_angular_gaps(unit_vectors[batch], radii[batch], *targets)
                <= strict_max_angle
            ).sum(axis=1)
        return pa.table({"id": tile["id"], "hits": hits}).filter(hits > 0)

    audited = vectors.filter(is_audited).withColumn("is_query", F.lit(True))
    combined = audited.union(vectors.withColumn("is_query", F.lit(False)))
    sides = {"query_block": F.col("is_query"), "row_block": ~F.col("is_query")}
    block_counts = (
        F.ceil(F.count_if(side) / _AUDIT_BLOCK_ROWS).alias(name)
        for name, side in sides.items()
    )
    tiled = combined.join(
        store(combined.groupBy("space").agg(*block_counts).filter("query_block > 0")),
        "space",
    )
    for name, side in sides.items():
        own_block = F.array(F.pmod(F.xxhash64("id"), name))
        all_blocks = F.sequence(F.lit(0), F.col(name) - 1)
        tiled = tiled.withColumn(
            name, F.explode(F.when(side, own_block).otherwise(all_blocks))
        )
    hits = tiled.groupBy("space", *sides).applyInArrow(
        count_links, vectors.selectExpr("id", "space AS hits").schema
    )
    return (
        hits.groupBy("id")
        .agg((F.sum("hits") - 1).alias("true_links"))
        .filter("true_links > 0")
    )


def _estimate_recall(links: DataFrame, true_links: DataFrame) -> float | None:
    counts = true_links.join(links.groupBy("id").count(), "id", "left").fillna(
        {"count": 0}
    )
    return counts.agg(
        F.avg(F.least("count", "true_links") / F.col("true_links"))
    ).first()[0]
