"""Cover dense clusters of near-duplicate vectors with balls to count links exactly without enumerating pairs.

Angular distance satisfies the triangle inequality, so all vectors within half the angle threshold of a centroid are
linked to each other. The centroids and radii of two balls are usually enough to decide that all or none of their
members are linked. A vector outside any dense cluster is a singleton ball of radius 0.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import compute_columns
from patronage.llm.directions import (
    VALUES_PER_BATCH,
    compute_hyperplane_hashes,
    normalize_rows,
)
from patronage.llm.steps import store, materialize_with_metrics
from patronage.operators.joins import hot_keys, salted_join
from patronage.sources.scratch import drop_materialized

# Enough hyperplanes to separate unrelated vectors while splitting a dense cluster of any size into only a few cells.
_CELL_BITS = 24
# Padding added to every radius. It exceeds the floating-point error of an angle.
_EPSILON = 1e-6


@dataclass(frozen=True)
class BallCover:
    """The ``points`` with their assigned ``ball``, and the ``balls``, keyed by their smallest point ``id``.

    Each ball has a ``space``, a centroid (``vector``), a ``radius`` and a ``size`` (the total copies of its points).
    """

    points: DataFrame
    balls: DataFrame


def build_ball_cover(
    points: DataFrame, max_angle: float, min_cell_size: int
) -> BallCover:
    """Build a ball cover from distinct vectors with ``id``, ``space``, ``vector`` and ``copies`` columns.

    Each LSH cell with at least ``min_cell_size`` vectors gets a ball around its centroid.
    """

    def hash_to_cells(vectors: pa.ListArray) -> list[pa.Array]:
        return [
            pa.array(compute_hyperplane_hashes(vectors, 1, _CELL_BITS, seed=0).ravel())
        ]

    hashed = compute_columns(
        points,
        F.col("vector"),
        points.columns,
        "cell long",
        hash_to_cells,
        VALUES_PER_BATCH,
    )
    bucketed = store(hashed.withColumn("cell", F.xxhash64("space", "cell")))
    dense_cells = (
        bucketed.groupBy("cell").count().filter(F.col("count") >= min_cell_size)
    )
    hot_cells = hot_keys(bucketed, "cell")
    values = salted_join(bucketed, dense_cells, "cell", hot=hot_cells).select(
        "cell", F.posexplode(_normalize_vector("vector"))
    )
    means = values.groupBy("cell", "pos").agg(F.avg("col").alias("mean"))
    centroid = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].cast(
        bucketed.schema["vector"].dataType
    )
    centroids = store(means.groupBy("cell").agg(centroid.alias("centre")))

    products = F.zip_with(
        _normalize_vector("vector"), _normalize_vector("centre"), lambda x, y: x * y
    )
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    angle = F.acos(F.least(F.coalesce(cosine, F.lit(-1.0)), F.lit(1.0))) + _EPSILON
    with_angles = salted_join(bucketed, centroids, "cell", hot=hot_cells).withColumn(
        "angle", angle
    )
    members = store(
        with_angles.filter(F.col("angle") <= max_angle / 2).drop("vector", "centre")
    )
    ball_stats = members.groupBy("cell", "space").agg(
        F.min("id").alias("ball"),
        F.max("angle").alias("radius"),
        F.sum("copies").alias("size"),
    )
    clusters = store(ball_stats.join(centroids, "cell"))

    assignments = salted_join(
        members, clusters.select("cell", "ball"), "cell", hot=hot_cells
    ).select("id", "ball")
    with_balls = store(bucketed.drop("cell").join(assignments, "id", "left"))
    drop_materialized(bucketed, centroids, members)
    singletons = with_balls.filter("ball IS NULL").selectExpr(
        "id", "space", "vector", "0D AS radius", "copies AS size"
    )
    balls = singletons.union(
        clusters.select("ball", "space", "centre", "radius", "size")
    )
    return BallCover(with_balls.withColumn("ball", F.coalesce("ball", "id")), balls)


def settle(
    cover: BallCover, candidates: DataFrame, max_angle: float, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ball pairs with at least one link, and each point's ``ball`` and ``n_links``.

    ``candidates`` has one row per pair whose ``gap`` is at most ``max_angle``, with ``id`` less than ``neighbour``.
    The returned pairs include the ``cosine`` similarity of their centroids.
    """
    ball_stats = cover.balls.select("id", "radius", "size")
    joined = candidates.join(ball_stats, "id").join(
        ball_stats.toDF("neighbour", "other_radius", "other_size"), "neighbour"
    )
    radii = F.col("radius") + F.col("other_radius")
    flagged = joined.withColumns(
        {
            "cosine": F.cos(F.col("gap") + radii),
            "is_open": F.col("gap") + 2 * radii > max_angle,
        }
    )
    pairs, metrics = materialize_with_metrics(flagged, open=F.count_if("is_open"))

    links = pairs.filter("NOT is_open")
    partial_counts = links.select("id", "other_size").union(
        links.select("neighbour", "size")
    )
    partial_counts = partial_counts.union(
        ball_stats.select("id", F.col("size") - 1)
    ).toDF("ball", "n_links")
    ball_counts = partial_counts.groupBy("ball").agg(F.sum("n_links").alias("n_links"))
    counts = salted_join(cover.points.select("id", "ball"), ball_counts, "ball")
    if metrics["open"]:
        hits = _compare_members(
            cover.points, pairs.filter("is_open"), max_angle, tile_rows
        )
        matched = hits.select(
            F.least("host", "ball").alias("id"),
            F.greatest("host", "ball").alias("neighbour"),
        ).distinct()
        links = links.unionByName(pairs.join(matched, matched.columns, "left_semi"))
        counts = (
            counts.unionByName(hits.drop("host"))
            .groupBy("id", "ball")
            .agg(F.sum("n_links").alias("n_links"))
        )
    return links.select("id", "neighbour", "cosine"), counts


def _normalize_vector(vector_col: str) -> Column:
    def divide_by_norm(norm: Column) -> Column:
        return F.transform(vector_col, lambda x: F.try_divide(x, norm))

    return F.aggregate(
        vector_col, F.lit(0.0), lambda acc, x: F.hypot(acc, x), divide_by_norm
    )


def _compare_members(
    points: DataFrame, pairs: DataFrame, max_angle: float, tile_rows: int
) -> DataFrame:
    """Compute partial link counts per point for ball pairs whose radius bounds are inconclusive.

    The larger ball of each pair is the ``host``. Its points are compared in tiles with those of all its paired balls.
    """

    def count_links(tile: pa.Table) -> pa.Table:
        unit_vectors = normalize_rows(
            tile["vector"].combine_chunks().flatten().to_numpy(), len(tile)
        )
        in_host = tile["at_home"].to_numpy()
        copies = tile["copies"].to_numpy()
        is_linked = (
            np.arccos((unit_vectors[in_host] @ unit_vectors[~in_host].T).clip(-1, 1))
            <= max_angle
        )
        hits = np.zeros(len(tile), np.int64)
        hits[in_host], hits[~in_host] = (
            is_linked @ copies[~in_host],
            copies[in_host] @ is_linked,
        )
        return (
            tile.select(["id", "ball", "host"])
            .append_column("n_links", pa.array(hits))
            .filter(hits > 0)
        )

    host = (
        F.when(F.col("size") >= F.col("other_size"), F.col("id"))
        .otherwise(F.col("neighbour"))
        .alias("host")
    )
    balls_by_host = pairs.select(
        host, F.explode(F.array("id", "neighbour")).alias("ball")
    ).distinct()
    members = store(
        salted_join(points, balls_by_host, "ball").withColumn(
            "at_home", F.col("ball") == F.col("host")
        )
    )
    sides = {"host_part": F.col("at_home"), "guest_part": ~F.col("at_home")}
    part_counts = (
        F.ceil(F.count_if(side) / tile_rows).alias(name) for name, side in sides.items()
    )
    tiled = salted_join(members, members.groupBy("host").agg(*part_counts), "host")
    for name, side in sides.items():
        own_part = F.array(F.pmod(F.xxhash64("id"), name))
        all_parts = F.sequence(F.lit(0), F.col(name) - 1)
        tiled = tiled.withColumn(
            name, F.explode(F.when(side, own_part).otherwise(all_parts))
        )
    schema = members.select(
        "id", "ball", "host", F.col("copies").alias("n_links")
    ).schema
    hits = store(tiled.groupBy("host", *sides).applyInArrow(count_links, schema))
    drop_materialized(members)
    return hits
