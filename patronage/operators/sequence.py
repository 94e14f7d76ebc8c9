"""Skew-tolerant row numbering and lag/lead values for groups that may be too large for one task."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.key_ranges import (
    get_range_count,
    sort_key,
    collect_sorted_sample,
    with_range_number,
)

# Number of keys sampled per range boundary. Oversampling keeps the range sizes balanced.
_SAMPLES_PER_RANGE = 16
_CHUNK_CONTEXT_COLUMNS = ("_before", "_total", "_first", "_previous", "_following")


def with_sequence(
    df: DataFrame,
    order_by: Sequence[Column],
    *,
    within: str | None = None,
    value: Column | None = None
) -> DataFrame:
    """Add a ``sequence`` struct column with each row's position and neighbouring values in its sorted group.

    The fields are ``position`` (1-based), ``size`` (the group's row count), and three derived from ``value``:
    ``first`` (its value in the group's first row), ``previous`` (the last non-null value before this row) and
    ``following`` (its value in the next row). Regular groups use a plain window. Hot groups are split into
    chunks across a number of tasks proportional to their share of the rows.

    ``df`` is scanned several times, so it should be materialized. ``order_by`` lists ascending sort expressions,
    which must order the rows of each group without ties.
    """
    # Groups only need to be contiguous, so sort by their hashes, which compare faster than long ids.
    group_col = F.col(within) if within else F.lit(0)
    keyed_df = df.withColumns(
        {"_group": group_col, "_value": F.lit(0) if value is None else value}
    )
    keyed_df = keyed_df.withColumn("_hash", F.xxhash64("_group"))
    key = sort_key(F.col("_hash"), *order_by)

    hot_bounds = _find_hot_group_boundaries(keyed_df.select(key))
    chunked_df = with_range_number(
        keyed_df,
        "_range",
        key,
        [[bound for keys in hot_bounds.values() for bound in keys]],
    )
    if hot_bounds:
        context_df = _build_chunk_context(
            chunked_df.filter(F.col("_hash").isin(*hot_bounds)), key
        )
        join_condition = F.expr("_group <=> _piece_group AND _range = _piece_range")
        chunked_df = chunked_df.join(F.broadcast(context_df), join_condition, "left")
    else:
        chunked_df = chunked_df.withColumns(
            dict.fromkeys(_CHUNK_CONTEXT_COLUMNS, F.lit(None))
        )

    window = Window.partitionBy("_group", "_range").orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    position = F.row_number().over(window).cast("long")
    size = F.count("*").over(full_window)
    next_value = F.when(position < size, F.lead("_value").over(window)).otherwise(
        F.col("_following")
    )
    sequence = F.struct(
        (position + F.coalesce("_before", F.lit(0))).alias("position"),
        F.coalesce("_total", size).alias("size"),
        F.when(F.col("_before") > 0, F.col("_first"))
        .otherwise(F.first("_value").over(full_window))
        .alias("first"),
        F.coalesce(
            F.last("_value", ignorenulls=True).over(preceding_window), "_previous"
        ).alias("previous"),
        next_value.alias("following"),
    )
    return chunked_df.select(*df.columns, sequence.alias("sequence"))


def _find_hot_group_boundaries(keys_df: DataFrame) -> dict[int, list[dict]]:
    """Return ascending range boundaries, keyed by group hash, for groups that span at least one full range."""
    sample = collect_sorted_sample(
        keys_df.toDF("key"),
        keys_df.count(),
        get_range_count(keys_df) * _SAMPLES_PER_RANGE,
    )
    by_group = groupby(
        (row["key"] for row in sample[::_SAMPLES_PER_RANGE]), lambda key: key["part_0"]
    )
    boundaries = {group_hash: list(group_keys) for group_hash, group_keys in by_group}
    return {
        group_hash: group_keys
        for group_hash, group_keys in boundaries.items()
        if len(group_keys) > 1
    }


def _build_chunk_context(hot_df: DataFrame, key: Column) -> DataFrame:
    """Compute the row offset, group size and cross-chunk values for each chunk of a hot group.

    The result has at most two rows per boundary.
    """
    chunk_stats = hot_df.groupBy("_group", "_range").agg(
        F.count("*").alias("size"),
        F.min_by("_value", key).alias("head"),
        F.max_by("_value", F.when(F.col("_value").isNotNull(), key)).alias("tail"),
    )
    group_window = Window.partitionBy("_group")
    ordered_window = group_window.orderBy("_range")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return chunk_stats.select(
        F.col("_group").alias("_piece_group"),
        F.col("_range").alias("_piece_range"),
        F.sum("size").over(preceding_window).alias("_before"),
        F.sum("size").over(group_window).alias("_total"),
        F.first("head").over(ordered_window).alias("_first"),
        F.last("tail", ignorenulls=True).over(preceding_window).alias("_previous"),
        F.lead("head").over(ordered_window).alias("_following"),
    )
