"""Order statistics: select the keys at given positions in sort order without a global sort."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.literals import collect_nested, nested_literal
from patronage.operators.key_ranges import (
    MAX_RANGES,
    get_range_count,
    collect_sorted_sample,
    with_range_number,
)

# Only ranges containing a requested position are sorted. This many ranges per position keeps that fraction small.
_RANGES_PER_POSITION = 16


class GroupPositions(NamedTuple):
    """A group's row count and the ascending, 1-based positions of the keys to select."""

    size: int
    positions: Sequence[int]


def select_keys_at_positions(
    keys: DataFrame,
    num_orderings: int,
    row_count: int,
    groups: Sequence[GroupPositions],
) -> list[list[list[dict]]]:
    """Return the sort keys at the requested positions, indexed by ordering and group.

    For each of the ``row_count`` source rows and each ``ordering``, ``keys`` holds the ``key`` and an array of the
    row's ``groups``. Orderings and groups are 0-indexed, and neither grows with the data. The first pass counts the
    keys in each sampled range. The second sorts only the ranges containing a requested position, each independently.
    """
    boundaries = [[] for _ in range(num_orderings)]
    num_ranges = max(
        get_range_count(keys),
        _RANGES_PER_POSITION
        * num_orderings
        * sum(len(group.positions) for group in groups),
    )
    for row in collect_sorted_sample(
        keys.select("ordering", "key"),
        num_orderings * row_count,
        min(num_ranges, MAX_RANGES),
    ):
        boundaries[row["ordering"]].append(row["key"])
    bucketed = with_range_number(
        keys, "range", F.col("key"), boundaries, F.col("ordering")
    )

    targets = [
        _locate_positions_in_ranges(counts, groups)
        for counts in _count_keys(bucketed, boundaries, groups)
    ]
    lookup = nested_literal(
        targets, "array<array<array<struct<group:int,places:array<bigint>>>>>"
    )
    selected = (
        bucketed.select("*", F.inline(F.get(F.get(lookup, "ordering"), "range")))
        .filter("array_contains(groups, group)")
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("ordering", "group", "range").orderBy("key")
            ),
        )
        .filter("array_contains(places, place)")
        .select("ordering", "group", "range", "place", "key")
    )
    result = [[[] for _ in groups] for _ in range(num_orderings)]
    for row in sorted(
        collect_nested(selected), key=lambda row: (row["range"], row["place"])
    ):
        result[row["ordering"]][row["group"]].append(row["key"])
    return result


def _count_keys(
    bucketed: DataFrame,
    boundaries: Sequence[Sequence],
    groups: Sequence[GroupPositions],
) -> list[list[list[int]]]:
    """Count keys by ordering, group and range."""
    counts = [[[0] * (len(bounds) + 1) for _ in groups] for bounds in boundaries]
    memberships = bucketed.select(
        "ordering", F.explode("groups").alias("group"), "range"
    )
    for ordering, group, range_index, count in (
        memberships.groupBy(*memberships.columns).count().collect()
    ):
        counts[ordering][group][range_index] = count
    return counts


def _locate_positions_in_ranges(
    counts: Sequence[Sequence[int]], groups: Sequence[GroupPositions]
) -> list[list[dict]]:
    """For each range of one ordering, list each group's requested positions in it as range-relative ``places``."""
    targets = [[] for _ in counts[0]]
    for group_index, (range_sizes, (_, positions)) in enumerate(zip(counts, groups)):
        for range_index, (start, end) in enumerate(
            pairwise(accumulate(range_sizes, initial=0))
        ):
            if in_range := positions[
                bisect_right(positions, start) : bisect_right(positions, end)
            ]:
                targets[range_index].append(
                    {
                        "group": group_index,
                        "places": [position - start for position in in_range],
                    }
                )
    return targets
