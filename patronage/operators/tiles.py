"""Exact ``NTILE`` without a global sort.

A row is assigned a tile by comparing its sort key with the last key of each tile, so only those boundary keys are
needed. The table itself is never shuffled, and once the boundaries are known, assigning tiles is just a projection.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.key_ranges import sort_key, with_range_number
from patronage.operators.selection import GroupPositions, select_keys_at_positions


class Tiling:
    """Boundaries of ``NTILE(tiles) OVER (ORDER BY ...)`` for several named orderings, table-wide or per group.

    ``rows`` is scanned several times, so it should be materialized. All orderings share these scans. Each ordering
    lists ascending sort expressions, must use the same types as the others, and must have no ties. ``groups`` is
    the inclusive range of 0-based groups that a row belongs to. The number of groups must not grow with data
    volume (months, for example). For an ungrouped table, pass the row count as ``size``, if known, to skip a count.
    """

    def __init__(
        self,
        rows: DataFrame,
        orderings: Mapping[str, Sequence[Column]],
        tiles: int,
        *,
        groups: tuple[Column | int, Column | int] = (0, 0),
        size: int | None = None,
    ):
        if tiles < 1:
            raise ValueError("tiles must be at least 1")
        self._keys = {
            name: sort_key(*sort_cols) for name, sort_cols in orderings.items()
        }
        ranged_df = rows.withColumns(
            {"_first": F.lit(groups[0]), "_last": F.lit(groups[1])}
        )

        total_rows, group_counts = 0, Counter()
        range_counts = (
            ranged_df.groupBy("_first", "_last").count().collect()
            if size is None
            else [(0, 0, size)]
        )
        for first, last, count in range_counts:
            total_rows += count
            group_counts.update(dict.fromkeys(range(first, last + 1), count))
        self.group_sizes = [
            group_counts[group] for group in range(max(group_counts, default=0) + 1)
        ]
        end_positions = [
            GroupPositions(count, _tile_end_positions(count, tiles))
            for count in self.group_sizes
        ]

        exploded_keys = F.posexplode(F.array(*self._keys.values())).alias(
            "ordering", "key"
        )
        keys_df = ranged_df.select(
            F.sequence("_first", "_last").alias("groups"), exploded_keys
        )
        self._cuts = dict(
            zip(
                orderings,
                select_keys_at_positions(
                    keys_df, len(orderings), total_rows, end_positions
                ),
            )
        )

    def apply(self, rows: DataFrame, group: Column | int = 0) -> DataFrame:
        """Add one column per ordering with the row's 1-based tile number within ``group``."""
        for name, key in self._keys.items():
            rows = with_range_number(rows, "_cuts_below", key, self._cuts[name], group)
            rows = rows.withColumn(name, F.expr("bigint(_cuts_below + 1)"))
        return rows.drop("_cuts_below")


def with_tiles(
    rows: DataFrame,
    orderings: Mapping[str, Sequence[Column]],
    tiles: int,
    *,
    size: int | None = None,
) -> DataFrame:
    """Add one column per ordering with each row's tile number over the whole table. See :class:`Tiling`."""
    return Tiling(rows, orderings, tiles, size=size).apply(rows)


def _tile_end_positions(size: int, tiles: int) -> list[int]:
    """Return the last row position of every tile but the final one. Remainder rows go to the first tiles, one each."""
    base_size, remainder = divmod(size, tiles)
    return [
        tile * base_size + min(tile, remainder) for tile in range(1, min(tiles, size))
    ]
