"""Range partitioning: split rows into similarly sized sort-key ranges without sorting them.

A window function processes each group in a single task. Operators that must order a very large group instead process
each range separately and combine the results using per-range counts. Boundaries come from a bounded sample of full
sort keys, so they can also split a run of equal values. They affect only load balancing, never results, and are
embedded in the plan as literals so that every stage and retried task sees the same ones.

Sort keys may contain strings, integers, doubles, booleans, dates and timestamps without a time zone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.literals import collect_nested, nested_literal
from patronage.operators.groups import get_shuffle_partitions

RANGES_PER_PARTITION = 4
MAX_RANGES = 16_000


def ascending(column: str) -> list[Column]:
    """Return sort-key fields that order a column ascending, with nulls last."""
    return [F.isnull(column), F.col(column)]


def descending(column: str, *, nulls_first: bool = False) -> list[Column]:
    """Return sort-key fields that order a numeric column descending."""
    return [
        F.isnotnull(column) if nulls_first else F.isnull(column),
        F.negative(column),
    ]


def sort_key(*fields: Column) -> Column:
    """Combine columns into a struct that compares lexicographically."""
    return F.struct(
        *(field.alias(f"part_{index}") for index, field in enumerate(fields))
    )


def get_range_count(df: DataFrame) -> int:
    """Return the number of ranges needed to use all of the session's shuffle partitions."""
    return min(
        get_shuffle_partitions(df.sparkSession) * RANGES_PER_PARTITION, MAX_RANGES
    )


def collect_sorted_sample(
    df: DataFrame, row_count: int, sample_size: int
) -> list[dict]:
    """Collect about ``sample_size`` of ``row_count`` rows, at most twice that, sorted ascending by all columns."""
    sample = df.sample(fraction=sample_size / max(row_count, sample_size), seed=0)
    return collect_nested(sample.orderBy(*df.columns).limit(2 * sample_size))


def with_range_number(
    df: DataFrame,
    name: str,
    key: Column,
    boundaries: Sequence[Sequence[dict]],
    ordering: Column | int = 0,
) -> DataFrame:
    """Add column ``name`` with the number of keys in the ascending ``boundaries[ordering]`` below the row's key.

    This is a binary search with one projection per step, so that it stays within whole-stage codegen.
    """
    depth = max(map(len, boundaries), default=0).bit_length()
    levels = [
        [keys[2**power - 1 :: 2 ** (power + 1)] for keys in boundaries]
        for power in reversed(range(depth))
    ]
    # Both sides must have the same type, including nullability, or every comparison copies the key in a cast.
    key_type = df.select(key).schema[0].dataType.simpleString()
    tree = nested_literal(levels, f"array<array<array<{key_type}>>>")
    search = df.withColumns(
        {
            "_tree": tree,
            "_sought": key.cast(key_type),
            "_which": F.lit(ordering),
            name: F.lit(0),
        }
    )
    for level in range(depth):
        goes_right = f"get(get(_tree[{level}], _which), {name}) < _sought"
        search = search.withColumn(name, F.expr(f"{name} * 2 + if({goes_right}, 1, 0)"))
    return search.drop("_tree", "_sought", "_which")
