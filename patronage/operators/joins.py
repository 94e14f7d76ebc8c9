"""Skew-resistant and null-safe joins.

Adaptive query execution (AQE) detects join skew from compressed partition sizes. Duplicate rows compress to almost
nothing, so it misses them. Joins on exported data therefore detect hot keys from a sample and salt them: a hot key's
rows are salted by input partition, and the matching rows on the other side are replicated to every salt bucket.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from patronage.functions.literals import nested_literal
from patronage.operators.groups import get_shuffle_partitions, spread

SAMPLED_SHARE = 0.01
_MIN_SAMPLED_ROWS = 20
# Salt buckets are sized so that this many fill one shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4

# Column name -> hash of a hot value -> number of salt buckets.
HotKeys = Mapping[str, Mapping[int, int]]


def hot_keys(df: DataFrame, *columns: str) -> HotKeys:
    """Find the values in ``columns`` of a materialized table that would each exceed an average shuffle partition."""
    hashes = F.posexplode(F.array(*map(F.xxhash64, columns))).alias("column", "hash")
    sample = df.sample(fraction=SAMPLED_SHARE, seed=0).select(hashes)
    counts = sample.groupingSets([sample.columns, []], *sample.columns).count()
    # The largest count is the sample's grand total. No column can have more hot values than there are partitions.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sorted_counts = counts.filter(F.col("count") >= _MIN_SAMPLED_ROWS).orderBy(
        F.desc("count")
    )
    top_counts = sorted_counts.take(1 + num_partitions * len(columns))
    rows_per_partition = (
        max((count for _, _, count in top_counts), default=0)
        / len(columns)
        / num_partitions
    )
    hot = {name: {} for name in columns}
    for column_index, key_hash, count in top_counts:
        if column_index is not None and count > rows_per_partition:
            hot[columns[column_index]][key_hash] = math.ceil(
                _SALT_BUCKETS_PER_PARTITION * count / rows_per_partition
            )
    return hot


def salted_join(
    rows: DataFrame,
    right: DataFrame,
    key: str | Sequence[str],
    how: Literal["inner", "left"] = "inner",
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join, salting hot values of the first key column. Pass its :func:`hot_keys` unless ``rows`` is materialized."""
    first_key, *other_keys = [key] if isinstance(key, str) else key
    rows, right, salt_cols = _salt_join_inputs(
        rows, right, first_key, (hot or hot_keys(rows, first_key))[first_key]
    )
    return rows.join(right, [first_key, *other_keys, *salt_cols], how).drop(*salt_cols)


@contextmanager
def repeated_join(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an inner join to a materialized table of distinct rows, such as graph edges, for reuse across iterations.

    The rows are salted on hot keys, shuffled and sorted once, then cached. Partitions lost with an executor are
    recomputed from the table.
    """
    num_buckets = _salt_bucket_count(
        key, rows.schema[key].dataType, hot_keys(rows, key)[key]
    )
    salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), num_buckets))
    cached = spread(salted, key, "_salt").sortWithinPartitions(key, "_salt").persist()
    try:
        yield lambda right: cached.join(
            _replicate_across_salts(right, num_buckets), [key, "_salt"]
        ).drop("_salt")
    finally:
        cached.unpersist()


def matching(
    rows: DataFrame, right: DataFrame, *key: str, salted: bool = False
) -> DataFrame:
    """Perform a null-safe left semi join. Set ``salted`` for a materialized table that may contain duplicates."""
    return _filter_by_membership(rows, right, key, "left_semi", salted)


def anti_join(
    rows: DataFrame, right: DataFrame, *key: str, salted: bool = False
) -> DataFrame:
    """Perform a null-safe left anti join, the complement of :func:`matching`."""
    return _filter_by_membership(rows, right, key, "left_anti", salted)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on key columns as ``DataFrame.join`` does, except that null keys match each other."""
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {name: F.coalesce(name, alias) for name, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def _salt_bucket_count(key: str, key_type: DataType, hot: Mapping[int, int]) -> Column:
    """Return the number of salt buckets for each row's key."""
    if not hot:
        return F.lit(1)
    buckets_by_hash = F.map_from_arrays(
        *(nested_literal(values, "array<bigint>") for values in zip(*hot.items()))
    )
    key_hash = F.xxhash64(F.col(key).try_cast(key_type))
    return (
        F.when(key_hash.isin(*hot), buckets_by_hash[key_hash]).otherwise(1).cast("int")
    )


def _replicate_across_salts(df: DataFrame, num_buckets: Column) -> DataFrame:
    return df.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1)))


def _salt_join_inputs(
    rows: DataFrame, right: DataFrame, key: str, hot: Mapping[int, int]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs, salted if any key is hot, and the salt columns to add to the join key."""
    if not hot:
        return rows, right, []
    num_buckets = _salt_bucket_count(key, rows.schema[key].dataType, hot)
    # Unlike a random salt, the partition ID is stable across task retries.
    return (
        rows.withColumn("_salt", F.spark_partition_id() % num_buckets),
        _replicate_across_salts(right, num_buckets),
        ["_salt"],
    )


def _filter_by_membership(
    rows: DataFrame, right: DataFrame, key: Sequence[str], how: str, salted: bool
) -> DataFrame:
    # AQE can split only the left side of semi and anti joins, so deduplicate the right side. It also splits only
    # joins that read directly from two shuffles, which a null-safe join does even after an aggregation.
    hot = hot_keys(rows, key[0])[key[0]] if salted else {}
    rows, right_keys, salt_cols = _salt_join_inputs(
        rows, right.select(*key).distinct(), key[0], hot
    )
    return null_safe_join(rows, right_keys, [*key, *salt_cols], how).drop(*salt_cols)
