"""Helpers for grouped data: top-N per group, percentages, row replication and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from patronage.functions.money import percent

_REPEATS_PER_CHUNK = 10_000
_MIN_ROWS_PER_TASK = 50_000


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so skewed groups are truncated early.
    """
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1, "_rank").drop("_rank")


def percent_of_group(column: str, *group_cols: str) -> Column:
    """Express an integer column of a summary table as a percentage of its group total."""
    return percent(F.col(column), F.sum(column).over(Window.partitionBy(*group_cols)))


def global_window() -> WindowSpec:
    """Return an unpartitioned window. Use it only on summaries of bounded size, such as one row per day."""
    return Window.partitionBy()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(
    df: DataFrame, *partition_cols: str, growing_to: int | None = None
) -> DataFrame:
    """Repartition before a step that multiplies rows, which Spark cannot anticipate from the input size.

    Uses all shuffle partitions, or fewer if the expected output row count, ``growing_to``, is too small to fill them.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    if growing_to is not None:
        num_partitions = min(num_partitions, growing_to // _MIN_ROWS_PER_TASK + 1)
    return df.repartition(num_partitions, *partition_cols)


def repeat_rows(df: DataFrame, times: Column, index_col: str = "copy") -> DataFrame:
    """Repeat each row ``times`` times, numbering the copies from 1. Large counts are split into chunks across tasks."""
    single_chunk = df.filter(times.between(1, _REPEATS_PER_CHUNK)).withColumn(
        "_from", F.lit(1)
    )
    chunk_starts = F.sequence(F.lit(1), times, F.lit(_REPEATS_PER_CHUNK))
    multi_chunk = spread(
        df.filter(times > _REPEATS_PER_CHUNK).withColumn(
            "_from", F.explode(chunk_starts)
        ),
        "_from",
    )
    indices = F.sequence(
        "_from", F.least(times, F.col("_from") + _REPEATS_PER_CHUNK - 1)
    )
    return single_chunk.unionByName(multi_chunk).select(
        *df.columns, F.explode(indices).alias(index_col)
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
