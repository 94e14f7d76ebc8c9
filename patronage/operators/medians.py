"""Exact medians computed from value counts, so the cost of a skewed group depends only on its cardinality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts_with_median(
    df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Return one row per group and non-null value, with its ``count``, the ``group_size`` and the ``median``.

    The median is the mean of the ``lower_middle`` and ``upper_middle`` values.
    """
    window = Window.partitionBy(group_col)
    counts = df.dropna(subset=value_col).groupBy(group_col, value_col).count()
    counts = counts.withColumns(
        {
            "group_size": F.sum("count").over(window),
            "reached": F.sum("count").over(window.orderBy(value_col)),
        }
    )
    midpoint_offset = F.col("reached") * 2 - F.col("group_size")
    lower_middle = F.min(F.when(midpoint_offset >= 0, F.col(value_col))).over(window)
    upper_middle = F.min(F.when(midpoint_offset > 0, F.col(value_col))).over(window)
    median_bounds = counts.withColumns(
        {"lower_middle": lower_middle, "upper_middle": upper_middle}
    ).drop("reached")
    return median_bounds.withColumn(
        "median", F.col("lower_middle") / 2 + F.col("upper_middle") / 2
    )
