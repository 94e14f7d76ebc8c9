"""Estimate the best-selling products in a single pass with bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def find_best_sellers(order_items: DataFrame, *, min_share: float = 0.001) -> DataFrame:
    """Return every product with at least ``min_share`` of all order lines, and none with less than half of that.

    A frequent-items sketch with ``m`` counters has an error below ``3.5 / m`` of all lines. The sketch is sized to
    keep the error below ``min_share / 4``, and products with an estimated share of at least ``0.75 * min_share``
    are returned.
    """
    num_counters = F.lit(math.ceil(14 / min_share))
    lines = order_items.select("product_id").dropna()
    partial_sketches = lines.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("product_id"), num_counters
        ).alias("sketch"),
        F.count("*").alias("total_rows"),
    )
    # Group by a constant so that empty input yields no rows. A global aggregation would fail merging zero sketches.
    merged = partial_sketches.groupBy(F.lit("all lines")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("total_rows").alias("total_rows"),
    )
    top_products = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    estimates = merged.select(
        F.inline(top_products).alias("product_id", "rows_estimate"), "total_rows"
    )
    return estimates.filter(
        F.col("rows_estimate") >= 0.75 * min_share * F.col("total_rows")
    )
