"""Change feeds for orders and order lines, cleaned with the same rules as their base tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.cleaning.tables import clean_order_items, clean_orders
from patronage.sources.parquet import read_feed


def read_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the order change feed."""
    return clean_orders(read_feed(spark, data_dir, "order_changes"))


def read_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the order-line change feed. Lines are never deleted, so every change becomes an upsert."""
    changes = clean_order_items(read_feed(spark, data_dir, "order_item_changes"))
    return changes.withColumn("change_type", F.lit("upsert"))


def filter_new_purchases(order_changes: DataFrame) -> DataFrame:
    """Return order creation events, including those for orders that were later canceled or deleted."""
    return order_changes.filter(
        (F.col("change_type") == "upsert") & (F.col("order_status") == "created")
    )


class ChangeFeeds(NamedTuple):
    """All cleaned changes to orders and order lines since the export."""

    orders: DataFrame
    order_items: DataFrame
