"""A monthly revenue table with partition-level backfills for late-arriving corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.changes.merge import apply_changes
from patronage.functions.money import to_amount
from patronage.functions.times import month_of
from patronage.operators.joins import matching
from patronage.sales import aggregate_line_totals, filter_orders_by_status
from patronage.schemas import TABLE_KEYS
from patronage.shop import Shop
from patronage.sources.parquet import replace_partitions, replace_table

MONTH_COLUMN = "purchase_month"


def _get_delivered_order_months(shop: Shop) -> DataFrame:
    return (
        filter_orders_by_status(shop.orders)
        .select("order_id", month_of("purchased_at").alias(MONTH_COLUMN))
        .dropna()
    )


def _aggregate_monthly_revenue(
    order_months: DataFrame, shop: Shop, *, rewritten: bool
) -> DataFrame:
    orders = order_months.groupBy("order_id", MONTH_COLUMN).agg(
        F.count("*").alias("copies")
    )
    revenue = (
        orders.join(aggregate_line_totals(shop, "product_id"), "order_id")
        .groupBy(MONTH_COLUMN, "product_id")
        .agg(
            F.sum(F.col("line_rows") * F.col("copies")).alias("line_rows"),
            to_amount(F.zeroifnull(F.sum(F.col("cents") * F.col("copies")))).alias(
                "revenue"
            ),
            F.lit(rewritten).alias("rewritten"),
        )
    )
    # Rebalance so that a small month is written as one file while a large one is split across many tasks.
    return revenue.hint("rebalance", MONTH_COLUMN)


def write_monthly_revenue(shop: Shop, path: str) -> DataFrame:
    """Write delivered line counts and revenue per month and product, partitioned by month."""
    return replace_table(
        _aggregate_monthly_revenue(
            _get_delivered_order_months(shop), shop, rewritten=False
        ),
        path,
        partition_by=MONTH_COLUMN,
    )


def backfill_monthly_revenue(
    shop: Shop, line_changes: DataFrame, path: str
) -> DataFrame:
    """Overwrite only the month partitions where a delivered order has a changed line, and return the full table."""
    order_months = _get_delivered_order_months(shop)
    affected_months = (
        matching(order_months, line_changes, "order_id", salted=True)
        .select(MONTH_COLUMN)
        .distinct()
    )
    corrected_shop = shop.replacing(
        order_items=apply_changes(
            shop.order_items, line_changes, TABLE_KEYS["order_items"]
        )
    )
    # Safe to broadcast: the number of distinct months is always small.
    backfill_orders = order_months.join(
        F.broadcast(affected_months), MONTH_COLUMN, "left_semi"
    )
    return replace_partitions(
        _aggregate_monthly_revenue(backfill_orders, corrected_shop, rewritten=True),
        path,
        partition_by=MONTH_COLUMN,
    )
