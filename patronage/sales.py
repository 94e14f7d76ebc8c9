"""Join delivered order lines to their buyers. All revenue metrics are based on this join.

Exports overlap, so duplicate orders, accounts or products fan out the lines they join to.
:func:`order_lines` returns the full fan-out. The analyses use :func:`sales`, which gives the same totals
without it: one side of each join has its duplicates pre-aggregated into a count, and the other has its hot keys salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from patronage.functions.money import line_cents, to_amount
from patronage.operators.groups import repeat_rows
from patronage.operators.joins import HotKeys, salted_join
from patronage.schemas import ACCOUNT_ID, CATEGORY, CLEAN_SCHEMAS, DELIVERED, PERSON_ID
from patronage.shop import Shop


def filter_orders_by_status(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Return the order ID, account ID and ``purchased_at`` of orders with exactly this status."""
    return orders.filter(F.col("order_status") == status).select(
        "order_id", ACCOUNT_ID, F.col("order_purchase_timestamp").alias("purchased_at")
    )


def order_lines(shop: Shop, *, status: str = DELIVERED) -> DataFrame:
    """Return one row per matching combination of delivered order, order line and account row."""
    orders = filter_orders_by_status(shop.orders, status)
    dimensions = [ACCOUNT_ID, PERSON_ID, "customer_state", "purchased_at"]
    buyers = join_orders_to_accounts(
        orders,
        get_account_owners(shop, "customer_state"),
        dimensions,
        shop.hot_keys("orders"),
    )
    lines = salted_join(
        shop.order_items, buyers, "order_id", hot=shop.hot_keys("order_items")
    )
    return repeat_rows(lines, F.col("copies")).select(
        "order_id",
        "order_item_id",
        ACCOUNT_ID,
        PERSON_ID,
        "customer_state",
        "product_id",
        "purchased_at",
        to_amount(line_cents()).alias("line_value"),
    )


def get_account_owners(shop: Shop, *dimensions: str) -> DataFrame:
    """Deduplicate accounts by account ID, person ID and dimensions, with the row count in ``account_copies``."""
    return shop.customers.groupBy(ACCOUNT_ID, PERSON_ID, *dimensions).agg(
        F.count("*").alias("account_copies")
    )


def get_product_listings(shop: Shop) -> DataFrame:
    """Deduplicate products by product ID and category, with the row count in ``product_copies``."""
    return shop.products.groupBy("product_id", CATEGORY).agg(
        F.count("*").alias("product_copies")
    )


def group_by_order(
    df: DataFrame, dimensions: Sequence[Column | str], hot_keys: HotKeys
) -> GroupedData:
    """Group by order and dimensions before a join on ``order_id``. Both share one shuffle unless that key is skewed."""
    return (df if hot_keys["order_id"] else df.repartition("order_id")).groupBy(
        "order_id", *dimensions
    )


def aggregate_line_totals(shop: Shop, *dimensions: str) -> DataFrame:
    """Aggregate ``line_rows`` and ``cents`` by order and dimensions. Grouping by category drops unmatched products."""
    lines, copies = shop.order_items, F.lit(1)
    if not dimensions:
        return lines.groupBy("order_id").agg(
            F.count("*").alias("line_rows"), F.sum(line_cents()).alias("cents")
        )

    hot_keys = shop.hot_keys("order_items")
    if CATEGORY in dimensions:
        lines = salted_join(
            lines, get_product_listings(shop), "product_id", hot=hot_keys
        )
        copies = F.col("product_copies")
    return group_by_order(lines, dimensions, hot_keys).agg(
        F.sum(copies).alias("line_rows"), F.sum(line_cents() * copies).alias("cents")
    )


def sales(shop: Shop, *dimensions: str, status: str = DELIVERED) -> DataFrame:
    """Return :func:`order_lines` aggregated to one row per order, person and combination of dimensions.

    A dimension is ``purchased_at``, the category, or an account or order line column. Each row has
    ``last_purchase``, ``line_rows`` and ``cents``, which is null if all of its line values are null.
    """
    account_cols = [
        name for name in dimensions if name in CLEAN_SCHEMAS["customers"].names
    ]
    other_cols = [name for name in dimensions if name not in account_cols]
    return sales_by_account_columns(
        get_account_owners(shop, *account_cols), shop, *other_cols, status=status
    )


def join_orders_to_accounts(
    orders: DataFrame, accounts: DataFrame, dimensions: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Join orders to deduplicated accounts and aggregate ``copies`` and ``last_purchase`` by order and dimensions."""
    return group_by_order(
        salted_join(orders, accounts, ACCOUNT_ID, hot=hot_keys), dimensions, hot_keys
    ).agg(
        F.sum("account_copies").alias("copies"),
        F.max("purchased_at").alias("last_purchase"),
    )


def sales_by_account_columns(
    accounts: DataFrame, shop: Shop, *dimensions: str, status: str = DELIVERED
) -> DataFrame:
    """Aggregate like :func:`sales`, grouping by all columns of ``accounts`` except its ID and ``account_copies``."""
    order_cols = [
        name for name in accounts.columns if name not in (ACCOUNT_ID, "account_copies")
    ]
    order_cols += [name for name in dimensions if name == "purchased_at"]
    line_cols = [name for name in dimensions if name != "purchased_at"]

    filtered_orders = filter_orders_by_status(shop.orders, status)
    order_hot_keys = shop.hot_keys("orders")
    orders = join_orders_to_accounts(
        filtered_orders, accounts, order_cols, order_hot_keys
    )
    # Without line dimensions, lines aggregate to one row per order. With them, either side of the join can be skewed.
    line_hot_keys = shop.hot_keys("order_items") if line_cols else {"order_id": {}}
    lines = aggregate_line_totals(shop, *line_cols)
    if line_hot_keys["order_id"]:
        joined = salted_join(lines, orders, "order_id", hot=line_hot_keys)
    else:
        joined = salted_join(orders, lines, "order_id", hot=order_hot_keys)
    return joined.select(
        "order_id",
        *order_cols,
        *line_cols,
        "last_purchase",
        (F.col("line_rows") * F.col("copies")).alias("line_rows"),
        (F.col("cents") * F.col("copies")).alias("cents"),
    )


def dated_sales(shop: Shop, *dimensions: str) -> DataFrame:
    """Return the :func:`sales` with a non-null person ID and ``purchased_at``."""
    has_person_and_date = (
        F.col(PERSON_ID).isNotNull() & F.col("purchased_at").isNotNull()
    )
    return sales(shop, "purchased_at", *dimensions).filter(has_person_and_date)
