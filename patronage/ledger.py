"""A materialized join of all four tables, built once for jobs that run several analyses.

It does not depend on any analysis assumptions, so it stays valid until the source data changes.
"""

from collections.abc import Callable
from hashlib import sha256
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from patronage.functions.digests import row_digest
from patronage.functions.money import line_cents, to_wide_decimal
from patronage.functions.times import month_of
from patronage.operators.groups import union_all
from patronage.operators.joins import salted_join
from patronage.sales import get_account_owners, group_by_order, get_product_listings
from patronage.schemas import (
    ACCOUNT_ID,
    ANALYZED_COLUMNS,
    CATEGORY,
    DELIVERED,
    PERSON_ID,
)
from patronage.shop import Shop
from patronage.sources import files
from patronage.sources.parallel import for_each_at_once
from patronage.sources.parquet import replace_table

# Bump this whenever the ledger's schema or semantics change, so that stored ledgers are rebuilt.
_FORMAT_VERSION = 1


class Ledger:
    """A materialized table with one row per order, customer, state and purchase month.

    Nearly every order has a single row. Only multi-row orders keep their order ID, in ``split_order``.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._sold = rows.dropna(subset="copies").withColumn(
            "cents", F.col("cents") * F.col("copies")
        )

    def sales(self) -> DataFrame:
        """Return ``last_purchase`` and ``cents`` per customer and delivered order with line items."""
        is_split = F.isnotnull("split_order")
        merged_orders = (
            self._sold.filter(is_split)
            .groupBy("split_order", PERSON_ID)
            .agg(
                F.max("last_purchase").alias("last_purchase"),
                F.sum("cents").alias("cents"),
            )
        )
        return union_all([self._sold.filter(~is_split), merged_orders]).select(
            PERSON_ID, "last_purchase", "cents"
        )

    def sales_by_state(self) -> DataFrame:
        """Return the ``cents`` of delivered orders, with the customer and state of the ordering account."""
        return self._sold.select(PERSON_ID, "customer_state", "cents")

    def category_totals(self, customers: DataFrame, group_col: str) -> DataFrame:
        """Aggregate ``cents`` and distinct ``total_orders`` by ``group_col`` and category for the given customers."""
        customer_sales = self._sold.join(
            customers.select(PERSON_ID, group_col), PERSON_ID
        )
        category_sales = customer_sales.select(
            group_col, "split_order", "copies", F.inline("categories")
        )
        orders = category_sales.groupBy(group_col, CATEGORY, "split_order").agg(
            F.sum(F.col("cents") * F.col("copies")).alias("cents"),
            F.when(F.isnull("split_order"), F.count("*"))
            .otherwise(1)
            .alias("total_orders"),
        )
        return orders.groupBy(group_col, CATEGORY).agg(
            *(F.sum(name).alias(name) for name in ("cents", "total_orders"))
        )

    def active_months(self) -> DataFrame:
        """Return distinct (known customer, ``month``) pairs for orders of any status. The month is null if undated."""
        by_customer = self._rows.dropna(subset=PERSON_ID).groupBy(PERSON_ID)
        return by_customer.agg(F.collect_set(F.struct("month")).alias("months")).select(
            PERSON_ID, F.inline("months")
        )


class ShopWithLedger(Shop):
    """A shop that caches its ledger at a path. An existing ledger is reused only if its source fingerprint matches.

    Fingerprinting scans the tables, unless :func:`replace_clean_table` wrote them to ``tables_dir``.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        path: str,
        *,
        tables_dir: str | None = None,
    ):
        super().__init__(load_table)
        self._path = path
        self._tables_dir = tables_dir
        self._opening = Lock()
        self._ledger = None

    @property
    def ledger(self) -> Ledger:
        """The ledger, rebuilt on first access if it is missing or stale."""
        with self._opening:
            if self._ledger is None:
                spark = self.orders.sparkSession
                marker = (
                    f"{self._path}/_of-{_compute_fingerprint(self, self._tables_dir)}"
                )
                if not files.exists(spark, marker):
                    replace_table(_build_ledger_rows(self), self._path)
                    files.touch(spark, marker)
                self._ledger = Ledger(spark.read.parquet(self._path))
            return self._ledger


def replace_clean_table(rows: DataFrame, table: str, tables_dir: str) -> DataFrame:
    """Overwrite a shop table and store its digest, computed during the write, alongside it."""
    observation = Observation()
    stored_df = replace_table(
        rows.observe(observation, *_checksum_aggregates(rows, table)),
        f"{tables_dir}/{table}",
    )
    files.touch(
        rows.sparkSession,
        f"{_get_digest_path(stored_df, table, tables_dir)}/{_hash_value(observation.get)}",
    )
    return stored_df


def _compute_fingerprint(shop: Shop, tables_dir: str | None) -> str:
    """Compute a digest of every value that the analyses read, independent of row order."""
    spark = shop.orders.sparkSession

    def get_table_digest(table: str) -> str:
        rows = getattr(shop, table)
        cached = (
            files.list_names(spark, _get_digest_path(rows, table, tables_dir))
            if tables_dir
            else []
        )
        return (
            cached[0]
            if cached
            else _hash_value(
                rows.agg(*_checksum_aggregates(rows, table)).first().asDict()
            )
        )

    return _hash_value(
        (_FORMAT_VERSION, for_each_at_once(spark, ANALYZED_COLUMNS, get_table_digest))
    )


def _checksum_aggregates(rows: DataFrame, table: str) -> list[Column]:
    low, high = row_digest(
        [name for name in ANALYZED_COLUMNS[table] if name in rows.columns]
    )
    return [
        F.count("*").alias("rows"),
        F.sum(to_wide_decimal(low)).alias("low"),
        F.sum(to_wide_decimal(high)).alias("high"),
    ]


def _get_digest_path(stored_df: DataFrame, table: str, tables_dir: str) -> str:
    """Return a digest path keyed on the table's file list, so adding, removing or replacing a file invalidates it."""
    return (
        f"{tables_dir}/{table}/_digest-of-{_hash_value(sorted(stored_df.inputFiles()))}"
    )


def _hash_value(value: object) -> str:
    return sha256(repr(value).encode()).hexdigest()


def _build_ledger_rows(shop: Shop) -> DataFrame:
    """Build the ledger. ``copies`` is a row's line item multiplier, null if the order is undelivered or has no items."""
    hot_keys = shop.hot_keys("orders")
    purchased_at = F.col("order_purchase_timestamp")
    orders = shop.orders.select(
        "order_id",
        ACCOUNT_ID,
        purchased_at,
        (F.col("order_status") == DELIVERED).alias("sold"),
    )
    with_owners = salted_join(
        orders, get_account_owners(shop, "customer_state"), ACCOUNT_ID, hot=hot_keys
    )
    buyers = group_by_order(
        with_owners,
        [PERSON_ID, "customer_state", month_of(purchased_at).alias("month")],
        hot_keys,
    ).agg(
        F.sum(F.when(F.col("sold"), F.col("account_copies"))).alias("copies"),
        F.max(F.when(F.col("sold"), purchased_at)).alias("last_purchase"),
    )
    is_split = F.count("*").over(Window.partitionBy("order_id")) > 1
    buyers = buyers.withColumn("split_order", F.when(is_split, F.col("order_id")))
    rows = salted_join(
        buyers, _aggregate_order_items(shop), "order_id", "left", hot=hot_keys
    )
    return rows.withColumn(
        "copies", F.when(F.isnotnull("categories"), F.col("copies"))
    ).drop("order_id")


def _aggregate_order_items(shop: Shop) -> DataFrame:
    """Sum each order's line items into ``cents``, with per-category totals of listed products in ``categories``."""
    hot_keys = shop.hot_keys("order_items")
    listings = F.collect_list(F.struct(CATEGORY, "product_copies")).alias("listings")
    products = get_product_listings(shop).groupBy("product_id").agg(listings)
    items = salted_join(
        shop.order_items.withColumn("cents", line_cents()),
        products,
        "product_id",
        "left",
        hot=hot_keys,
    )
    exploded = items.select(
        "order_id", "cents", F.posexplode_outer("listings").alias("number", "listing")
    )
    by_category = group_by_order(
        exploded.select("order_id", "cents", "number", "listing.*"),
        [CATEGORY],
        hot_keys,
    ).agg(
        # Count each line item once in the order total, even if its product has multiple listings.
        F.sum(F.when(F.zeroifnull("number") == 0, F.col("cents"))).alias("own_cents"),
        F.sum(F.col("cents") * F.col("product_copies")).alias("cents"),
        (F.count("product_copies") > 0).alias("is_listed"),
    )
    return by_category.groupBy("order_id").agg(
        F.collect_list(F.when(F.col("is_listed"), F.struct(CATEGORY, "cents"))).alias(
            "categories"
        ),
        F.sum("own_cents").alias("cents"),
    )
