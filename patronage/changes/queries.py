"""Change-feed queries over a directory of raw tables and feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.changes import accounts, revenue
from patronage.changes.feeds import ChangeFeeds, read_line_changes, read_order_changes
from patronage.changes.segments import SegmentStore
from patronage.shop import Shop
from patronage.sources.parquet import resolve_output_folder, read_feed, replace_table


def account_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each account's owner and address."""
    base_dir = resolve_output_folder(spark, output_dir)
    store = accounts.AccountStore(spark, f"{base_dir}/account_store")
    store.load(Shop.from_raw(spark, data_dir).customers)
    store.merge(read_feed(spark, data_dir, "account_changes"))
    replace_table(store.customers.read(), f"{base_dir}/customers")
    return store.history.read()


def revenue_by_state_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by the account's state at purchase time."""
    shop = Shop.from_raw(spark, data_dir)
    events = accounts.account_events(
        shop.customers, read_feed(spark, data_dir, "account_changes")
    )
    return accounts.compute_revenue_by_state_at_purchase(shop, events)


def rfm_incremental_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build RFM segments from the export, refresh them from the change feeds, and return old and new segments."""
    shop = Shop.from_raw(spark, data_dir)
    store = SegmentStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/segment_store"
    )
    store.build(shop)
    return store.refresh(
        shop,
        ChangeFeeds(
            read_order_changes(spark, data_dir), read_line_changes(spark, data_dir)
        ),
    )


def monthly_revenue_backfill(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write monthly revenue per product, then backfill only the partitions affected by late corrections."""
    shop = Shop.from_raw(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/monthly_revenue"
    revenue.write_monthly_revenue(shop, path)
    return revenue.backfill_monthly_revenue(
        shop, read_line_changes(spark, data_dir), path
    )
