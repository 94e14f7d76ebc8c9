"""Tests that merges and refreshes are idempotent, fault-tolerant and incremental."""

from datetime import datetime

import pytest

from patronage import Shop
from patronage.changes import queries, revenue
from patronage.changes import segments as segment_store
from patronage.changes.accounts import AccountStore
from patronage.changes.feeds import ChangeFeeds, read_line_changes, read_order_changes
from patronage.changes.segments import SegmentStore
from patronage.definitions import load_sql_definitions
from patronage.sources.parquet import read_feed
from tests import tiny_shop
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_parquet_files,
    collect_tuples,
    write_tables,
)

MONDAY = datetime(2018, 4, 2)
TUESDAY = datetime(2018, 4, 3)


@pytest.fixture(scope="module")
def changed_dir(tmp_path_factory):
    """Write the tiny dataset with change feeds that delete one buyer's only order and correct a January price."""
    feeds = {
        "order_changes": [
            (1, "upsert", "o04", "c04", "delivered", *[None] * 5, MONDAY, TUESDAY),
            (2, "delete", "o04", *[None] * 7, MONDAY, MONDAY),
        ],
        "order_item_changes": [
            (3, "update", "o06", 1, "p1", "s1", None, 1.0, 0.0, TUESDAY, TUESDAY)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("changed"), tiny_shop.TABLES | feeds)


def test_backfill_rewrites_only_affected_partitions(spark, changed_dir, tmp_path):
    shop = Shop.from_raw(spark, changed_dir)
    revenue.write_monthly_revenue(shop, str(tmp_path))
    files_before = list_parquet_files(tmp_path)
    for _ in range(2):
        revenue_df = revenue.backfill_monthly_revenue(
            shop, read_line_changes(spark, changed_dir), str(tmp_path)
        )
    assert {
        path.parent.name for path in files_before ^ list_parquet_files(tmp_path)
    } == {"purchase_month=2018-01-01"}
    assert collect_tuples(
        revenue_df.filter("purchase_month = '2018-01-01'"), "product_id", "revenue"
    ) == [("p1", 1.0)]


def test_refresh_recomputes_only_affected_customers_and_is_idempotent(
    spark, changed_dir, tmp_path
):
    shop = Shop.from_raw(spark, changed_dir)
    store = SegmentStore(spark, str(tmp_path))
    feeds = ChangeFeeds(
        read_order_changes(spark, changed_dir), read_line_changes(spark, changed_dir)
    )
    store.build(shop)

    # The feeds don't affect u1, so dropping this order changes their spend only if they are wrongly recomputed.
    shop = shop.replacing(orders=shop.orders.filter("order_id != 'o01'"))
    spend = dict(
        collect_tuples(
            store.refresh(shop, feeds, received_since=str(TUESDAY)),
            "customer_unique_id",
            "monetary",
        )
    )
    assert (spend["u1"], spend["u2"], spend["u3"]) == (220.0, None, 67.0)

    segments_df = store.segments.read()
    store.refresh(shop, feeds)
    assert_same_rows(store.segments.read(), segments_df)


def test_analysis_date_merges_only_orders_newer_than_change_feeds(spark, tmp_path):
    def make_change(change_id, change_type, order_id, purchased_at):
        return (
            change_id,
            change_type,
            order_id,
            "c01",
            "created",
            purchased_at,
            *[None] * 4,
            MONDAY,
            MONDAY,
        )

    changes = [
        make_change(1, "delete", "o10", "2018-03-31 18:00:00"),
        make_change(2, "upsert", "o01", "2018-03-15 00:00:00"),
    ]
    data_dir = write_tables(tmp_path, tiny_shop.TABLES | {"order_changes": changes})
    shop = Shop.from_raw(spark, data_dir)
    feeds = ChangeFeeds(
        read_order_changes(spark, data_dir), read_line_changes(spark, data_dir)
    )
    assert_same_rows(
        segment_store._get_latest_order_candidates(shop, feeds).select("order_id"),
        [("o01",), ("o07",)],
    )
    delete_only_feeds = feeds._replace(
        orders=feeds.orders.filter("change_type = 'delete'")
    )
    assert (
        segment_store._get_latest_order_candidates(shop, delete_only_feeds).count()
        == shop.orders.count() - 1
    )

    affected_df = segment_store._find_affected_people(shop, feeds, None)
    assert (
        affected_df.dtypes == [("person_hash", "bigint")] and affected_df.count() == 2
    )


def test_updated_customers_match_current_history_versions(spark, awkward_dir, tmp_path):
    history_df = queries.account_history(spark, awkward_dir, output_dir=str(tmp_path))
    customers_df = spark.read.parquet(str(tmp_path / "customers"))
    assert_same_rows(
        customers_df,
        history_df.filter("valid_to IS NULL").select(*customers_df.columns),
    )
    assert customers_df.count() == history_df.select("customer_id").distinct().count()


def test_incremental_and_replayed_account_merges_match_full_load(
    spark, awkward_dir, tmp_path
):
    changes_df = read_feed(spark, awkward_dir, "account_changes")
    history_sql = load_sql_definitions()["account_history"]
    AccountStore(spark, str(tmp_path)).load(Shop.from_raw(spark, awkward_dir).customers)
    # Change IDs are unrelated to event time, so the second batch contains many late-arriving changes.
    AccountStore(spark, str(tmp_path)).merge(changes_df.filter("change_id % 2 = 0"))
    for batch_df in (changes_df.filter("change_id % 2 = 1"), changes_df):
        store = AccountStore(spark, str(tmp_path))
        store.merge(batch_df)
        current_sql = f"SELECT {', '.join(store.customers.schema.names)} FROM ({history_sql}) WHERE is_current"
        assert_matches_sql(store.history.read(), history_sql, awkward_dir)
        assert_matches_sql(store.customers.read(), current_sql, awkward_dir)
