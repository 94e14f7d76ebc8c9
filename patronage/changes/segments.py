"""Persisted customer segments, refreshed incrementally from the order change feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.changes.feeds import ChangeFeeds
from patronage.changes.merge import apply_changes, winning_changes
from patronage.functions.literals import collect_as_literal
from patronage.functions.money import CENTS
from patronage.operators.groups import union_all
from patronage.operators.joins import null_safe_join, matching, anti_join
from patronage.schemas import ACCOUNT_ID, DELIVERED, PERSON_ID, SEGMENT, TABLE_KEYS
from patronage.segments import rfm
from patronage.shop import Shop
from patronage.sources.scratch import materialize
from patronage.sources.versioned import VersionedTable

_TOTALS_SCHEMA = (
    f"{PERSON_ID} string, last_purchase timestamp_ntz, frequency bigint, cents {CENTS}"
)
_SEGMENTS_SCHEMA = (
    f"{PERSON_ID} string, recency_days bigint, frequency bigint, cents {CENTS},"
    f" r_score bigint, f_score bigint, m_score bigint, {SEGMENT} string"
)
_RFM_INPUT_COLUMNS = {
    "orders": (ACCOUNT_ID, "order_status", "order_purchase_timestamp"),
    "order_items": ("price", "freight_value"),
}


class SegmentStore:
    """Versioned tables of per-person order totals and RFM segments, stored in one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.totals = VersionedTable(spark, f"{path}/buyer_totals", _TOTALS_SCHEMA)
        self.segments = VersionedTable(spark, f"{path}/rfm_segments", _SEGMENTS_SCHEMA)

    def build(self, shop: Shop) -> None:
        """Compute all totals and segments from scratch."""
        self.totals.replace(rfm.buyer_totals(shop))
        self._rescore(shop.orders)

    def refresh(
        self, shop: Shop, feeds: ChangeFeeds, *, received_since: str | None = None
    ) -> DataFrame:
        """Refresh from a shop snapshot and its change feeds, and return the segments with ``previous_segment``.

        Totals are recomputed only for people affected by a change, counting only changes received at or after
        ``received_since`` if set. Everyone is rescored because the analysis date and quartile boundaries can shift.
        """
        affected_people = materialize(
            _find_affected_people(shop, feeds, received_since)
        )
        recomputed_totals = rfm.buyer_totals(
            _build_current_subset(shop, feeds, affected_people)
        )
        unaffected_totals = anti_join(
            _with_person_hash(self.totals.read()), affected_people, "person_hash"
        ).drop("person_hash")
        self.totals.replace(unaffected_totals.unionByName(recomputed_totals))

        previous_segments = self.segments.read().select(
            PERSON_ID, F.col(SEGMENT).alias("previous_segment")
        )
        self._rescore(_get_latest_order_candidates(shop, feeds))
        return rfm.with_monetary(
            null_safe_join(self.segments.read(), previous_segments, [PERSON_ID], "full")
        )

    def _rescore(self, orders: DataFrame) -> None:
        metrics = rfm.with_recency(
            self.totals.read(), collect_as_literal(rfm.analysis_date(orders))
        )
        self.segments.replace(
            rfm.with_scores(metrics).withColumn(SEGMENT, rfm.segment_name())
        )


def _hash_column(name: str) -> Column:
    return F.xxhash64(F.col(name).cast("string"))


def _with_person_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("person_hash", _hash_column(PERSON_ID))


def _find_affected_people(
    shop: Shop, feeds: ChangeFeeds, received_since: str | None
) -> DataFrame:
    """Return the ``person_hash`` of every current or former owner of a changed order.

    Hashes are much cheaper to shuffle than IDs. A collision only causes an extra person's totals to be recomputed.
    """
    changes = union_all(feed.select("order_id", "received_at") for feed in feeds)
    if received_since:
        changes = changes.filter(
            F.col("received_at") >= F.lit(received_since).cast("timestamp_ntz")
        )
    order_hash = _hash_column("order_id").alias("order_hash")
    account_hash = _hash_column(ACCOUNT_ID).alias("account_hash")
    order_accounts = union_all(
        orders.select(order_hash, account_hash)
        for orders in (shop.orders, feeds.orders)
    )
    affected_accounts = matching(
        order_accounts, changes.select(order_hash), "order_hash", salted=True
    )
    account_owners = _with_person_hash(shop.customers).select(
        account_hash, "person_hash"
    )
    return (
        matching(account_owners, affected_accounts, "account_hash", salted=True)
        .select("person_hash")
        .distinct()
    )


def _build_current_subset(shop: Shop, feeds: ChangeFeeds, people: DataFrame) -> Shop:
    """Return the given people's accounts and a superset of their delivered orders and lines, with changes applied."""
    matched_accounts = matching(
        _with_person_hash(shop.customers), people, "person_hash", salted=True
    )
    customers = materialize(matched_accounts.select(ACCOUNT_ID, PERSON_ID))

    def get_current_rows(table: str, parent_df: DataFrame, join_key: str) -> DataFrame:
        snapshot = shop.table(table).select(
            *TABLE_KEYS[table], *_RFM_INPUT_COLUMNS[table]
        )
        matched_rows = materialize(matching(snapshot, parent_df, join_key, salted=True))
        return apply_changes(matched_rows, getattr(feeds, table), TABLE_KEYS[table])

    orders = materialize(
        get_current_rows("orders", customers, ACCOUNT_ID).filter(
            F.col("order_status") == DELIVERED
        )
    )
    return Shop.of(
        customers=customers,
        orders=orders,
        order_items=get_current_rows("order_items", orders, "order_id"),
    )


def _get_latest_order_candidates(shop: Shop, feeds: ChangeFeeds) -> DataFrame:
    """Return candidates for the latest order: upserted orders, plus unchanged orders newer than all of them."""
    key_columns = TABLE_KEYS["orders"]
    purchased_at = F.col("order_purchase_timestamp")
    snapshot = shop.orders.select(*key_columns, purchased_at)
    latest_changes = materialize(
        winning_changes(feeds.orders, key_columns).select(
            *snapshot.columns, "is_deleted"
        )
    )
    upserts = latest_changes.filter(~F.col("is_deleted")).drop("is_deleted")
    is_at_or_before_cutoff = purchased_at <= upserts.agg(F.max(purchased_at)).scalar()
    newer_orders = snapshot.filter(
        purchased_at.isNotNull() & ~is_at_or_before_cutoff.eqNullSafe(True)
    )
    return anti_join(
        newer_orders, latest_changes, *key_columns, salted=True
    ).unionByName(upserts)
