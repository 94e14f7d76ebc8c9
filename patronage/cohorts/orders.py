"""Each customer's order history across all of their accounts. Cohort analyses include orders of every status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.times import (
    day_of,
    calendar_days_between,
    month_of,
    calendar_months_between,
)
from patronage.operators.groups import top_per_group
from patronage.operators.joins import salted_join
from patronage.operators.sequence import with_sequence
from patronage.sales import get_account_owners
from patronage.schemas import ACCOUNT_ID, PERSON_ID
from patronage.shop import Shop
from patronage.sources.scratch import materialize


def get_known_account_owners(shop: Shop) -> DataFrame:
    """Return distinct (account ID, person ID) pairs, excluding guests."""
    return (
        get_account_owners(shop)
        .filter(F.col(PERSON_ID).isNotNull())
        .select(ACCOUNT_ID, PERSON_ID)
    )


def join_orders_to_owners(shop: Shop) -> DataFrame:
    """Join each order row to every known owner of its account. ``purchased_at`` may be null."""
    return salted_join(
        shop.orders,
        get_known_account_owners(shop),
        ACCOUNT_ID,
        hot=shop.hot_keys("orders"),
    ).select(
        PERSON_ID, "order_id", F.col("order_purchase_timestamp").alias("purchased_at")
    )


def purchases(shop: Shop) -> DataFrame:
    """Deduplicate to one row per customer and order, keeping the earliest timestamp and dropping undated orders."""
    deduped = (
        join_orders_to_owners(shop)
        .groupBy(PERSON_ID, "order_id")
        .agg(F.min("purchased_at").alias("purchased_at"))
    )
    return deduped.dropna(subset="purchased_at")


def get_purchase_days(shop: Shop) -> DataFrame:
    """Aggregate purchases by customer and ``day``, which caps each customer's rows at the number of calendar days."""
    return (
        purchases(shop)
        .groupBy(PERSON_ID, day_of("purchased_at").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.min("purchased_at").alias("first_purchase"),
            F.max("purchased_at").alias("last_purchase"),
        )
    )


def get_first_orders(purchases_df: DataFrame) -> DataFrame:
    """Return each customer's ``first_order_id``, ``first_purchase`` and ``second_purchase`` from :func:`purchases`."""
    first_two_orders = top_per_group(
        purchases_df, [PERSON_ID], ["purchased_at", "order_id"], 2, "order_number"
    )
    return first_two_orders.groupBy(PERSON_ID).agg(
        F.min_by("order_id", "order_number").alias("first_order_id"),
        F.min("purchased_at").alias("first_purchase"),
        F.max(F.when(F.col("order_number") == 2, F.col("purchased_at"))).alias(
            "second_purchase"
        ),
    )


def build_order_sequence(shop: Shop) -> DataFrame:
    """Return each purchase with its order number, cohort, month offset, previous order ID and days since that order."""
    sequenced = with_sequence(
        materialize(purchases(shop)),
        [F.col("purchased_at"), F.col("order_id")],
        within=PERSON_ID,
        value=F.struct("purchased_at", "order_id"),
    )
    return sequenced.select(
        PERSON_ID,
        "order_id",
        "purchased_at",
        F.col("sequence.position").alias("order_number"),
        month_of("sequence.first.purchased_at").alias("cohort_month"),
        calendar_months_between("sequence.first.purchased_at", "purchased_at").alias(
            "cohort_index"
        ),
        calendar_days_between("sequence.previous.purchased_at", "purchased_at").alias(
            "days_since_previous"
        ),
        F.col("sequence.previous.order_id").alias("previous_order_id"),
    )
