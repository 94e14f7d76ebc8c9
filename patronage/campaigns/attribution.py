"""Attribution of new-order revenue to the campaigns that reached the buyer, without double counting."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.changes.feeds import ChangeFeeds, filter_new_purchases
from patronage.changes.merge import apply_changes
from patronage.cohorts.orders import get_known_account_owners
from patronage.functions.money import to_amount
from patronage.functions.times import day_of, interval, time_bucket
from patronage.operators.groups import first_per_group
from patronage.operators.joins import salted_join
from patronage.sales import aggregate_line_totals
from patronage.schemas import ACCOUNT_ID, PERSON_ID, TABLE_KEYS
from patronage.shop import Shop
from patronage.sources.scratch import materialize


def attribute_revenue(
    shop: Shop,
    feeds: ChangeFeeds,
    contacts: DataFrame,
    *,
    window: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute order counts and first-touch, last-touch and linear attribution per campaign and purchase date.

    A touch is a message sent to an owner of the order's account within the lookback window. Orders with no touches
    are attributed to the null campaign, so each of the three models sums to the total value of new orders.
    """
    new_orders = first_per_group(
        filter_new_purchases(feeds.orders), ["order_id"], ["changed_at", "change_id"]
    )
    orders = materialize(new_orders.select("order_id", ACCOUNT_ID, "changed_at"))
    lines = apply_changes(
        shop.order_items, feeds.order_items, TABLE_KEYS["order_items"]
    )
    totals = orders.join(
        aggregate_line_totals(Shop.of(order_items=lines)), "order_id", "left"
    )
    touches = totals.join(
        _aggregate_touchpoints(orders, shop, contacts, window), "order_id", "left"
    ).fillna({"touches": 1})

    cents = F.zeroifnull("cents")
    order_window = Window.partitionBy("order_id")
    attributed = touches.withColumns(
        {
            "first": F.when(
                F.col("first").eqNullSafe(F.min("first").over(order_window)), cents
            ).otherwise(0),
            "last": F.when(
                F.col("last").eqNullSafe(F.max("last").over(order_window)), cents
            ).otherwise(0),
            "shared": to_amount(cents)
            * F.col("touches")
            / F.sum("touches").over(order_window),
        }
    )
    return attributed.groupBy(
        "campaign", day_of("changed_at").alias("purchase_date")
    ).agg(
        F.count("*").alias("touched_orders"),
        to_amount(F.sum("first")).alias("first_touch_revenue"),
        to_amount(F.sum("last")).alias("last_touch_revenue"),
        F.sum("shared").alias("shared_revenue"),
    )


def _aggregate_touchpoints(
    orders: DataFrame, shop: Shop, contacts: DataFrame, window: timedelta
) -> DataFrame:
    """Return the number of ``touches`` and the ``first`` and ``last`` touch per order and campaign."""
    sent_at = F.col("contacted_at")
    ordered_at = F.col("changed_at")
    messages = (
        contacts.filter("campaign_group = 'contact'")
        .distinct()
        .join(get_known_account_owners(shop), PERSON_ID)
    )
    # A message can only match orders in its own window-sized time bucket or the next, so joining on the bucket
    # avoids pairing up an account's full history.
    buckets = F.explode(
        F.array(time_bucket(sent_at, window), time_bucket(sent_at, window) + 1)
    )
    bucketed_orders = orders.withColumn("slot", time_bucket(ordered_at, window))
    joined = salted_join(
        bucketed_orders, messages.withColumn("slot", buckets), [ACCOUNT_ID, "slot"]
    )
    sort_key = F.struct(sent_at, "contact_id")
    return (
        joined.filter(
            (sent_at <= ordered_at) & (ordered_at < sent_at + interval(window))
        )
        .groupBy("order_id", "campaign")
        .agg(
            F.count("*").alias("touches"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
