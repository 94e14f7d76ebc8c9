"""Customer lifecycle metrics: acquisition, retention, churn, reactivation and time to repurchase."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.cohorts.orders import get_first_orders, get_purchase_days, purchases
from patronage.cohorts.retention import active_months
from patronage.functions.money import percent
from patronage.functions.times import (
    day_of,
    calendar_days_between,
    month_of,
    calendar_months_between,
)
from patronage.operators.groups import global_window
from patronage.operators.medians import value_counts_with_median
from patronage.sales import dated_sales
from patronage.schemas import CATEGORY, PERSON_ID
from patronage.shop import Shop
from patronage.sources.scratch import materialize


def compute_monthly_customer_flow(shop: Shop) -> DataFrame:
    """Count each month's active customers (new, retained, reactivated) and those lost since the previous month."""
    previous_month = F.lag("month").over(Window.partitionBy(PERSON_ID).orderBy("month"))
    monthly_counts = (
        active_months(purchases(shop))
        .withColumn("previous_month", previous_month)
        .withColumn("pause", calendar_months_between("previous_month", "month"))
        .groupBy(F.col("month").alias("activity_month"))
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(F.col("pause").isNull()).alias("new_customers"),
            F.count_if(F.col("pause") == 1).alias("retained_customers"),
            F.count_if(F.col("pause") > 1).alias("reactivated_customers"),
        )
    )
    count_cols = monthly_counts.columns[1:]

    # Carry each month's active count forward, so the next month gets a row even if it has no orders.
    current_row = F.struct("activity_month", *count_cols, F.lit(0).alias("inherited"))
    carryover_row = F.struct(
        F.add_months("activity_month", 1).alias("activity_month"),
        *(F.lit(0).alias(name) for name in count_cols),
        F.col("active_customers").alias("inherited"),
    )
    return (
        monthly_counts.withColumn(
            "last_month", F.max("activity_month").over(global_window())
        )
        .select("last_month", F.inline(F.array(current_row, carryover_row)))
        .filter(F.col("activity_month") <= F.col("last_month"))
        .groupBy("activity_month")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            (F.sum("inherited") - F.sum("retained_customers")).alias("lost_customers"),
        )
        .orderBy("activity_month")
    )


def count_rolling_active_customers(
    shop: Shop, spans: Sequence[int] = (1, 30, 90, 365)
) -> DataFrame:
    """For each day with a purchase, compute exact distinct customer counts over trailing windows of ``spans`` days.

    A customer enters a window's count on a purchase and exits once the span elapses without another. A running sum
    of these entry and exit events needs only two rows per purchase day and span, regardless of the span's length.
    """
    customer_window = Window.partitionBy(PERSON_ID).orderBy("day")
    gap_counts = (
        get_purchase_days(shop)
        .select(
            "day",
            calendar_days_between("day", F.lead("day").over(customer_window))
            .cast("int")
            .alias("pause"),
        )
        .groupBy("day", F.least("pause", F.lit(max(spans))).alias("pause"))
        .agg(F.count("*").alias("people"))
    )

    def build_event(span: int, offset_days: Column, sign: int) -> Column:
        return F.struct(
            F.lit(span).alias("span"),
            F.date_add("day", offset_days).alias("activity_date"),
            (F.col("people") * sign).alias("change"),
        )

    entry_events = [build_event(span, F.lit(0), 1) for span in spans]
    exit_events = [
        build_event(span, F.least("pause", F.lit(span)), -1) for span in spans
    ]
    span_cols = {span: f"active_{span}d" for span in spans}
    daily_deltas = (
        gap_counts.select(F.inline(F.array(*entry_events, *exit_events)))
        .groupBy("activity_date")
        .agg(
            (F.max("change") > 0).alias("has_purchase"),
            *(
                F.sum(F.when(F.col("span") == span, F.col("change"))).alias(name)
                for span, name in span_cols.items()
            ),
        )
    )
    running_window = global_window().orderBy("activity_date")
    running_totals = daily_deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in span_cols.values()}
    )
    return running_totals.filter("has_purchase").drop("has_purchase")


def compute_second_order_survival(shop: Shop) -> DataFrame:
    """Compute the Kaplan-Meier curve of days to a second order, censoring one-time buyers at the end of the data."""
    purchases_df = materialize(purchases(shop))
    observed_until = F.coalesce(
        "second_purchase", purchases_df.agg(F.max("purchased_at")).scalar()
    )
    durations = (
        get_first_orders(purchases_df)
        .withColumn(
            "days_since_first", calendar_days_between("first_purchase", observed_until)
        )
        .groupBy("days_since_first")
        .agg(
            F.count("*").alias("people"),
            F.count("second_purchase").alias("second_orders"),
        )
    )
    risk_table = durations.select(
        "days_since_first",
        F.sum("people")
        .over(global_window().orderBy(F.desc("days_since_first")))
        .alias("at_risk"),
        "second_orders",
        (F.col("people") - F.col("second_orders")).alias("censored"),
    )
    survival_prob = F.product(1 - F.col("second_orders") / F.col("at_risk"))
    return risk_table.withColumn(
        "share_not_returned",
        survival_prob.over(global_window().orderBy("days_since_first")),
    )


def compute_repeat_rate_by_first_delivery(shop: Shop) -> DataFrame:
    """Compute the repeat purchase rate by cohort and first-order delivery status (on time, late or unknown)."""
    delivered_on = day_of(F.min("order_delivered_customer_date"))
    due_on = day_of(F.min("order_estimated_delivery_date"))
    status = (
        F.when(delivered_on > due_on, "late")
        .when(delivered_on <= due_on, "on_time")
        .otherwise("unknown")
    )
    deliveries = shop.orders.groupBy(F.col("order_id").alias("first_order_id")).agg(
        status.alias("first_delivery")
    )
    return (
        get_first_orders(purchases(shop))
        .join(deliveries, "first_order_id")
        .groupBy(month_of("first_purchase").alias("cohort_month"), "first_delivery")
        .agg(
            F.count("*").alias("total_customers"),
            F.count("second_purchase").alias("repeat_customers"),
        )
        .withColumn(
            "repeat_rate", percent(F.col("repeat_customers"), F.col("total_customers"))
        )
    )


def compute_repeat_rate_by_first_seller(shop: Shop) -> DataFrame:
    """Compute the repeat purchase rate by first-order seller, counting repeat orders from any seller.

    ``shipped_late`` counts the first orders that reached the carrier after the seller's earliest shipping deadline.
    An order with multiple sellers counts once for each.
    """
    deadlines = (
        shop.order_items.dropna(subset="seller_id")
        .groupBy("order_id", "seller_id")
        .agg(F.min("shipping_limit_date").alias("due_at"))
    )
    shipments = shop.orders.groupBy("order_id").agg(
        F.min("order_delivered_carrier_date").alias("shipped_at")
    )
    return (
        get_first_orders(purchases(shop))
        .withColumnRenamed("first_order_id", "order_id")
        .join(shipments, "order_id")
        .join(deadlines, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("new_customers"),
            F.count_if(F.col("shipped_at") > F.col("due_at")).alias("shipped_late"),
            F.count("second_purchase").alias("repeat_customers"),
        )
        .withColumn(
            "repeat_rate", percent(F.col("repeat_customers"), F.col("new_customers"))
        )
    )


def compute_repurchase_intervals(shop: Shop) -> DataFrame:
    """Compute each category's buyers, repeat buyers (on a later day) and median days between purchases.

    A win-back offer is wasted if sent before the category's typical interval has elapsed. Only delivered orders count.
    """
    buyer_window = Window.partitionBy(PERSON_ID, CATEGORY).orderBy("day")
    days = (
        dated_sales(shop, CATEGORY)
        .select(PERSON_ID, CATEGORY, day_of("purchased_at").alias("day"))
        .distinct()
    )
    purchase_gaps = days.select(
        CATEGORY,
        F.row_number().over(buyer_window).alias("visit"),
        calendar_days_between(F.lag("day").over(buyer_window), "day").alias("pause"),
    )
    purchase_gaps = materialize(purchase_gaps)
    medians = (
        value_counts_with_median(purchase_gaps, CATEGORY, "pause")
        .groupBy(CATEGORY)
        .agg(F.max("median").alias("median_gap_days"))
    )
    counts = purchase_gaps.groupBy(CATEGORY).agg(
        F.count_if(F.col("visit") == 1).alias("buyers"),
        F.count_if(F.col("visit") == 2).alias("repeat_buyers"),
        F.count("pause").alias("repurchases"),
    )
    return counts.join(medians, CATEGORY, "left")
