"""Marketing audiences: contact lists, holdout groups and customer profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.cohorts.orders import get_purchase_days
from patronage.functions.money import to_amount
from patronage.functions.times import calendar_days_between, month_of
from patronage.operators.groups import first_per_group
from patronage.operators.key_ranges import descending
from patronage.operators.sequence import with_sequence
from patronage.sales import get_account_owners, sales, sales_by_account_columns
from patronage.schemas import ACCOUNT_ID, CATEGORY, PERSON_ID, SEGMENT, UNKNOWN_CATEGORY
from patronage.segments.rfm import get_segment_members
from patronage.shop import Shop
from patronage.sources.scratch import materialize


def build_contact_list(
    shop: Shop, segments: DataFrame, segment: str = "At Risk"
) -> DataFrame:
    """Rank a segment's customers by spend and add each customer's highest-spend known category."""
    members = materialize(
        get_segment_members(segments, segment).select(
            PERSON_ID, "recency_days", "frequency", "cents"
        )
    )
    ranked = with_sequence(members, [*descending("cents"), F.col(PERSON_ID)])
    category_spend = (
        sales_by_account_columns(
            get_account_owners(shop).join(members.select(PERSON_ID), PERSON_ID),
            shop,
            CATEGORY,
        )
        .filter((F.col(CATEGORY) != UNKNOWN_CATEGORY) & F.col("cents").isNotNull())
        .groupBy(PERSON_ID, F.col(CATEGORY).alias("favorite_category"))
        .agg(F.sum("cents").alias("favorite_cents"))
    )
    favorites = first_per_group(
        category_spend, [PERSON_ID], [F.desc("favorite_cents"), "favorite_category"]
    )
    return ranked.join(favorites, PERSON_ID, "left").select(
        PERSON_ID,
        F.col("sequence.position").alias("contact_rank"),
        "recency_days",
        "frequency",
        to_amount("cents").alias("monetary"),
        "favorite_category",
        to_amount("favorite_cents").alias("favorite_revenue"),
    )


def holdout(
    segments: DataFrame, *, one_in: int = 10, campaign: str = "holdout"
) -> DataFrame:
    """Add ``campaign_group``: ``control`` for exactly one in ``one_in`` customers per segment, else ``contact``.

    Customers are sampled by a hash of their id and the campaign name. The split is therefore deterministic and
    unrelated to spend, and a different campaign name gives an independent sample.
    """
    hash_order = [F.xxhash64(F.lit(campaign), PERSON_ID), F.col(PERSON_ID)]
    ranked = with_sequence(get_segment_members(segments), hash_order, within=SEGMENT)
    is_control = F.col("sequence.position") * one_in <= F.col("sequence.size")
    return ranked.withColumn(
        "campaign_group", F.when(is_control, "control").otherwise("contact")
    ).drop("sequence")


def _summarize_order_history(shop: Shop) -> DataFrame:
    """Compute each customer's order count, first and last purchase, and median gap between orders."""
    gap_days = calendar_days_between(
        F.lag("day").over(Window.partitionBy(PERSON_ID).orderBy("day")), "day"
    )
    history = (
        get_purchase_days(shop)
        .withColumn("pause", gap_days)
        .groupBy(PERSON_ID)
        .agg(
            F.sum("orders").alias("total_orders"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            F.sort_array(F.collect_list("pause")).alias("pauses"),
        )
    )
    # Only gaps between distinct days are collected, so the date range bounds the array size. All other gaps are 0.
    gap_count = F.col("total_orders") - 1
    same_day_gaps = gap_count - F.size("pauses")

    def get_sorted_gap(index: Column) -> Column:
        return F.when(
            index >= same_day_gaps, F.get("pauses", (index - same_day_gaps).cast("int"))
        ).otherwise(0)

    median = (
        get_sorted_gap(F.floor((gap_count - 1) / 2))
        + get_sorted_gap(F.floor(gap_count / 2))
    ) / 2
    return history.withColumn("median_gap_days", F.when(gap_count > 0, median))


def build_customer_profiles(shop: Shop, segments: DataFrame) -> DataFrame:
    """Build one record per customer, including non-buyers, with accounts, order history, cohort and segment."""
    customers = (
        shop.customers.dropna(subset=PERSON_ID)
        .groupBy(PERSON_ID)
        .agg(
            F.count_distinct(ACCOUNT_ID).alias("accounts"),
            F.count_distinct("customer_state").alias("states"),
        )
    )
    product_counts = (
        sales(shop, "product_id")
        .groupBy(PERSON_ID)
        .agg(F.count_distinct("product_id").alias("products"))
    )
    return (
        customers.join(_summarize_order_history(shop), PERSON_ID, "left")
        .join(product_counts, PERSON_ID, "left")
        .join(segments, PERSON_ID, "left")
        .select(
            PERSON_ID,
            "accounts",
            "states",
            F.zeroifnull("total_orders").alias("total_orders"),
            "first_purchase",
            "last_purchase",
            month_of("first_purchase").alias("cohort_month"),
            "median_gap_days",
            F.zeroifnull("products").alias("products"),
            "recency_days",
            to_amount("cents").alias("monetary"),
            SEGMENT,
        )
    )
