"""Approximate distinct counts of people for cohort retention, category reach and audience overlap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.cohorts.retention import COHORT_CELL_KEYS
from patronage.functions.money import percent
from patronage.functions.times import month_label, month_of, calendar_months_between
from patronage.sales import dated_sales, sales
from patronage.schemas import ACCOUNT_ID, CATEGORY, PERSON_ID
from patronage.shop import Shop
from patronage.sources.scratch import materialize

# HyperLogLog with 2^14 registers: at most 16 kB, with a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
# Theta sketches, which can also be intersected, keep about 2^15 hashes, for a standard error of 0.55 percent.
THETA_LG_NOM_ENTRIES = 15


def _person_hash() -> Column:
    # Hash the ID because sketches ignore the empty string, which is a valid ID.
    return F.xxhash64(PERSON_ID)


def estimate_retention(shop: Shop) -> DataFrame:
    """Estimate cohort retention from exact cohort sizes and HyperLogLog counts of active people.

    Orders are pre-aggregated to one set of months per account before their only join, so the join is not skewed
    and needs no hot key sampling.
    """
    account_months = shop.orders.groupBy(ACCOUNT_ID).agg(
        F.collect_set(month_of("order_purchase_timestamp")).alias("months")
    )
    joined = (
        shop.customers.select(ACCOUNT_ID, PERSON_ID)
        .dropna()
        .distinct()
        .join(account_months, ACCOUNT_ID)
    )
    person_months = (
        joined.withColumn("month", F.explode("months"))
        .groupBy(PERSON_ID)
        .agg(F.collect_set("month").alias("months"))
    )
    cohort_cells = (
        person_months.select(
            PERSON_ID,
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .withColumn("cohort_index", calendar_months_between("cohort_month", "month"))
        .groupBy(*COHORT_CELL_KEYS)
        .agg(
            F.count_if(F.col("cohort_index") == 0).alias("newcomers"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(_person_hash(), HLL_LG_CONFIG_K)
            ).alias("sketched"),
        )
    )
    cohort_size = F.col("total_customers")
    active_count = F.when(F.col("cohort_index") == 0, cohort_size).otherwise(
        F.least("sketched", cohort_size)
    )
    return cohort_cells.withColumn(
        "total_customers", F.max("newcomers").over(Window.partitionBy("cohort_month"))
    ).select(
        *COHORT_CELL_KEYS,
        cohort_size,
        active_count.alias("active_estimate"),
        percent(active_count, cohort_size).alias("rate_estimate")
    )


def build_monthly_buyer_sketches(shop: Shop) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of buyers per category and ``month``."""
    grouped_sales = dated_sales(shop, CATEGORY).groupBy(
        CATEGORY, month_of("purchased_at").alias("month")
    )
    return grouped_sales.agg(
        F.hll_sketch_agg(_person_hash(), HLL_LG_CONFIG_K).alias("sketch")
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct buyers per category by month, quarter, year and all time."""
    periods = F.array(
        month_label("month"),
        F.date_format("month", "yyyy-'Q'Q"),
        F.date_format("month", "yyyy"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period_name", F.explode(periods))
        .groupBy(CATEGORY, "period_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers_estimate"))
    )


def estimate_audience_overlap(shop: Shop) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each pair of categories.

    The number of categories is bounded by the category lookup table.
    """
    buyers = sales(shop, CATEGORY).dropna(subset=PERSON_ID)
    sketches = materialize(
        buyers.groupBy(CATEGORY).agg(
            F.theta_sketch_agg(_person_hash(), THETA_LG_NOM_ENTRIES).alias("sketch")
        )
    )
    pairs = (
        sketches.agg(F.collect_list(CATEGORY).alias("names"))
        .withColumn("category_a", F.explode("names"))
        .select("category_a", F.explode("names").alias("category_b"))
        .filter("category_a < category_b")
        .join(sketches.toDF("category_a", "sketch_a"), "category_a")
        .join(sketches.toDF("category_b", "sketch_b"), "category_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", THETA_LG_NOM_ENTRIES)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("either_estimate"),
        F.least(intersection_size, union_size).alias("both_estimate"),
    )
