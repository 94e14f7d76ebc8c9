"""Category co-occurrence per customer, within an order and across consecutive orders.

Cleaned categories come from the translation lookup, which does not grow with the data. This bounds the size of every
category set here, and therefore the number of combinations it can produce.
"""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.cohorts.orders import build_order_sequence
from patronage.operators.groups import get_shuffle_partitions
from patronage.operators.joins import salted_join
from patronage.sales import (
    aggregate_line_totals,
    filter_orders_by_status,
    get_product_listings,
    sales,
)
from patronage.schemas import CATEGORY, PERSON_ID, SEGMENT, UNKNOWN_CATEGORY
from patronage.segments.rfm import with_segment
from patronage.shop import Shop
from patronage.sources.scratch import materialize, materialize_and_measure


def _collect_known_categories(df: DataFrame, group_key: str) -> DataFrame:
    categorized = df.filter(F.col(CATEGORY) != UNKNOWN_CATEGORY)
    return categorized.groupBy(group_key).agg(
        F.sort_array(F.collect_set(CATEGORY)).alias("categories")
    )


def compute_cross_sell_metrics(shop: Shop, segments: DataFrame) -> DataFrame:
    """Compute buyer counts, confidence and lift per segment and ordered category pair."""
    buyers = with_segment(
        _collect_known_categories(sales(shop, CATEGORY), PERSON_ID), segments
    )
    category_sets = buyers.groupBy(SEGMENT, "categories").agg(
        F.count("*").alias("people")
    )
    # Self-pairs give each category's buyer count. Summing only the first pair of each set counts every buyer once.
    is_first_pair = F.col("index_a") + F.col("index_b") == 0
    pairs = (
        category_sets.select(
            "*", F.posexplode("categories").alias("index_a", "category_a")
        )
        .select("*", F.posexplode("categories").alias("index_b", "category_b"))
        .groupBy(SEGMENT, "category_a", "category_b")
        .agg(
            F.sum("people").alias("buyers_both"),
            F.sum(F.when(is_first_pair, F.col("people"))).alias("people"),
        )
    )
    category_buyers = F.max(
        F.when(F.col("category_a") == F.col("category_b"), F.col("buyers_both"))
    )
    pairs_with_totals = pairs.withColumns(
        {
            "people": F.sum("people").over(Window.partitionBy(SEGMENT)),
            "buyers_a": category_buyers.over(Window.partitionBy(SEGMENT, "category_a")),
            "buyers_b": category_buyers.over(Window.partitionBy(SEGMENT, "category_b")),
        }
    )
    confidence = F.col("buyers_both") / F.col("buyers_a")
    return (
        pairs_with_totals.filter("category_a != category_b")
        .withColumns(
            {
                "confidence": confidence,
                "lift": confidence * F.col("people") / F.col("buyers_b"),
            }
        )
        .drop("people")
    )


def compute_category_transitions(shop: Shop) -> DataFrame:
    """Compute the frequency and mean gap in days of category transitions between consecutive orders."""
    categories = materialize(
        aggregate_line_totals(shop, CATEGORY).select("order_id", CATEGORY)
    )
    counts = (
        build_order_sequence(shop)
        .join(
            categories.toDF("previous_order_id", "from_category"), "previous_order_id"
        )
        .join(categories.toDF("order_id", "to_category"), "order_id")
        .groupBy("from_category", "to_category")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(PERSON_ID).alias("people"),
            F.avg("days_since_previous").alias("mean_gap_days"),
        )
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_category")
    )
    return counts.select(
        "from_category",
        "to_category",
        "transitions",
        "people",
        share.alias("share"),
        "mean_gap_days",
    )


def find_frequent_itemsets(
    shop: Shop, *, min_support: float = 0.001, min_baskets: int = 5
) -> DataFrame:
    """Mine frequent category itemsets of any size from delivered orders using FP-Growth."""
    delivered = filter_orders_by_status(shop.orders).select("order_id").distinct()
    lines = salted_join(
        shop.order_items,
        get_product_listings(shop),
        "product_id",
        hot=shop.hot_keys("order_items"),
    )
    baskets = _collect_known_categories(lines, "order_id").join(delivered, "order_id")
    baskets, stats = materialize_and_measure(
        baskets.select("categories"), baskets=F.count("*")
    )
    basket_count = stats["baskets"]
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))
    # Subtract 0.5 from the count so that floating-point error cannot shift the threshold.
    fp_growth = FPGrowth(
        itemsCol="categories",
        minSupport=(min_count - 0.5) / max(basket_count, min_count),
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(F.col("freq") >= min_count)
        .select(
            F.array_join(F.sort_array("items"), "|").alias("categories"),
            F.size("items").cast("long").alias("set_size"),
            F.col("freq").alias("baskets"),
            (F.col("freq") / basket_count).alias("support"),
        )
    )
