"""Personalized product recommendations.

A product's score for a customer is the probability that they choose its category, times the product's share of that
category's buyers. The first factor smooths the customer's category distribution towards the global one.

Within a category, and across all categories the customer has not bought from, scores are ordered by popularity.
The best recommendations are therefore at the top of a few popularity rankings. Scanning each far enough to skip
products the customer already owns gives the exact result without scoring every customer-product pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.times import calendar_days_between
from patronage.operators.groups import repeat_rows, spread, top_per_group, global_window
from patronage.operators.joins import null_safe_join, salted_join
from patronage.operators.sequence import with_sequence
from patronage.sales import dated_sales
from patronage.schemas import CATEGORY, PERSON_ID
from patronage.shop import Shop
from patronage.sources.scratch import materialize

# Weight of the global popularity prior, as an equivalent number of products bought by the customer.
_PRIOR_PRODUCTS = 4
_TOP_RANKS = 32


def get_purchase_history(shop: Shop, *, held_out_days: int = 0) -> DataFrame:
    """Return distinct (customer, catalogue product) pairs with their category, excluding the last ``held_out_days``."""
    category = F.coalesce(F.min(CATEGORY), F.lit(""))
    catalogue = materialize(
        shop.products.groupBy("product_id").agg(category.alias(CATEGORY))
    )
    purchase_dates = (
        dated_sales(shop, "product_id")
        .groupBy(PERSON_ID, "product_id")
        .agg(
            F.min("purchased_at").alias("first_purchase"),
            F.max("purchased_at").alias("last_purchase"),
        )
    )
    history = materialize(
        salted_join(
            purchase_dates, catalogue, "product_id", hot=shop.hot_keys("order_items")
        )
    )
    age_days = calendar_days_between(
        "first_purchase", history.agg(F.max("last_purchase")).scalar()
    )
    return materialize(
        history.filter(age_days >= held_out_days).select(
            PERSON_ID, "product_id", CATEGORY
        )
    )


def _build_popularity_rankings(history: DataFrame) -> DataFrame:
    """Rank products by popularity per category and overall. ``chart`` is the category, or null for overall."""
    products = materialize(
        history.groupBy("product_id", CATEGORY).agg(F.count("*").alias("buyers"))
    )
    categories = products.groupBy(CATEGORY).agg(
        F.sum("buyers").alias("category_buyers")
    )
    categories = categories.withColumn(
        "all_buyers", F.sum("category_buyers").over(global_window())
    )
    exploded = products.withColumn("chart", _explode_ranking_keys())
    ranked = with_sequence(
        exploded, [-F.col("buyers"), F.col("product_id")], within="chart"
    )
    return ranked.join(materialize(categories), CATEGORY).select(
        "chart",
        F.col("sequence.position").alias("place"),
        "product_id",
        CATEGORY,
        (F.col("buyers") / F.col("category_buyers")).alias("share_of_category"),
        (F.col("buyers") / F.col("all_buyers")).alias("share_of_all"),
    )


def _explode_ranking_keys() -> Column:
    return F.explode(F.array(CATEGORY, F.lit(None)))


def _summarize_owned_products(history: DataFrame, top_products: DataFrame) -> DataFrame:
    """Count the ``owned`` products per customer and ranking, with a bitmask of the top ranks they occupy."""
    exploded = history.withColumn("chart", _explode_ranking_keys())
    ranked = null_safe_join(
        exploded,
        top_products.select("chart", "product_id", "place"),
        ["chart", "product_id"],
        "left",
    )
    owned = ranked.groupBy(PERSON_ID, "chart").agg(
        F.count("*").alias("owned"),
        F.zeroifnull(F.bit_or(F.expr("shiftleft(1L, int(place))"))).alias(
            "owned_at_top"
        ),
    )
    window = Window.partitionBy(PERSON_ID)
    return spread(owned, PERSON_ID).withColumns(
        {
            "owned_in_all": F.max("owned").over(window),
            "own_categories": F.collect_list("chart").over(window),
        }
    )


def _generate_candidates(history: DataFrame, limit: int) -> DataFrame:
    """Return at least the top ``limit`` unpurchased products from each of a customer's rankings.

    A small table of top-ranked products covers nearly all customers. Only the rest are joined to the full rankings.
    """
    rankings = materialize(_build_popularity_rankings(history))
    top_products = materialize(rankings.filter(F.col("place") <= _TOP_RANKS))
    profiles = _summarize_owned_products(history, top_products).withColumn(
        "depth", F.bit_count("owned_at_top") + limit
    )
    top_candidates = null_safe_join(profiles, top_products, ["chart"], "inner").filter(
        "place <= depth AND getbit(owned_at_top, int(place)) = 0"
    )

    tail_ranks = repeat_rows(
        profiles.filter(F.col("depth") > _TOP_RANKS),
        F.col("owned") + limit - _TOP_RANKS,
        "place",
    )
    tail_ranks = tail_ranks.withColumn("place", F.col("place") + _TOP_RANKS)
    tail_candidates = null_safe_join(tail_ranks, rankings, ["chart", "place"], "inner")
    return top_candidates.unionByName(
        tail_candidates.join(history, [PERSON_ID, "product_id"], "left_anti")
    )


def suggest(history: DataFrame, *, limit: int = 10) -> DataFrame:
    """Return the ``limit`` highest-scoring unpurchased products for each customer in the history."""
    is_category_ranking = F.col("chart").isNotNull()
    affinity = F.when(
        is_category_ranking, F.col("owned") * F.col("share_of_category")
    ).otherwise(0)
    score = (affinity + F.col("share_of_all") * _PRIOR_PRODUCTS) / (
        F.col("owned_in_all") + _PRIOR_PRODUCTS
    )
    # To avoid duplicates, products in categories the customer has bought from come only from the category ranking.
    candidates = _generate_candidates(history, limit).filter(
        is_category_ranking | ~F.array_contains("own_categories", F.col(CATEGORY))
    )
    scores = candidates.select(PERSON_ID, "product_id", score.alias("score"))
    recommendations = top_per_group(
        scores, [PERSON_ID], [F.desc("score"), "product_id"], limit, "suggestion_rank"
    )
    return recommendations.select(PERSON_ID, "suggestion_rank", "product_id", "score")
