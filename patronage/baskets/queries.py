"""Co-purchase queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from patronage.baskets import categories, centrality, communities
from patronage.baskets.network import CoPurchaseNetwork, materialize_basket_items
from patronage.segments.rfm import segment_buyers
from patronage.shop import Shop


def category_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-sell metrics for category pairs by customer segment."""
    shop = Shop.from_raw(spark, data_dir)
    return categories.compute_cross_sell_metrics(shop, segment_buyers(shop))


def next_category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and timing of category transitions between consecutive orders."""
    return categories.compute_category_transitions(Shop.from_raw(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent category itemsets in delivered orders."""
    return categories.find_frequent_itemsets(Shop.from_raw(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-purchased products in delivered orders."""
    return CoPurchaseNetwork(Shop.from_raw(spark, data_dir)).top_partners()


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase network."""
    return centrality.compute_product_centrality(Shop.from_raw(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products that are bought together."""
    return communities.detect_product_communities(
        materialize_basket_items(Shop.from_raw(spark, data_dir))
    )
