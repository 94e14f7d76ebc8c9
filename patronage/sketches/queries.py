"""Approximate queries over a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from patronage.segments import rfm
from patronage.shop import Shop
from patronage.sketches import best_sellers, people, quantiles
from patronage.sources.parquet import resolve_output_folder, replace_table
from patronage.sources.scratch import materialize


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write approximate quartile thresholds and score every buyer against them."""
    buyers = materialize(
        rfm.with_monetary(rfm.compute_buyer_measures(Shop.from_raw(spark, data_dir)))
    )
    path = f"{resolve_output_folder(spark, output_dir)}/rfm_thresholds"
    return quantiles.score_by_thresholds(
        buyers, replace_table(quantiles.estimate_quartile_thresholds(buyers), path)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles by segment and month."""
    shop = Shop.from_raw(spark, data_dir)
    return quantiles.estimate_order_value_quantiles(shop, rfm.segment_buyers(shop))


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cohort retention using approximate counts of active people."""
    return people.estimate_retention(Shop.from_raw(spark, data_dir))


def approx_customer_reach(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches of each category's buyers, and merge them to estimate reach over longer periods."""
    sketches = people.build_monthly_buyer_sketches(Shop.from_raw(spark, data_dir))
    return people.estimate_reach_by_period(
        replace_table(
            sketches, f"{resolve_output_folder(spark, output_dir)}/buyer_sketches"
        )
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    return people.estimate_audience_overlap(Shop.from_raw(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.1% of all order lines."""
    return best_sellers.find_best_sellers(Shop.from_raw(spark, data_dir).order_items)
