"""Predictive queries over a directory of raw tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.campaigns.measurement import CONVERSION_WINDOW, compute_campaign_outcomes
from patronage.cohorts.retention import cohort_retention
from patronage.models import (
    behavior,
    categories,
    clusters,
    propensity,
    recommendations,
    retention,
    uplift,
)
from patronage.segments.rfm import get_segment_members, segment_buyers
from patronage.shop import Shop
from patronage.sources.parquet import resolve_output_folder, read_raw, replace_table
from patronage.sources.scratch import materialize


def _load_shop_with_raw_categories(spark: SparkSession, data_dir: str) -> Shop:
    """Load the shop with raw categories, since cleaning loses signal by collapsing all untranslated ones."""
    return Shop.from_raw(spark, data_dir).replacing(
        products=read_raw(spark, data_dir, "products")
    )


def rfm_clusters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five groups by recency, frequency and spend."""
    return clusters.cluster_buyers(
        segment_buyers(Shop.from_raw(spark, data_dir)),
        resolve_output_folder(spark, output_dir),
    )


def churn_risk(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict each customer's probability of not ordering in the next 180 days."""
    return behavior.churn_risk(
        Shop.from_raw(spark, data_dir),
        f"{resolve_output_folder(spark, output_dir)}/churn_model",
    )


def predicted_customer_value(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict each buyer's spend in the next 180 days."""
    return behavior.predicted_value(
        Shop.from_raw(spark, data_dir),
        f"{resolve_output_folder(spark, output_dir)}/value_model",
    )


def second_order_propensity(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict each recently acquired customer's probability of ordering again within 90 days."""
    shop = _load_shop_with_raw_categories(spark, data_dir)
    return propensity.second_order_propensity(
        shop, f"{resolve_output_folder(spark, output_dir)}/propensity_model"
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write ten personalized product recommendations per buyer, holding out the last 90 days."""
    history = recommendations.get_purchase_history(
        _load_shop_with_raw_categories(spark, data_dir), held_out_days=90
    )
    return replace_table(
        recommendations.suggest(history),
        f"{resolve_output_folder(spark, output_dir)}/suggestions",
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product from its measurements."""
    return categories.impute_categories(Shop.from_raw(spark, data_dir).products)


def retention_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each cohort's active customers over twelve months, with actuals for the first three."""
    return retention.forecast_retention(
        materialize(cohort_retention(Shop.from_raw(spark, data_dir)))
    )
