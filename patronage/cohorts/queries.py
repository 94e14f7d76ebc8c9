"""Cohort queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from patronage.cohorts import lifecycle, orders, retention
from patronage.shop import Shop
from patronage.sources.parquet import resolve_output_folder, replace_table
from patronage.sources.scratch import materialize


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month of each customer's first order."""
    return retention.assign_customer_cohorts(Shop.from_raw(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new customers per month."""
    return retention.compute_cohort_sizes(customer_cohorts(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active months as offsets from their cohort month."""
    return retention.compute_cohort_activity(Shop.from_raw(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each monthly cohort that orders again in later months."""
    return retention.cohort_retention(Shop.from_raw(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per cohort with its size and retention rates for the following twelve months."""
    return retention.build_retention_matrix(cohort_retention(spark, data_dir))


def cohort_pivot(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the pivot table for the retention heatmap and return it in long format."""
    pivot_df = retention.pivot_retention(materialize(cohort_retention(spark, data_dir)))
    return retention.unpivot_retention(
        replace_table(
            pivot_df, f"{resolve_output_folder(spark, output_dir)}/cohort_pivot"
        )
    )


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's cumulative revenue per acquired customer by month offset."""
    return retention.compute_revenue_curve(Shop.from_raw(spark, data_dir))


def retention_by_cohort_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by acquisition year, for year-over-year comparison."""
    return retention.compute_retention_by_cohort_year(cohort_retention(spark, data_dir))


def retention_by_first_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort retention by first-order product category."""
    return retention.compute_retention_by_first_category(Shop.from_raw(spark, data_dir))


def person_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders with order number, cohort, month offset and days since the previous order."""
    return orders.build_order_sequence(Shop.from_raw(spark, data_dir)).drop(
        "previous_order_id"
    )


def second_order_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival curve of days from first to second order."""
    return lifecycle.compute_second_order_survival(Shop.from_raw(spark, data_dir))


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lost customers per month."""
    return lifecycle.compute_monthly_customer_flow(Shop.from_raw(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers on each purchase day and over the trailing 30, 90 and 365 days."""
    return lifecycle.count_rolling_active_customers(Shop.from_raw(spark, data_dir))


def late_delivery_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat purchase rates by whether the customer's first order arrived late."""
    return lifecycle.compute_repeat_rate_by_first_delivery(
        Shop.from_raw(spark, data_dir)
    )


def seller_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's late shipment count and repeat purchase rate for new customers."""
    return lifecycle.compute_repeat_rate_by_first_seller(Shop.from_raw(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's repeat buyer count and median repurchase interval."""
    return lifecycle.compute_repurchase_intervals(Shop.from_raw(spark, data_dir))
