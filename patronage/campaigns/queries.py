"""Campaign queries over a directory of raw tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from patronage.campaigns import attribution, audiences, measurement
from patronage.campaigns.measurement import CONVERSION_WINDOW
from patronage.changes.feeds import ChangeFeeds, read_line_changes, read_order_changes
from patronage.cohorts.retention import cohort_retention
from patronage.schemas import PERSON_ID, SEGMENT
from patronage.segments.rfm import ALL_SCORES, segment_buyers
from patronage.shop import Shop
from patronage.sources.csv_files import read_csv_strict, write_csv
from patronage.sources.parquet import resolve_output_folder, read_feed, replace_table


def winback_audience(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the At Risk customers to CSV, ranked by spend, each with the category to feature."""
    shop = Shop.from_raw(spark, data_dir)
    contacts = audiences.build_contact_list(shop, segment_buyers(shop))
    path = f"{resolve_output_folder(spark, output_dir)}/winback_audience.csv"
    write_csv(contacts.orderBy("contact_rank"), path)
    return read_csv_strict(spark, path, contacts.schema)


def campaign_holdout(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic holdout split with 10% of each segment in the control group."""
    groups = audiences.holdout(
        segment_buyers(Shop.from_raw(spark, data_dir), ALL_SCORES)
    )
    assignment = groups.select(PERSON_ID, SEGMENT, "m_score", "campaign_group")
    return replace_table(
        assignment, f"{resolve_output_folder(spark, output_dir)}/campaign_holdout"
    )


def campaign_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    assignment: DataFrame | None = None,
    window: timedelta = CONVERSION_WINDOW,
) -> DataFrame:
    """Compute conversion lift over the control group by campaign and segment.

    Groups come from a stored assignment, by default built from the campaign contact log.
    """
    return measurement.compute_lift_by_segment(
        measurement.compute_campaign_outcomes(spark, data_dir, assignment, window)
    )


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute new-order revenue to the campaigns that reached the buyer in the preceding 30 days."""
    feeds = ChangeFeeds(
        read_order_changes(spark, data_dir), read_line_changes(spark, data_dir)
    )
    contacts = read_feed(spark, data_dir, "campaign_contacts")
    return attribution.attribute_revenue(
        Shop.from_raw(spark, data_dir), feeds, contacts
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one marketing profile per customer, including non-buyers."""
    shop = Shop.from_raw(spark, data_dir)
    return audiences.build_customer_profiles(shop, segment_buyers(shop))
