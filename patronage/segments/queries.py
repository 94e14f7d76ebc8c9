"""Segment queries over a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from patronage import sales
from patronage.segments import history, rfm
from patronage.shop import Shop
from patronage.sources.parquet import resolve_output_folder, replace_table


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered order lines, each with its buyer and value."""
    return sales.order_lines(Shop.from_raw(spark, data_dir))


def analysis_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference date for recency: the day after the latest purchase."""
    return rfm.analysis_date(Shop.from_raw(spark, data_dir).orders)


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, order count and spend."""
    return rfm.with_monetary(rfm.compute_buyer_measures(Shop.from_raw(spark, data_dir)))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's quartile scores and marketing segment."""
    return rfm.build_segment_listing(
        rfm.segment_buyers(Shop.from_raw(spark, data_dir), rfm.ALL_SCORES)
    )


def rfm_segments_recent_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments with recent buyers scoring high, alongside each buyer's default segment."""
    segments = rfm.segment_buyers(Shop.from_raw(spark, data_dir), rfm.ALL_SCORES)
    return rfm.with_monetary(rfm.rescore_recent_high(segments))


def rfm_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value range of each score and the number of people whose score depends on the tie-breaker."""
    return rfm.compute_score_bands(
        rfm.segment_buyers(Shop.from_raw(spark, data_dir), rfm.ALL_SCORES)
    )


def rfm_monthly_snapshots(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write month-end snapshots of each buyer's scores and segment."""
    snapshots = rfm.with_monetary(
        history.build_monthly_snapshots(Shop.from_raw(spark, data_dir))
    )
    path = f"{resolve_output_folder(spark, output_dir)}/rfm_monthly_snapshots"
    return replace_table(snapshots, path, partition_by="snapshot_month")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers per segment transition between consecutive month-end snapshots."""
    return history.count_segment_transitions(
        history.build_monthly_snapshots(
            Shop.from_raw(spark, data_dir), rfm.SEGMENT_SCORES
        )
    )


def segment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast segment sizes for the next twelve months from historical transition rates."""
    return history.forecast_segment_sizes(segment_migration(spark, data_dir))
