"""Registry of streaming jobs and their input sources, keyed by job name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from patronage.campaigns.winback import WinBack
from patronage.segments.rfm import get_segment_members, segment_buyers
from patronage.shop import Shop
from patronage.streaming.campaigns import (
    LapseAlerts,
    WelcomeTrigger,
    WinBackConversions,
)
from patronage.streaming.customers import CustomerTotals, LiveRetention
from patronage.streaming.job import StreamJob
from patronage.streaming.lines import LineValidation, OrderLineMatch, RevenueWindows
from patronage.streaming.orders import LiveOrders, OrderFileIngest, PurchaseSessions
from patronage.streaming.sources import stream_table, stream_uploads

ORDER_FILES = "order_files"


class StreamSetup(NamedTuple):
    """A job's input folders and a factory that builds it from a session, an output folder and the shop."""

    inputs: list[str]
    build: Callable[[SparkSession, str, Shop], StreamJob]


def _build_at_risk_conversions_job(
    spark: SparkSession, output_dir: str, shop: Shop
) -> StreamJob:
    return WinBackConversions(
        spark,
        output_dir,
        shop,
        get_segment_members(segment_buyers(shop), WinBack.segment),
    )


STREAMS = {
    "csv_ingest": StreamSetup(
        [ORDER_FILES], lambda spark, output_dir, _: OrderFileIngest(spark, output_dir)
    ),
    "orders_upsert": StreamSetup(
        ["order_changes"], lambda spark, output_dir, _: LiveOrders(spark, output_dir)
    ),
    "purchase_sessions": StreamSetup(
        ["order_changes"],
        lambda spark, output_dir, _: PurchaseSessions(spark, output_dir),
    ),
    "line_validation": StreamSetup(
        ["order_item_changes"],
        lambda spark, output_dir, _: LineValidation(spark, output_dir),
    ),
    "revenue_windows": StreamSetup(
        ["order_item_changes"],
        lambda spark, output_dir, shop: RevenueWindows(
            spark, output_dir, shop.products
        ),
    ),
    "order_line_join": StreamSetup(
        ["order_changes", "order_item_changes"],
        lambda spark, output_dir, _: OrderLineMatch(spark, output_dir),
    ),
    "customer_totals": StreamSetup(["order_items"], CustomerTotals),
    "cohort_retention": StreamSetup(["orders"], LiveRetention),
    "welcome_trigger": StreamSetup(["order_changes"], WelcomeTrigger),
    "winback_conversions": StreamSetup(
        ["order_changes"], _build_at_risk_conversions_job
    ),
    "lapse_alerts": StreamSetup(["order_changes"], LapseAlerts),
}


def read_landing_stream(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read ``<landing_dir>/<name>`` as a streaming DataFrame."""
    input_dir = f"{landing_dir}/{name}"
    return (
        stream_uploads(spark, input_dir, "orders")
        if name == ORDER_FILES
        else stream_table(spark, input_dir, name)
    )
