"""Customer report tables, built from the CSV exports of four analyses.

The exports are small, so the report can be built without a cluster or access to the shop's tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.campaigns import winback
from patronage.cohorts.retention import cohort_retention, pivot_retention
from patronage.plans.assumptions import Assumptions
from patronage.schemas import CATEGORY, SEGMENT
from patronage.segments import patterns, value
from patronage.shop import Shop
from patronage.sources.csv_files import read_csv_strict, write_csv
from patronage.sources.loading import open_tables
from patronage.sources.parallel import for_each_at_once
from patronage.sources.parquet import replace_tables

EXPORT_SCHEMAS = {
    "clv_by_segment": (
        "rfm_segment string, total_customers bigint, pct_customers double, avg_clv_per_customer double,"
        " total_revenue double, pct_revenue double"
    ),
    "top_categories_by_segment": (
        "rfm_segment string, product_category_name string, total_revenue double, pct_of_segment_revenue double,"
        " total_orders bigint, pct_of_segment_orders double, revenue_rank bigint"
    ),
    "top_states_by_segment": (
        "rfm_segment string, state string, total_customers bigint, pct_of_segment_customers double,"
        " total_revenue double, pct_of_segment_revenue double, geo_rank bigint"
    ),
    "cohort_retention": (
        "cohort_month date, total_customers bigint, cohort_index bigint, active_customers bigint,"
        " retention_rate double"
    ),
}


def export_analyses(
    shop: Shop, export_dir: str, assumptions: Assumptions = Assumptions()
) -> None:
    """Write the four CSV exports that the report is built from, overwriting any existing ones."""
    segments = assumptions.segments(shop)
    analyses = {
        "clv_by_segment": value.value_by_segment(segments),
        "top_categories_by_segment": patterns.top_categories(
            patterns.category_totals(shop, segments)
        ),
        "top_states_by_segment": assumptions.top_states(shop, segments),
        "cohort_retention": cohort_retention(shop),
    }
    spark = segments.sparkSession
    for_each_at_once(
        spark,
        analyses,
        lambda name: write_csv(analyses[name], f"{export_dir}/{name}.csv"),
    )


def read_analysis(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """Read an exported analysis from CSV, restoring its original rows and column types."""
    return read_csv_strict(spark, f"{export_dir}/{name}.csv", EXPORT_SCHEMAS[name])


def key_segment_slices(top_categories: DataFrame, top_states: DataFrame) -> DataFrame:
    """Union the category and state rankings for marketing's target segments, with each slice's top rank last."""

    def build_slice(
        ranking: str, df: DataFrame, *, rank: str, label: str, volume: str
    ) -> DataFrame:
        return patterns.segment_slice(df, rank).select(
            F.lit(ranking).alias("ranking"),
            SEGMENT,
            F.col(rank).alias("rank_in_segment"),
            F.col(label).alias("label"),
            F.col(volume).alias("volume"),
            "total_revenue",
            "pct_of_segment_revenue",
        )

    categories = build_slice(
        "category",
        top_categories,
        rank="revenue_rank",
        label=CATEGORY,
        volume="total_orders",
    )
    states = build_slice(
        "state", top_states, rank="geo_rank", label="state", volume="total_customers"
    )
    return categories.unionByName(states).orderBy(
        "ranking", SEGMENT, F.desc("rank_in_segment")
    )


def build_report(
    spark: SparkSession,
    export_dir: str,
    report_dir: str,
    assumptions: Assumptions = Assumptions(),
) -> dict[str, DataFrame]:
    """Build the report tables using only the exports, write them, and return them keyed by name."""
    exports = open_tables(partial(read_analysis, spark, export_dir), EXPORT_SCHEMAS)
    segment_values = exports["clv_by_segment"]
    retention = exports["cohort_retention"]
    tables = {
        "key_segment_slices": key_segment_slices(
            exports["top_categories_by_segment"], exports["top_states_by_segment"]
        ),
        "segment_leaderboard": value.leaderboard(segment_values),
        "cohort_pivot": pivot_retention(retention),
        "winback_roi": winback.campaign_returns(segment_values, assumptions.winback),
        "welcome_series_value": assumptions.welcome_value(retention, segment_values),
    }
    replace_tables(tables, report_dir)
    return tables
