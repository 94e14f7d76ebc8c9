"""End-to-end jobs over a folder of raw tables."""

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from patronage.plans import analyst_sql, report
from patronage.schemas import SHOP_TABLES
from patronage.segments.rfm import build_segment_listing
from patronage.shop import Shop
from patronage.sources.parquet import (
    resolve_output_folder,
    read_raw,
    replace_table,
    replace_tables,
)

EXAMPLES = Path(__file__).parent / "examples"


def report_from_exports(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export four analyses as CSV, build the report from those files, and return its key-segment slices."""
    base_dir = resolve_output_folder(spark, output_dir)
    report.export_analyses(Shop.from_raw(spark, data_dir), f"{base_dir}/exports")
    return report.build_report(spark, f"{base_dir}/exports", f"{base_dir}/report")[
        "key_segment_slices"
    ]
