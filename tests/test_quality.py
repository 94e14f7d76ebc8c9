"""Tests for validation and validated load behavior not covered by the SQL definitions."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from patronage.quality import queries, validation
from patronage.schemas import DECLARED_SCHEMAS, RAW_SCHEMAS
from tests.support import make_arrow_table, assert_same_rows, make_dataframe


def test_validation_report_is_empty_for_clean_data(spark):
    customers_df = make_dataframe(
        spark, DECLARED_SCHEMAS["customers"], [("c1", "u1", "01234", "ulm", "AA")]
    )
    assert validation.validation_report({"customers": customers_df}).collect() == []


def test_validation_reports_each_violation_type(spark):
    order_items_df = make_dataframe(
        spark,
        "price double, note string",
        [(-1.0, None), (-1.0, None), (0.0, "free"), (None, "gift")],
    )
    declared_schemas = {
        "order_items": StructType.fromDDL("price bigint, absent string")
    }
    assert_same_rows(
        validation.validation_report(
            {"order_items": order_items_df}, declared_schemas
        ).drop("table_name"),
        [
            ("type", "price", None, "double", "bigint"),
            ("duplicate", None, 2, None, None),
            ("missing", "price", 1, None, None),
            ("missing", "note", 2, None, None),
            ("negative", "price", 2, None, None),
        ],
    )


def test_validation_skips_missing_and_unreadable_tables_and_translation(
    spark, tmp_path, caplog
):
    pq.write_table(
        make_arrow_table(RAW_SCHEMAS["products"], [("p1", "um", *[1.0] * 6)]),
        tmp_path / "raw_products.parquet",
    )
    # This file is corrupted on purpose.
    (tmp_path / "raw_orders.parquet").write_text("not Parquet at all")
    report_df = queries.validation_report(spark, str(tmp_path))
    assert_same_rows(
        report_df, [("missing", "products", "product_width_cm", 1, None, None)]
    )
    assert all(
        f"'{table}' is missing or unreadable" in caplog.text
        for table in ("customers", "orders")
    )


def test_validated_load_rerun_overwrites_target_and_quarantine_tables(
    spark, awkward_dir, tiny_dir, tmp_path
):
    for data_dir in (awkward_dir, tiny_dir):
        queries.validated_load(spark, data_dir, output_dir=str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "order_items_quarantine"))
    assert spark.read.parquet(str(tmp_path / "order_items")).count() == 9
    assert_same_rows(
        quarantine_df.select("order_id", "outcome"), [("o09", "unknown_product")]
    )
