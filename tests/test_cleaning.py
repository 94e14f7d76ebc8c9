"""Tests for cleaning and upload ingestion behavior not covered by the SQL definitions."""

from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from patronage.cleaning import tables, upload_faults, uploads
from patronage.schemas import FEED_SCHEMAS
from tests.support import assert_same_rows, make_dataframe, collect_tuples

NOON = datetime(2025, 1, 1, 12)
# Synthetic uploads, some of them intentionally invalid.
UPLOADS = [
    (1, "a.csv", "order_items", NOON, None),
    (
        2,
        "a.csv",
        "order_items",
        NOON,
        'Price,ORDER ID\n5,o1\n"12,50",o2\ntoo,many,fields\n',
    ),
    (3, "a.csv", "order_items", NOON, "price,order_id\n6,resent\n"),
    (4, "b.csv", "customers", NOON, "customer_id,Customer Id\nc1,c1\n"),
    (5, "c.csv", "customers", NOON, "customer_id,customer_zip_code_prefix\nc2,007\n"),
    (6, "d.csv", "sellers", NOON, "seller_id\ns1\n"),
]


@pytest.fixture(scope="module")
def upload_log(spark):
    return make_dataframe(spark, FEED_SCHEMAS["csv_uploads"], UPLOADS)


def test_timestamp_columns_are_detected_by_standardized_name(spark):
    raw_df = make_dataframe(
        spark,
        "`Order ID` string, `Checked At` string, `DUE.DATE` string",
        [("2025-01-01", str(NOON), "soon")],
    )
    cleaned_df = tables.clean_orders(raw_df)
    assert cleaned_df.columns == ["order_id", "checked_at", "due.date"]
    assert (
        collect_tuples(cleaned_df)
        == collect_tuples(tables.clean_orders(cleaned_df))
        == [("2025-01-01", NOON, None)]
    )


def test_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="order_id"):
        tables.standardize_column_names(
            make_dataframe(spark, "`Order ID` string, order_id string", [])
        )


def test_casts_numeric_zip_prefix_to_string_and_preserves_nulls(spark):
    raw_df = make_dataframe(
        spark, "`Customer Zip Code Prefix` bigint", [(1234,), (None,)]
    )
    assert collect_tuples(tables.clean_customers(raw_df)) == [("1234",), (None,)]


def test_writes_only_valid_records_from_loaded_uploads(spark, upload_log, tmp_path):
    log_df = uploads.load_uploads(upload_log, str(tmp_path)).orderBy("upload_id")
    assert collect_tuples(log_df, "status", "good_records", "bad_records") == [
        ("missing", 0, 0),
        ("loaded", 2, 1),
        ("repeat", 0, 0),
        ("unreadable", 0, 0),
        ("loaded", 1, 0),
        ("unknown_table", 0, 0),
    ]
    order_items_df, customers_df = (
        spark.read.parquet(str(tmp_path / table))
        for table in ("order_items", "customers")
    )
    assert_same_rows(
        order_items_df.select("order_id", "price", "product_id"),
        [("o1", 5.0, None), ("o2", None, None)],
    )
    assert_same_rows(
        customers_df.select("customer_id", "customer_zip_code_prefix"), [("c2", "007")]
    )


def test_strict_load_fails_on_missing_file_before_writing(upload_log, tmp_path):
    with pytest.raises(FileNotFoundError, match="a.csv"):
        uploads.load_uploads(upload_log, str(tmp_path), strict=True)
    assert list(tmp_path.iterdir()) == []


def test_finds_upload_type_mismatches_against_custom_schemas(upload_log):
    declared_schemas = {
        "customers": StructType.fromDDL(
            "customer_id bigint, customer_zip_code_prefix bigint"
        )
    }
    mismatches_df = upload_faults.find_type_mismatches(
        uploads.parse_data_records(upload_log), declared_schemas
    )
    assert collect_tuples(mismatches_df) == [
        (5, "customers", "customer_id", "string", "bigint")
    ]
