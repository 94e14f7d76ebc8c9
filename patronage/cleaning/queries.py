"""Cleaning queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from patronage.cleaning import tables, upload_faults, uploads
from patronage.sources.parquet import (
    resolve_output_folder,
    read_feed,
    read_raw,
    replace_table,
)


def _read_upload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.parse_data_records(read_feed(spark, data_dir, "csv_uploads"))


def _read_catalogue_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_raw(spark, data_dir, table, as_stored=True)
        for table in ("products", "product_category")
    ]


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with timestamps parsed and unparsable values set to null."""
    return tables.clean_orders(read_raw(spark, data_dir, "orders", as_stored=True))


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines converted to their target types."""
    return tables.clean_order_items(
        read_raw(spark, data_dir, "order_items", as_stored=True)
    )


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw products with English categories, or null where there is no translation."""
    return tables.translate_categories(*_read_catalogue_tables(spark, data_dir))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with corrected column names and English categories, defaulting to unknown."""
    return tables.clean_products(*_read_catalogue_tables(spark, data_dir))


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each upload's header names and flag collisions and unknown columns."""
    return uploads.explode_header_fields(read_feed(spark, data_dir, "csv_uploads"))


def load_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load all uploads into the four target tables and log each upload's status."""
    return uploads.load_uploads(
        read_feed(spark, data_dir, "csv_uploads"),
        resolve_output_folder(spark, output_dir),
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines from all loaded uploads as one typed table."""
    return uploads.cast_to_table_schema(
        _read_upload_records(spark, data_dir), "order_items"
    )


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts from all loaded uploads, with string values unchanged."""
    return tables.clean_customers(
        uploads.cast_to_table_schema(_read_upload_records(spark, data_dir), "customers")
    )


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of each upload whose inferred type differs from the declared type."""
    return upload_faults.find_type_mismatches(_read_upload_records(spark, data_dir))


def csv_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and list the records and values that a permissive load would drop or set to null."""
    errors = upload_faults.find_record_errors(_read_upload_records(spark, data_dir))
    quarantine = replace_table(
        errors, f"{resolve_output_folder(spark, output_dir)}/upload_quarantine"
    )
    return quarantine.drop("columns", "fields")
