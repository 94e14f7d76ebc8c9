"""Data-quality queries over a folder of raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.quality import gate, identity, keys, validation, values
from patronage.schemas import SHOP_TABLES
from patronage.shop import Shop
from patronage.sources.parquet import resolve_output_folder, read_feed, read_raw


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        table: read_raw(spark, data_dir, table, as_stored=True) for table in SHOP_TABLES
    }


def _load_tables_to_validate(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return validation.load_tables_to_validate(
        partial(read_raw, spark, data_dir, as_stored=True)
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report type mismatches, duplicate rows, missing values and negative amounts in the raw tables."""
    return validation.validation_report(_load_tables_to_validate(spark, data_dir))


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that have an exact duplicate in each raw table."""
    return validation.check_duplicates(_load_tables_to_validate(spark, data_dir))


def check_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each raw column."""
    return validation.check_missing(_load_tables_to_validate(spark, data_dir))


def check_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative prices and freight charges."""
    return validation.check_negatives(_load_tables_to_validate(spark, data_dir))


def validated_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the order lines that pass validation, and quarantine the rest with a rejection reason."""
    return gate.load_order_items(
        Shop.from_raw(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untranslated raw categories with their sales volume and a suggested translation."""
    tables = (
        read_raw(spark, data_dir, table)
        for table in ("products", "product_category", "order_items")
    )
    return values.find_untranslated_categories(*tables)


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys, distinguishing exact duplicates from conflicting versions."""
    return keys.find_duplicate_keys(_read_raw_tables(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that joins drop because their join key has no match."""
    return keys.check_referential_integrity(_read_raw_tables(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the total value of the raw order lines with reported revenue."""
    return keys.reconcile_revenue(Shop.from_raw(spark, data_dir))


def order_timeline_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with missing or out-of-sequence timestamps."""
    return values.find_timeline_violations(Shop.from_raw(spark, data_dir).orders)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality, skew and range of every raw column."""
    return values.profile_columns(_read_raw_tables(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose price differs from the product's median by more than a factor of 10."""
    return values.price_outliers(Shop.from_raw(spark, data_dir).order_items)


def person_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve person ids into identity groups based on the accounts they have shared."""
    return identity.resolve_identity_groups(
        Shop.from_raw(spark, data_dir), read_feed(spark, data_dir, "account_changes")
    )
