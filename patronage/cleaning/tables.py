"""Cleaning rules for the exported tables. They fix column names and types, and never drop or merge rows."""

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.missing import named, null_if_nan
from patronage.functions.times import parse_time
from patronage.schemas import (
    CATEGORY,
    ENGLISH_CATEGORY,
    PRODUCT_MEASURES,
    COLUMN_RENAMES,
    TIME,
    UNKNOWN_CATEGORY,
)

# An orders column is treated as a timestamp if its name contains one of these substrings.
TIME_NAME_MARKERS = ("timestamp", "date", "_at")


def standardize_column_names(table: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores. Raise ``ValueError`` if names collide."""
    names = [name.lower().replace(" ", "_") for name in table.columns]
    duplicate_names = sorted(
        name for name, count in Counter(names).items() if count > 1
    )
    if duplicate_names:
        raise ValueError(f"Several columns would be named {', '.join(duplicate_names)}")
    return table.toDF(*names)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Return accounts with the zip prefix as a string to preserve leading zeros."""
    zip_prefix = "customer_zip_code_prefix"
    return standardize_column_names(raw).withColumn(
        zip_prefix, F.col(zip_prefix).cast("string")
    )


def clean_orders(raw: DataFrame, *, time_format: str | None = None) -> DataFrame:
    """Parse the orders' timestamp columns, identified by name. Unparsable values become null."""
    orders = standardize_column_names(raw)
    time_columns = [
        name
        for name in orders.columns
        if any(marker in name for marker in TIME_NAME_MARKERS)
    ]
    return _parse_time_columns(orders, time_columns, time_format)


def clean_order_items(raw: DataFrame, *, time_format: str | None = None) -> DataFrame:
    """Return order lines with the shipping deadline parsed and NaN amounts replaced with null."""
    lines = _parse_time_columns(
        standardize_column_names(raw), ["shipping_limit_date"], time_format
    )
    return lines.withColumns(
        {name: null_if_nan(F.col(name)) for name in ("price", "freight_value")}
    )


def translate_categories(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace each category with its English name, or null if the lookup table has no match."""
    translated = products.join(
        lookup.select(CATEGORY, ENGLISH_CATEGORY), CATEGORY, "left"
    )
    return translated.withColumn(CATEGORY, F.col(ENGLISH_CATEGORY)).select(
        *map(named, products.columns)
    )


def clean_products(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return products with corrected column names and English categories, defaulting to ``unknown``."""
    products = standardize_column_names(raw).withColumnsRenamed(COLUMN_RENAMES)
    return translate_categories(products, standardize_column_names(lookup)).select(
        "product_id",
        F.coalesce(CATEGORY, F.lit(UNKNOWN_CATEGORY)).alias(CATEGORY),
        *(null_if_nan(F.col(name)).alias(name) for name in PRODUCT_MEASURES),
    )


def clean_table(read_raw: Callable[[str], DataFrame], table: str) -> DataFrame:
    """Clean one of the four shop tables, using ``read_raw`` to read raw tables by name."""
    if table == "products":
        return clean_products(read_raw("products"), read_raw("product_category"))
    cleaners = {
        "customers": clean_customers,
        "orders": clean_orders,
        "order_items": clean_order_items,
    }
    return cleaners[table](read_raw(table))


def _parse_time_columns(
    table: DataFrame, columns: Iterable[str], time_format: str | None
) -> DataFrame:
    unparsed_columns = [name for name in columns if table.schema[name].dataType != TIME]
    return table.withColumns(
        {
            name: parse_time(named(name).cast("string"), time_format)
            for name in unparsed_columns
        }
    )
