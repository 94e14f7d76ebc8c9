"""Access to the four cleaned tables that all analyses are based on."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from patronage.cleaning.tables import clean_table
from patronage.operators.joins import HotKeys, hot_keys
from patronage.schemas import ACCOUNT_ID, CLEAN_SCHEMAS
from patronage.sources.parquet import read_raw

# Join keys of the two large tables.
_JOIN_KEYS = {
    "orders": (ACCOUNT_ID, "order_id"),
    "order_items": ("order_id", "product_id"),
}


class Shop:
    """A shop's cleaned tables. Each is loaded lazily, so a job requires only the tables it reads."""

    # The materialized join of the tables, if available. See :mod:`patronage.ledger`.
    ledger = None

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = load_table
        self._hot_keys: dict[str, HotKeys] = {}

    @classmethod
    def of(cls, **tables: DataFrame) -> Shop:
        """Create a shop from cleaned DataFrames keyed by table name."""
        return cls(tables.__getitem__)

    @classmethod
    def from_raw(cls, spark: SparkSession, data_dir: str) -> Shop:
        """Create a shop from the ``raw_<table>.parquet`` exports in a folder, cleaning them on read."""
        return cls(partial(clean_table, partial(read_raw, spark, data_dir)))

    @classmethod
    def from_stored(cls, spark: SparkSession, folder: str) -> Shop:
        """Create a shop from the cleaned tables that a load job wrote to a folder."""
        return cls(
            lambda table: spark.read.schema(CLEAN_SCHEMAS[table]).parquet(
                f"{folder}/{table}"
            )
        )

    def replacing(self, **tables: DataFrame) -> Shop:
        """Return a new shop with the given tables replaced."""
        shop = Shop(
            lambda table: tables[table] if table in tables else getattr(self, table)
        )
        shop._hot_keys = {
            table: keys for table, keys in self._hot_keys.items() if table not in tables
        }
        return shop

    def hot_keys(self, table: str) -> HotKeys:
        """Return the skewed join key values of ``orders`` or ``order_items``. Each table is sampled only once."""
        if table not in self._hot_keys:
            self._hot_keys[table] = hot_keys(getattr(self, table), *_JOIN_KEYS[table])
        return self._hot_keys[table]

    @cached_property
    def customers(self) -> DataFrame:
        """Accounts, each with its owner and address."""
        return self.table("customers")

    @cached_property
    def orders(self) -> DataFrame:
        """Orders of every status."""
        return self.table("orders")

    @cached_property
    def order_items(self) -> DataFrame:
        """Order lines, one per unit sold."""
        return self.table("order_items")

    @cached_property
    def products(self) -> DataFrame:
        """The product catalogue, with English category names."""
        return self.table("products")
