"""Checks for duplicate and orphan keys, which make joins fan out or drop rows, and their impact on revenue."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.money import line_cents, to_amount
from patronage.operators.groups import union_all
from patronage.operators.joins import matching, salted_join
from patronage.sales import get_account_owners
from patronage.schemas import ACCOUNT_ID, DELIVERED, TABLE_KEYS
from patronage.shop import Shop
from patronage.sources.scratch import materialize

# Joins used by the analyses, as (child table, parent table, join key).
FOREIGN_KEYS = (
    ("orders", "customers", ACCOUNT_ID),
    ("order_items", "orders", "order_id"),
    ("order_items", "products", "product_id"),
)


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each duplicate key with its number of distinct row versions and the columns that differ."""
    return union_all(
        _find_table_duplicate_keys(name, table) for name, table in tables.items()
    )


def _find_table_duplicate_keys(table_name: str, table: DataFrame) -> DataFrame:
    key_cols = TABLE_KEYS[table_name]

    def name_if_differing(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(name) != F.max(name)), name)

    # Duplicate keys are rare, so filter to their rows before comparing column by column.
    duplicate_keys = materialize(
        table.groupBy(*key_cols).count().filter("count > 1").select(*key_cols)
    )
    versions = (
        matching(table, duplicate_keys, *key_cols, salted=True)
        .groupBy(*table.columns)
        .agg(F.count("*").alias("copies"))
    )
    key_stats = versions.groupBy(*key_cols).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("versions"),
        F.concat_ws(
            ",",
            *(name_if_differing(name) for name in table.columns if name not in key_cols)
        ).alias("differing"),
    )
    return key_stats.select(
        F.lit(table_name).alias("table_name"),
        F.col(key_cols[0]).alias("key_value"),
        (F.col("order_item_id") if "order_item_id" in key_cols else F.lit(None))
        .cast("long")
        .alias("order_item_id"),
        "row_count",
        "versions",
        F.when(F.col("versions") > 1, F.col("differing")).alias("differing_columns"),
    )


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows with null, orphan and matched keys in both directions of every foreign key relationship."""
    return union_all(
        _check_foreign_key(tables, *foreign_key) for foreign_key in FOREIGN_KEYS
    )


def _check_foreign_key(
    tables: Mapping[str, DataFrame], left: str, right: str, join_key: str
) -> DataFrame:
    # Counting both sides per key avoids a join, and partial aggregation collapses hot keys before the shuffle.
    sides = (left, right)
    keys_df = union_all(
        tables[side].select(join_key, F.lit(side).alias("side")) for side in sides
    )
    key_counts = keys_df.groupBy(join_key).agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in sides)
    )

    def build_match_stats(source: str, target: str) -> Column:
        def count_rows_where(condition: Column) -> Column:
            return F.zeroifnull(F.sum(F.when(condition, F.col(source))))

        is_null = F.col(join_key).isNull()
        is_orphan = ~is_null & (F.col(target) == 0)
        return F.struct(
            F.lit(source).alias("from_table"),
            F.lit(target).alias("to_table"),
            F.zeroifnull(F.sum(source)).alias("checked_rows"),
            count_rows_where(is_null).alias("null_keys"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
            count_rows_where(~is_null & ~is_orphan).alias("matched_rows"),
        )

    stats = key_counts.agg(
        F.array(build_match_stats(left, right), build_match_stats(right, left)).alias(
            "directions"
        )
    )
    return stats.select(F.inline("directions"))


def reconcile_revenue(shop: Shop) -> DataFrame:
    """Reconcile the total value of the raw order lines with reported revenue, using five buckets.

    Each line falls into ``no_order``, ``not_delivered``, ``no_account`` or ``counted``. The fifth bucket,
    ``multiplied``, holds the extra copies of counted lines caused by join fan-out on duplicate orders and accounts.
    """
    is_delivered = F.col("order_status") == DELIVERED
    order_rows = salted_join(
        shop.orders, get_account_owners(shop), ACCOUNT_ID, "left"
    ).select(
        "order_id",
        is_delivered.eqNullSafe(True).alias("delivered"),
        F.when(is_delivered, F.col("account_copies")).alias("matches"),
    )
    lines = shop.order_items.select(
        "order_id", F.lit(1).alias("line"), line_cents().alias("cents")
    )
    order_totals = (
        union_all([order_rows, lines])
        .groupBy("order_id")
        .agg(
            F.bool_or("delivered").alias("delivered"),
            F.sum("matches").alias("matches"),
            F.count("line").alias("line_rows"),
            (F.count("line") - F.count("cents")).alias("unvalued_rows"),
            F.sum("cents").alias("cents"),
        )
    )
    bucket_weights = {
        "no_order": F.col("delivered").isNull(),
        "not_delivered": ~F.col("delivered"),
        "no_account": F.col("delivered") & F.col("matches").isNull(),
        "counted": F.col("matches").isNotNull(),
        "multiplied": F.col("matches") - 1,
    }

    def aggregate_bucket(name: str, weight: Column) -> Column:
        def weighted_sum(column: str) -> Column:
            return F.zeroifnull(F.sum(F.col(column) * weight.cast("long")))

        return F.struct(
            F.lit(name).alias("bucket"),
            weighted_sum("line_rows").alias("line_rows"),
            weighted_sum("unvalued_rows").alias("unvalued_rows"),
            to_amount(weighted_sum("cents")).alias("revenue"),
        )

    buckets = F.array(
        *(aggregate_bucket(name, weight) for name, weight in bucket_weights.items())
    )
    return order_totals.agg(buckets.alias("buckets")).select(F.inline("buckets"))
