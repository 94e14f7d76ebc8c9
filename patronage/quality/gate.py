"""Quality gate for order lines: valid rows are loaded, and the rest are quarantined with a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.missing import is_finite
from patronage.operators.groups import repeat_rows, union_all
from patronage.operators.joins import hot_keys, matching, anti_join, salted_join
from patronage.schemas import TABLE_KEYS
from patronage.shop import Shop
from patronage.sources.parquet import replace_tables
from patronage.sources.scratch import materialize

ACCEPTED = "accepted"


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate order lines, counting ``copies`` and flagging keys with conflicting versions as ``is_contested``.

    Keys are counted first, so that only the few lines with duplicate keys need a full-row comparison.
    """
    key_cols = TABLE_KEYS["order_items"]

    def get_duplicate_keys(df: DataFrame) -> DataFrame:
        return materialize(
            df.groupBy(*key_cols).count().filter("count > 1").select(*key_cols)
        )

    duplicate_keys = get_duplicate_keys(lines)
    versions = (
        matching(lines, duplicate_keys, *key_cols, salted=True)
        .groupBy(*lines.columns)
        .agg(F.count("*").alias("copies"))
    )
    versions = materialize(versions)
    conflicting_keys = get_duplicate_keys(versions).withColumn(
        "is_contested", F.lit(True)
    )
    unique_lines = anti_join(lines, duplicate_keys, *key_cols, salted=True).withColumn(
        "copies", F.lit(1)
    )
    return union_all(
        [unique_lines, versions.join(conflicting_keys, list(key_cols), "left")]
    )


def _classify_line_versions(shop: Shop) -> DataFrame:
    """Return each distinct order line with its number of ``copies`` and its validation ``outcome``."""
    lines = shop.order_items
    flagged_df = _deduplicate_lines(lines)
    skewed_keys = hot_keys(lines, "order_id", "product_id")
    for join_key, parent_df in (
        ("order_id", shop.orders),
        ("product_id", shop.products),
    ):
        orphan_keys = (
            lines.select(join_key)
            .distinct()
            .join(parent_df.select(join_key).distinct(), join_key, "left_anti")
        )
        orphan_flags = materialize(
            orphan_keys.withColumn(f"unknown_{join_key}", F.lit(True))
        )
        flagged_df = salted_join(
            flagged_df, orphan_flags, join_key, "left", hot=skewed_keys
        )

    outcome = (
        F.when(F.col("is_contested"), "key_conflict")
        .when(
            ~is_finite(F.col("price")) | ~is_finite(F.col("freight_value")),
            "missing_amount",
        )
        .when(F.least("price", "freight_value") < 0, "negative_amount")
        .when(F.col("unknown_order_id"), "unknown_order")
        .when(
            F.col("unknown_product_id") | F.col("product_id").isNull(),
            "unknown_product",
        )
        .otherwise(ACCEPTED)
    )
    return flagged_df.select(*lines.columns, "copies", outcome.alias("outcome"))


def load_order_items(shop: Shop, output_dir: str) -> DataFrame:
    """Overwrite ``order_items`` and ``order_items_quarantine``, and return their union with each row's outcome.

    No rows are lost or added. In each set of identical rows, all but one are quarantined as ``duplicate``.
    """
    columns = shop.order_items.columns
    classified_df = materialize(_classify_line_versions(shop))
    is_accepted = F.col("outcome") == ACCEPTED
    duplicates = repeat_rows(classified_df, F.col("copies") - 1).withColumn(
        "outcome", F.lit("duplicate")
    )
    rejected_df = union_all([classified_df.filter(~is_accepted), duplicates])

    tables = {
        "order_items": classified_df.filter(is_accepted).select(*columns),
        "order_items_quarantine": rejected_df.select(*columns, "outcome"),
    }
    accepted_df, quarantined_df = replace_tables(tables, output_dir).values()
    return accepted_df.withColumn("outcome", F.lit(ACCEPTED)).unionByName(
        quarantined_df
    )
