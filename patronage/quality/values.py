"""Value-level checks: column profiles, timeline violations, price outliers and untranslated categories."""

from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from patronage.functions.literals import create_literal_df
from patronage.functions.missing import is_finite, named, nullify_missing
from patronage.functions.money import AMOUNT_LIMIT, to_amount, to_cents
from patronage.functions.times import day_of
from patronage.operators.groups import union_all
from patronage.operators.joins import salted_join
from patronage.operators.medians import value_counts_with_median
from patronage.schemas import CATEGORY, DELIVERED, ENGLISH_CATEGORY
from patronage.sources.scratch import materialize


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's missing count, exact distinct count, top value frequency, range and maximum length."""
    columns = [
        (table_name, name)
        for table_name, table in tables.items()
        for name in table.columns
    ]
    unpivoted_df = union_all(
        _unpivot_values(nullify_missing(table), columns.index((name, table.columns[0])))
        for name, table in tables.items()
    )
    frequencies = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        F.count("*").alias("occurrences")
    )

    numeric_value = F.coalesce("fractional", F.col("integer").cast("double"))
    non_null_occurrences = F.when(
        F.col("text").isNotNull() | numeric_value.isNotNull(), F.col("occurrences")
    )
    profiles = frequencies.groupBy("column_id").agg(
        F.sum("occurrences").alias("row_count"),
        (F.sum("occurrences") - F.zeroifnull(F.sum(non_null_occurrences))).alias(
            "missing_count"
        ),
        F.count(non_null_occurrences).alias("distinct_count"),
        F.zeroifnull(F.max(non_null_occurrences)).alias("top_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.max(F.length("text")).cast("long").alias("max_length"),
    )
    column_lookup = create_literal_df(
        unpivoted_df.sparkSession,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        "column_id int, table_name string, column_name string",
    )
    count_cols = [name for name in profiles.columns if name.endswith("_count")]
    return (
        column_lookup.join(profiles, "column_id", "left")
        .drop("column_id")
        .fillna(0, count_cols)
    )


def _unpivot_values(table: DataFrame, first_column_id: int) -> DataFrame:
    """Unpivot to one row per value, storing it in whichever of three typed columns represents it losslessly."""
    target_types = {"text": "string", "integer": "long", "fractional": "double"}

    def build_value_struct(column_id: int, field: StructField) -> Column:
        target_col = "text"
        if isinstance(field.dataType, NumericType):
            target_col = (
                "integer" if isinstance(field.dataType, IntegralType) else "fractional"
            )
        value_cols = (
            (named(field.name) if name == target_col else F.lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in target_types.items()
        )
        return F.struct(F.lit(column_id).alias("column_id"), *value_cols)

    return table.select(
        F.inline(
            F.array(
                *starmap(build_value_struct, enumerate(table.schema, first_column_id))
            )
        )
    )


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Return one row per cleaned order and violated timestamp rule, with the number of violating rows."""
    purchased_at = F.col("order_purchase_timestamp")
    approved_at = F.col("order_approved_at")
    shipped_at = F.col("order_delivered_carrier_date")
    delivered_at = F.col("order_delivered_customer_date")
    rules = {
        "no_purchase_time": purchased_at.isNull(),
        "delivered_without_time": (F.col("order_status") == DELIVERED)
        & delivered_at.isNull(),
        "approved_before_purchase": approved_at < purchased_at,
        "shipped_before_approval": shipped_at < approved_at,
        "arrived_before_shipping": delivered_at < shipped_at,
        "promised_before_purchase": day_of("order_estimated_delivery_date")
        < day_of(purchased_at),
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        orders.select("order_id", F.explode(violations).alias("rule_name"))
        .dropna(subset="rule_name")
        .groupBy("order_id", "rule_name")
        .agg(F.count("*").alias("row_count"))
    )


def price_outliers(order_items: DataFrame, *, factor: int = 10) -> DataFrame:
    """Return order lines priced more than ``factor`` times above or below their product's exact median.

    All finite, positive prices are included. They are compared in exact cents, or as doubles if too large for that.
    """
    price, median = F.col("price"), F.col("median")
    rounded_price = F.when(is_finite(price), F.round(price, 2))
    lines = order_items.select(
        "order_id", "order_item_id", "product_id", rounded_price.alias("price")
    )
    lines = lines.filter(F.col("product_id").isNotNull() & (price > 0))

    def classify_outlier(value: Column, baseline: Column) -> Column:
        return F.when(value > baseline * factor, "high").when(
            value * factor < baseline, "low"
        )

    twice_median_cents = to_cents(F.col("lower_middle")) + to_cents(
        F.col("upper_middle")
    )
    is_within_limit = F.greatest(price, "upper_middle") < AMOUNT_LIMIT
    exact_direction = F.when(
        is_within_limit, classify_outlier(to_cents(price) * 2, twice_median_cents)
    )
    exact_median = F.when(
        F.col("upper_middle") < AMOUNT_LIMIT, to_amount(twice_median_cents) / 2
    )
    classified_df = value_counts_with_median(lines, "product_id", "price").withColumns(
        {
            "direction": exact_direction.otherwise(classify_outlier(price, median)),
            "median_price": exact_median.otherwise(median),
        }
    )
    return salted_join(
        lines,
        materialize(classified_df.dropna(subset="direction")),
        ["product_id", "price"],
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        "median_price",
        F.col("group_size").alias("product_lines"),
        "direction",
    )


def find_untranslated_categories(
    raw_products: DataFrame, lookup: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return raw categories that cleaning marks unknown, with the reason, sales volume and a suggested translation."""
    normalized_name = F.trim(F.lower(CATEGORY))
    suggestions = lookup.groupBy(normalized_name.alias("loose_name")).agg(
        F.min(ENGLISH_CATEGORY).alias("suggestion")
    )
    reason = (
        F.when(F.col(CATEGORY).isNull(), "no_category")
        .when(F.col("is_listed"), "no_translation")
        .otherwise("not_listed")
    )
    untranslated_df = (
        raw_products.select("product_id", CATEGORY)
        .join(lookup.withColumn("is_listed", F.lit(True)), CATEGORY, "left")
        .filter(F.col(ENGLISH_CATEGORY).isNull())
        .select("product_id", CATEGORY, reason.alias("reason"))
        .distinct()
    )
    line_counts = order_items.groupBy("product_id").agg(F.count("*").alias("line_rows"))
    return (
        untranslated_df.join(line_counts, "product_id", "left")
        .groupBy(CATEGORY, "reason")
        .agg(
            F.count("*").alias("products"),
            F.zeroifnull(F.sum("line_rows")).alias("line_rows"),
        )
        .join(suggestions, normalized_name == F.col("loose_name"), "left")
        .drop("loose_name")
    )
