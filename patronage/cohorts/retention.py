"""Cohort retention, in long and wide format.

All metrics start from distinct (customer, month) pairs. This turns distinct counts into plain counts and limits
skew, since each customer has at most one row per month regardless of order volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.cohorts.orders import get_first_orders, join_orders_to_owners, purchases
from patronage.functions.money import percent, to_amount
from patronage.functions.times import month_label, month_of, calendar_months_between
from patronage.operators.groups import global_window
from patronage.sales import dated_sales, aggregate_line_totals
from patronage.schemas import CATEGORY, PERSON_ID
from patronage.shop import Shop
from patronage.sources.scratch import materialize

COHORT_CELL_KEYS = ("cohort_month", "cohort_index")


def active_months(orders: DataFrame) -> DataFrame:
    """Return distinct pairs of customer and ``month`` of ``purchased_at``. The month is null for undated orders."""
    return orders.select(PERSON_ID, month_of("purchased_at").alias("month")).distinct()


def with_cohort(customer_months: DataFrame) -> DataFrame:
    """Add each customer's cohort month and each row's offset from it, dropping customers with no dated order."""
    df = customer_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(PERSON_ID))
    )
    return df.dropna(subset="cohort_month").withColumn(
        "cohort_index", calendar_months_between("cohort_month", "month")
    )


def compute_cohort_activity(shop: Shop) -> DataFrame:
    """Return one row per customer and active month offset. Undated orders have a null offset."""
    customer_months = (
        shop.ledger.active_months()
        if shop.ledger
        else active_months(join_orders_to_owners(shop))
    )
    return with_cohort(customer_months).select(PERSON_ID, *COHORT_CELL_KEYS)


def assign_customer_cohorts(shop: Shop) -> DataFrame:
    """Assign each customer to a cohort by the month of their first order."""
    cohorts = (
        join_orders_to_owners(shop)
        .groupBy(PERSON_ID)
        .agg(month_of(F.min("purchased_at")).alias("cohort_month"))
    )
    return cohorts.dropna(subset="cohort_month")


def compute_cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Count the customers in each cohort from :func:`assign_customer_cohorts`."""
    return cohorts.groupBy("cohort_month").agg(F.count("*").alias("total_customers"))


def with_retention_rates(active_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Add the cohort size and retention rate to ``active_customers`` counts per cohort and month offset."""
    # Every customer is active in their first month, so the cohort size is the count at offset 0.
    cohort_size = F.max(F.when(F.col("cohort_index") == 0, F.col("active_customers")))
    df = active_counts.withColumn(
        "total_customers",
        cohort_size.over(Window.partitionBy(*group_cols, "cohort_month")),
    )
    return df.select(
        *group_cols,
        "cohort_month",
        "total_customers",
        "cohort_index",
        "active_customers",
        percent(F.col("active_customers"), F.col("total_customers")).alias(
            "retention_rate"
        ),
    )


def cohort_retention(shop: Shop) -> DataFrame:
    """Compute the retention rate per cohort and month offset. Inactive months are omitted."""
    active_counts = (
        compute_cohort_activity(shop)
        .groupBy(*COHORT_CELL_KEYS)
        .agg(F.count("*").alias("active_customers"))
    )
    return with_retention_rates(active_counts).orderBy(
        "cohort_month", F.asc_nulls_last("cohort_index")
    )


def build_retention_matrix(retention: DataFrame, *, months: int = 12) -> DataFrame:
    """Return one row per cohort with its size and a retention rate for each following month (0 if inactive)."""

    def build_rate_column(offset: int) -> Column:
        rate = F.max(F.when(F.col("cohort_index") == offset, F.col("retention_rate")))
        return F.zeroifnull(rate).alias(f"month_{offset}")

    return (
        retention.groupBy(month_label("cohort_month").alias("cohort"))
        .agg(
            F.max("total_customers").alias("new_customers"),
            *map(build_rate_column, range(1, months + 1)),
        )
        .orderBy("cohort")
    )


def pivot_retention(
    retention: DataFrame, offsets: Sequence[int] | None = None
) -> DataFrame:
    """Pivot retention for a heatmap: one row per cohort and one column per offset, with null for inactive months.

    If ``offsets`` is omitted, every observed offset gets a column, which requires an extra scan of the input.
    """
    dated = retention.dropna(subset="cohort_index")
    if offsets is None:
        offsets = sorted(
            offset for (offset,) in dated.select("cohort_index").distinct().collect()
        )
    by_cohort = dated.groupBy(month_label("cohort_month").alias("cohort"))
    return (
        by_cohort.pivot("cohort_index", list(offsets))
        .avg("retention_rate")
        .orderBy("cohort")
    )


def unpivot_retention(pivot_df: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`pivot_retention` to long format, keeping null cells."""
    cells = F.array(
        *(
            F.struct(F.lit(int(offset)), pivot_df[offset].alias("rate"))
            for offset in pivot_df.columns[1:]
        )
    )
    return pivot_df.select(
        "cohort",
        F.inline(
            cells.cast("array<struct<cohort_index:bigint,retention_rate:double>>")
        ),
    )


def fill_inactive_cells(retention: DataFrame, *, months_ahead: int = 0) -> DataFrame:
    """Return each cohort's cells from offset 1 to ``months_ahead`` past the last active month, filling gaps with 0.

    The ``months_ahead`` output column is each cell's offset from that month, so it is negative for earlier cells.
    """
    last_month = F.max(
        F.add_months("cohort_month", F.col("cohort_index").cast("int"))
    ).over(global_window())
    cohorts = (
        retention.dropna(subset="cohort_index")
        .withColumn("age", calendar_months_between("cohort_month", last_month))
        .groupBy("cohort_month", "total_customers", "age")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("cohort_index", "active_customers"))
            ).alias("activity")
        )
    )
    offsets = F.sequence(F.lit(0), F.col("age") + months_ahead)
    return (
        cohorts.withColumn("cohort_index", F.explode(offsets))
        .filter("cohort_index > 0")
        .select(
            *COHORT_CELL_KEYS,
            "total_customers",
            F.zeroifnull(F.try_element_at("activity", "cohort_index")).alias(
                "active_customers"
            ),
            (F.col("cohort_index") - F.col("age")).alias("months_ahead"),
        )
    )


def compute_retention_by_cohort_year(retention: DataFrame) -> DataFrame:
    """Compute retention at each offset, pooled over each year's cohorts, for year-over-year comparison.

    A cohort is included at exactly the offsets it is old enough to have reached, even those with no orders.
    Averaging the matrix would count unreached months as 0, and averaging the pivot would skip inactive months.
    """
    by_year = fill_inactive_cells(retention).groupBy(
        F.year("cohort_month").cast("long").alias("cohort_year"), "cohort_index"
    )
    pooled = by_year.agg(
        F.count("*").alias("cohorts"),
        *(F.sum(name).alias(name) for name in ("total_customers", "active_customers")),
    )
    return pooled.withColumn(
        "retention_rate", percent(F.col("active_customers"), F.col("total_customers"))
    )


def compute_retention_by_first_category(shop: Shop) -> DataFrame:
    """Compute cohort retention by first-order category. An order with multiple categories counts in each."""
    purchases_df = materialize(purchases(shop))
    categories = aggregate_line_totals(shop, CATEGORY).select(
        F.col("order_id").alias("first_order_id"),
        F.col(CATEGORY).alias("first_category"),
    )
    first_categories = (
        get_first_orders(purchases_df)
        .join(categories, "first_order_id")
        .select(PERSON_ID, "first_category")
    )
    activity = with_cohort(active_months(purchases_df)).join(
        first_categories, PERSON_ID
    )
    active_counts = activity.groupBy("first_category", *COHORT_CELL_KEYS).agg(
        F.count("*").alias("active_customers")
    )
    rates = with_retention_rates(active_counts, "first_category")
    return rates.select(
        "first_category",
        *COHORT_CELL_KEYS,
        "total_customers",
        "active_customers",
        "retention_rate",
    )


def compute_revenue_curve(shop: Shop) -> DataFrame:
    """Compute each cohort's monthly revenue from delivered orders and its cumulative revenue per acquired customer."""
    orders = (
        join_orders_to_owners(shop)
        .dropna(subset="purchased_at")
        .select(PERSON_ID, "purchased_at")
    )
    delivered_sales = dated_sales(shop).select(
        PERSON_ID, "purchased_at", "line_rows", "cents"
    )
    customer_months = (
        delivered_sales.unionByName(orders, allowMissingColumns=True)
        .groupBy(PERSON_ID, month_of("purchased_at").alias("month"))
        .agg(F.sum("line_rows").alias("line_rows"), F.sum("cents").alias("cents"))
    )
    monthly_totals = (
        with_cohort(customer_months)
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("active"),
            F.count("line_rows").alias("buyers"),
            F.sum("cents").alias("cents"),
        )
    )

    # A cohort also gets a row for the later months in which only other cohorts were active.
    cohorts = (
        monthly_totals.withColumn(
            "months", F.collect_set("month").over(global_window())
        )
        .groupBy("cohort_month")
        .agg(
            F.max("active").alias("total_customers"),
            F.any_value("months").alias("months"),
            F.map_from_entries(
                F.collect_list(F.struct("month", F.struct("buyers", "cents")))
            ).alias("cells"),
        )
    )
    curve = cohorts.withColumn("month", F.explode("months")).filter(
        F.col("month") >= F.col("cohort_month")
    )
    cell = F.try_element_at("cells", "month")
    cumulative_cents = F.sum(F.zeroifnull(cell.cents)).over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    return curve.select(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("cohort_index"),
        "total_customers",
        F.zeroifnull(cell.buyers).alias("buyers"),
        to_amount(F.zeroifnull(cell.cents)).alias("revenue"),
        to_amount(cumulative_cents).alias("cumulative_revenue"),
    ).withColumn(
        "value_per_customer", F.col("cumulative_revenue") / F.col("total_customers")
    )
