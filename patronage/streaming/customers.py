"""Customer totals and cohort retention, updated incrementally from order streams. Late data is never dropped.

Both jobs pre-aggregate each micro-batch, then merge it into the stored rows of only the affected customers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.cleaning.tables import clean_orders
from patronage.cohorts.orders import get_known_account_owners
from patronage.cohorts.retention import (
    COHORT_CELL_KEYS,
    with_cohort,
    with_retention_rates,
)
from patronage.functions.money import CENTS
from patronage.functions.times import month_of
from patronage.operators.groups import union_all
from patronage.sales import (
    get_account_owners,
    join_orders_to_accounts,
    aggregate_line_totals,
    filter_orders_by_status,
)
from patronage.schemas import ACCOUNT_ID, PERSON_ID
from patronage.segments.rfm import with_monetary
from patronage.shop import Shop
from patronage.streaming.job import StreamJob


class CustomerTotals(StreamJob):
    """Maintains each buyer's last purchase time, order count and total spend from a stream of raw order lines."""

    def __init__(self, spark: SparkSession, output_dir: str, shop: Shop):
        super().__init__(spark, output_dir)
        buyers = join_orders_to_accounts(
            filter_orders_by_status(shop.orders),
            get_account_owners(shop),
            [PERSON_ID],
            shop.hot_keys("orders"),
        )
        self.buyers = self._indexed(buyers, "order_id")
        self.totals = self._keyed_table(
            "customer_totals",
            f"{PERSON_ID} string, last_purchase timestamp_ntz, frequency bigint, line_rows bigint, cents {CENTS}",
            [PERSON_ID],
        )
        self.seen_orders = self._table("seen_orders", "order_id string", ["order_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("order_id", "price", "freight_value")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # An order counts towards frequency only in the batch that contains its first line.
        seen_orders = (
            self.seen_orders.buckets_of(batch_df, before=batch_id)
            .distinct()
            .withColumn("is_seen", F.lit(True))
        )
        orders = aggregate_line_totals(Shop.of(order_items=batch_df)).join(
            seen_orders, "order_id", "left"
        )
        orders = self._stage(
            orders.join(self.buyers.buckets_of(batch_df), "order_id", "left"), "orders"
        )
        self.seen_orders.append(orders.filter(F.isnull("is_seen")), batch_id)

        batch_totals = (
            orders.dropna(subset="copies")
            .groupBy(PERSON_ID)
            .agg(
                F.max("last_purchase").alias("last_purchase"),
                F.count_if(F.isnull("is_seen")).alias("frequency"),
                *(
                    F.sum(F.col(name) * F.col("copies")).alias(name)
                    for name in ("line_rows", "cents")
                ),
            )
        )
        batch_totals = self._stage(batch_totals, "sales")
        updated_totals = (
            self.totals.together_with(batch_totals, before=batch_id)
            .groupBy(PERSON_ID)
            .agg(
                F.max("last_purchase").alias("last_purchase"),
                *(
                    F.sum(name).alias(name)
                    for name in ("frequency", "line_rows", "cents")
                ),
            )
        )
        self.totals.upsert(updated_totals, batch_id)

    def result(self) -> DataFrame:
        return with_monetary(self.totals.read())


class LiveRetention(StreamJob):
    """Maintains the cohort retention table from a stream of raw orders.

    Each batch subtracts the affected customers' previous counts and adds their recomputed ones, so an order that
    predates a customer's current cohort moves all their activity to the earlier cohort.
    """

    def __init__(self, spark: SparkSession, output_dir: str, shop: Shop):
        super().__init__(spark, output_dir)
        self.owners = self._indexed(get_known_account_owners(shop), ACCOUNT_ID)
        self.months = self._keyed_table(
            "active_months", f"{PERSON_ID} string, month date", [PERSON_ID]
        )
        self.retention = self._table(
            "cohort_retention",
            "cohort_month date, total_customers bigint, cohort_index bigint, active_customers bigint,"
            " retention_rate double",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        month = month_of("order_purchase_timestamp").alias("month")
        return clean_orders(stream).select(ACCOUNT_ID, month).dropna()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self._stage(
            batch_df.distinct()
            .join(self.owners.lookup(batch_df), ACCOUNT_ID)
            .drop(ACCOUNT_ID),
            "arrived",
        )
        existing_df = self._stage(
            self.months.lookup(incoming_df, before=batch_id), "before"
        )
        updated_df = existing_df.unionByName(incoming_df).distinct()
        self.months.upsert(updated_df, batch_id)

        def get_count_deltas(months: DataFrame, sign: int) -> DataFrame:
            return with_cohort(months).select(
                *COHORT_CELL_KEYS, F.lit(sign).alias("active_customers")
            )

        cohort_counts = union_all(
            [
                self.retention.read(before=batch_id),
                get_count_deltas(existing_df, -1),
                get_count_deltas(updated_df, 1),
            ]
        )
        cohort_counts = cohort_counts.groupBy(*COHORT_CELL_KEYS).agg(
            F.sum("active_customers").alias("active_customers")
        )
        self.retention.replace(
            with_retention_rates(cohort_counts.filter("active_customers > 0")), batch_id
        )

    def result(self) -> DataFrame:
        return self.retention.read()
