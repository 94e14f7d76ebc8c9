"""Streaming jobs for order lines: validation, sliding-window revenue, and a stream-stream join with orders."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.changes.feeds import filter_new_purchases
from patronage.cleaning.tables import clean_order_items
from patronage.functions.missing import is_finite
from patronage.functions.money import CENTS, line_cents, to_amount
from patronage.functions.times import day_of, interval, to_instant, to_wall_clock
from patronage.operators.groups import union_all
from patronage.schemas import CATEGORY, CLEAN_SCHEMAS, UNKNOWN_CATEGORY
from patronage.streaming.job import StreamJob
from patronage.streaming.lateness import (
    ALLOWED_DELAY,
    is_late,
    deduplicate_changes,
    drop_late_changes,
)

# Streaming joins get no adaptive skew handling, so each join key is salted across this many buckets.
_NUM_SALTS = 8


def _change_salt() -> Column:
    return F.pmod(F.hash("change_id"), F.lit(_NUM_SALTS))


def _explode_salts() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))


def _filter_on_time_inserts(line_changes: DataFrame) -> DataFrame:
    return drop_late_changes(line_changes.filter(F.col("change_type") == "insert"))


class LineValidation(StreamJob):
    """Deduplicates and validates order line changes, and reports daily counts by outcome.

    Valid changes are stored. Late changes and those with missing values or negative amounts are quarantined.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        metadata_ddl = "change_id bigint, change_type string, changed_at timestamp_ntz, received_at timestamp_ntz"
        fields = [*StructType.fromDDL(metadata_ddl), *CLEAN_SCHEMAS["order_items"]]
        self.accepted = self._table("accepted_changes", StructType(fields))
        self.quarantine = self._table(
            "quarantined_changes", StructType([*fields]).add("outcome", "string")
        )
        self.counts = self._table(
            "daily_counts", "received_date date, outcome string, row_count bigint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        outcome = (
            F.when(is_late(), "late")
            .when(F.col("product_id").isNull(), "missing")
            .when(
                ~is_finite(F.col("price")) | ~is_finite(F.col("freight_value")),
                "missing",
            )
            .when(F.least("price", "freight_value") < 0, "negative")
            .otherwise("accepted")
        )
        deduplicated = clean_order_items(deduplicate_changes(stream)).withColumn(
            "outcome", outcome
        )
        # Also emit a timestamp-only row per input record, so that dropped duplicates can be counted.
        return union_all([deduplicated, stream.select("received_at")])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.accepted.append(batch_df.filter("outcome = 'accepted'"), batch_id)
        self.quarantine.append(batch_df.filter("outcome != 'accepted'"), batch_id)

        day = day_of("received_at").alias("received_date")
        outcome_counts = (
            batch_df.dropna(subset="outcome")
            .groupBy(day, "outcome")
            .agg(F.count("*").alias("row_count"))
        )
        duplicate_counts = batch_df.groupBy(
            day, F.lit("duplicate").alias("outcome")
        ).agg(
            (F.count_if(F.col("outcome").isNull()) - F.count("outcome")).alias(
                "row_count"
            )
        )
        counts = union_all(
            [self.counts.read(before=batch_id), outcome_counts, duplicate_counts]
        ).groupBy("received_date", "outcome")
        self.counts.replace(
            counts.agg(F.sum("row_count").alias("row_count")).filter("row_count > 0"),
            batch_id,
        )

    def result(self) -> DataFrame:
        daily_total = F.sum("row_count").over(Window.partitionBy("received_date"))
        return self.counts.read().withColumn("share", F.col("row_count") / daily_total)


class RevenueWindows(StreamJob):
    """Aggregates revenue from new order lines by category over 24-hour windows that slide every six hours.

    Each batch is pre-aggregated by product and window before the category join, so best sellers do not cause skew.
    """

    def __init__(self, spark: SparkSession, output_dir: str, products: DataFrame):
        super().__init__(spark, output_dir)
        categories = products.groupBy("product_id").agg(F.min(CATEGORY).alias(CATEGORY))
        self.categories = self._indexed(categories, "product_id")
        self.windows = self._keyed_table(
            "revenue_windows",
            f"window_start timestamp_ntz, {CATEGORY} string, line_rows bigint, cents {CENTS}",
            ["window_start", CATEGORY],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_changes(_filter_on_time_inserts(stream)).select(
            "product_id", "changed_at", line_cents().alias("cents")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def sum_by(df: DataFrame, *keys: Column | str) -> DataFrame:
            return df.groupBy(*keys).agg(
                *(F.sum(name).alias(name) for name in ("line_rows", "cents"))
            )

        window = F.window(to_instant(F.col("changed_at")), "24 hours", "6 hours")
        product_totals = sum_by(
            batch_df.withColumn("line_rows", F.lit(1)), window, "product_id"
        )
        enriched = product_totals.join(
            self.categories.lookup(batch_df), "product_id", "left"
        ).fillna({CATEGORY: UNKNOWN_CATEGORY})
        window_start = to_wall_clock(F.col("window.start")).alias("window_start")
        batch_totals = self._stage(sum_by(enriched, window_start, CATEGORY), "arrived")
        previous_totals = self.windows.lookup(batch_totals, before=batch_id)
        self.windows.upsert(
            sum_by(previous_totals.unionByName(batch_totals), *self.windows.key),
            batch_id,
        )

    def result(self) -> DataFrame:
        return (
            self.windows.read()
            .withColumn("revenue", to_amount(F.zeroifnull("cents")))
            .drop("cents")
        )


class OrderLineMatch(StreamJob):
    """Joins each new order line to its order's creation event if the two are at most ``window`` apart.

    An outer join would emit unmatched lines only after the watermark passes, a day later. Instead, every line
    is stored immediately and reported as unmatched until the inner join produces a match.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        *,
        window: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, output_dir)
        self.window = window
        self.entries = self._keyed_table(
            "line_matches",
            "line_change_id bigint, order_change_id bigint, order_id string, order_item_id bigint,"
            " customer_id string, created_at timestamp_ntz, line_value double",
            ["line_change_id", "order_change_id"],
        )

    def transform(self, order_changes: DataFrame, line_changes: DataFrame) -> DataFrame:
        lines = _filter_on_time_inserts(line_changes).select(
            "change_id",
            "order_id",
            "order_item_id",
            to_amount(line_cents()).alias("line_value"),
            "changed_at",
            "event_time",
            _change_salt().alias("salt"),
        )
        new_orders = deduplicate_changes(
            drop_late_changes(filter_new_purchases(order_changes))
        ).select(
            F.col("change_id").alias("order_change_id"),
            F.col("order_id").alias("created_order_id"),
            "customer_id",
            F.col("changed_at").alias("created_at"),
            F.col("event_time").alias("created_event_time"),
            _explode_salts().alias("created_salt"),
        )
        # The event-time constraint only controls state eviction. It includes a margin for clocks that run ahead.
        window = interval(self.window)
        bound_seconds = (self.window + ALLOWED_DELAY).total_seconds()
        matches = deduplicate_changes(lines).join(
            new_orders,
            [
                F.expr("order_id = created_order_id AND salt = created_salt"),
                F.col("changed_at").between(
                    F.col("created_at") - window, F.col("created_at") + window
                ),
                F.expr(
                    f"event_time >= created_event_time - INTERVAL {bound_seconds:.0f} SECONDS"
                ),
                F.expr(
                    f"event_time <= created_event_time + INTERVAL {bound_seconds:.0f} SECONDS"
                ),
            ],
        )
        entries = union_all([matches, lines]).withColumnRenamed(
            "change_id", "line_change_id"
        )
        return entries.select(*self.entries.schema.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.entries.upsert(batch_df.distinct(), batch_id)

    def result(self) -> DataFrame:
        match_count = F.count("order_change_id").over(
            Window.partitionBy("line_change_id")
        )
        entries = self.entries.read().withColumn("partners", match_count)
        return entries.filter("order_change_id IS NOT NULL OR partners = 0").drop(
            "partners"
        )
