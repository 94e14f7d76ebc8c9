"""Streaming jobs for orders: file ingestion, latest order status, and purchase sessionization."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.changes.feeds import filter_new_purchases
from patronage.changes.merge import DELETE
from patronage.cleaning.uploads import (
    LOADED,
    parse_data_records,
    cast_to_table_schema,
    build_upload_manifest,
)
from patronage.operators.sessions import with_session
from patronage.schemas import ACCOUNT_ID, CLEAN_SCHEMAS
from patronage.streaming.job import StreamJob
from patronage.streaming.lateness import is_late, deduplicate_changes


class OrderFileIngest(StreamJob):
    """Appends the records of each incoming orders file exactly once, skipping unreadable and re-uploaded files."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        lineage_schema = StructType.fromDDL("upload_id bigint, record_number bigint")
        self.orders = self._table(
            "orders", StructType([*lineage_schema, *CLEAN_SCHEMAS["orders"]])
        )
        self.loaded = self._table(
            "loaded_files",
            "upload_id bigint, file_name string, columns array<string>, status string",
            ["file_name"],
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_files = batch_df.join(
            self.loaded.lookup(batch_df, before=batch_id), "file_name", "left_anti"
        )
        manifest = build_upload_manifest(
            new_files, partial(self._stage, name="headers")
        )
        self.loaded.append(manifest.filter(F.col("status") == LOADED), batch_id)
        self.orders.append(
            cast_to_table_schema(
                parse_data_records(new_files, self.loaded.lookup(batch_df)), "orders"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.orders.read()


class LiveOrders(StreamJob):
    """Maintains each order's latest status from the change feed, handling duplicate and arbitrarily late changes."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.orders = self._keyed_table(
            "live_orders",
            "order_id string, customer_id string, order_status string, last_change_id bigint,"
            " last_changed_at timestamp_ntz, first_changed_at timestamp_ntz, changes bigint, is_deleted boolean",
            ["order_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Late changes are never dropped, so there is no watermark and state grows without bound.
        change = F.struct(
            F.col("changed_at").alias("last_changed_at"),
            F.col("change_id").alias("last_change_id"),
            (F.col("change_type") == DELETE).alias("is_deleted"),
            ACCOUNT_ID,
            "order_status",
        )
        return (
            deduplicate_changes(stream)
            .groupBy("order_id")
            .agg(
                F.max(change).alias("latest"),
                F.min("changed_at").alias("first_changed_at"),
                F.count("*").alias("changes"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.upsert(batch_df.select("*", "latest.*"), batch_id)

    def result(self) -> DataFrame:
        return self.orders.read().filter(~F.col("is_deleted")).drop("is_deleted")


class PurchaseSessions(StreamJob):
    """Sessionizes each account's orders, starting a new session after more than ``gap`` of inactivity.

    ``session_window`` would emit a session only after the watermark closes it, and counting distinct orders would
    require keeping them all in one state row. Recomputing sessions for the accounts in each batch avoids both issues.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        *,
        gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, output_dir)
        self.gap = gap
        self.purchases = self._table(
            "purchases",
            "customer_id string, order_id string, changed_at timestamp_ntz",
            [ACCOUNT_ID],
        )
        self.sessions = self._keyed_table(
            "sessions",
            "customer_id string, first_order_at timestamp_ntz, last_order_at timestamp_ntz, total_orders bigint",
            [ACCOUNT_ID],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_new_purchases(stream)
            .filter(~is_late())
            .select(*self.purchases.schema.names)
            .dropna(subset=ACCOUNT_ID)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.purchases.append(batch_df.distinct(), batch_id)
        purchase_history = self.purchases.lookup(batch_df)
        sessionized = with_session(
            purchase_history,
            ACCOUNT_ID,
            start="changed_at",
            end="changed_at",
            gap=self.gap,
        )
        sessions = sessionized.groupBy(ACCOUNT_ID, "session").agg(
            F.min("changed_at").alias("first_order_at"),
            F.max("changed_at").alias("last_order_at"),
            F.count_distinct("order_id").alias("total_orders"),
        )
        self.sessions.upsert(sessions, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()
