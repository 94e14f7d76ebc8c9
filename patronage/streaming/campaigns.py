"""Campaign triggers and metrics, driven by purchases in the order feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.changes.feeds import filter_new_purchases
from patronage.cohorts.orders import get_known_account_owners
from patronage.functions.times import day_of, interval, time_bucket
from patronage.operators.groups import top_per_group, union_all, global_window
from patronage.operators.joins import matching, anti_join
from patronage.operators.sessions import with_session
from patronage.schemas import ACCOUNT_ID, PERSON_ID
from patronage.shop import Shop
from patronage.streaming.job import StreamJob
from patronage.streaming.lateness import is_late

_TIMER_SLOT = timedelta(hours=1)


class WelcomeTrigger(StreamJob):
    """Triggers the welcome series once per customer with no exported orders, and records their second order.

    The ``triggers`` table is append-only so that a mailer can consume it. The result is also corrected when an
    earlier purchase arrives out of order, which requires storing only each customer's two earliest orders.
    """

    def __init__(self, spark: SparkSession, output_dir: str, shop: Shop):
        super().__init__(spark, output_dir)
        owners = get_known_account_owners(shop)
        past_buyers = matching(owners, shop.orders, ACCOUNT_ID)
        self.newcomers = self._indexed(
            anti_join(owners, past_buyers, PERSON_ID), ACCOUNT_ID
        )
        self.triggers = self._table(
            "triggers", f"{PERSON_ID} string, order_id string, changed_at timestamp_ntz"
        )
        self.earliest = self._keyed_table(
            "earliest_orders",
            f"{PERSON_ID} string, order_id string, changed_at timestamp_ntz, change_id bigint, order_number bigint",
            [PERSON_ID],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_new_purchases(stream).select(
            ACCOUNT_ID, "order_id", "changed_at", "change_id"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self._stage(
            batch_df.distinct().join(self.newcomers.lookup(batch_df), ACCOUNT_ID),
            "arrived",
        )
        existing_df = self.earliest.lookup(incoming_df, before=batch_id)
        grouped_orders = union_all([existing_df, incoming_df]).groupBy(
            PERSON_ID, "order_id"
        )
        deduplicated_orders = grouped_orders.agg(
            F.min(F.struct("changed_at", "change_id")).alias("placed")
        ).select("*", "placed.*")
        earliest_orders = top_per_group(
            deduplicated_orders,
            [PERSON_ID],
            ["changed_at", "change_id"],
            2,
            "order_number",
        )
        self.earliest.upsert(earliest_orders, batch_id)
        self.triggers.append(
            anti_join(
                earliest_orders.filter("order_number = 1"), existing_df, PERSON_ID
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return (
            self.earliest.read()
            .groupBy(PERSON_ID)
            .agg(
                F.min_by("order_id", "order_number").alias("first_order_id"),
                F.min("changed_at").alias("triggered_at"),
                F.max(F.when(F.col("order_number") == 2, F.col("changed_at"))).alias(
                    "second_order_at"
                ),
            )
        )


class WinBackConversions(StreamJob):
    """Counts daily conversions for a win-back audience. Each member converts once, on their earliest new order."""

    def __init__(
        self, spark: SparkSession, output_dir: str, shop: Shop, audience: DataFrame
    ):
        super().__init__(spark, output_dir)
        self.audience_size = audience.count()
        self.accounts = self._indexed(
            matching(get_known_account_owners(shop), audience, PERSON_ID), ACCOUNT_ID
        )
        self.conversions = self._keyed_table(
            "conversions", f"{PERSON_ID} string, conversion_date date", [PERSON_ID]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_new_purchases(stream).select(
            ACCOUNT_ID, day_of("changed_at").alias("conversion_date")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self._stage(
            batch_df.distinct().join(self.accounts.lookup(batch_df), ACCOUNT_ID),
            "arrived",
        )
        by_customer = union_all(
            [self.conversions.lookup(incoming_df, before=batch_id), incoming_df]
        ).groupBy(PERSON_ID)
        self.conversions.upsert(
            by_customer.agg(F.min("conversion_date").alias("conversion_date")), batch_id
        )

    def result(self) -> DataFrame:
        daily_conversions = (
            self.conversions.read()
            .groupBy("conversion_date")
            .agg(F.count("*").alias("converted"))
        )
        running_total = F.sum("converted").over(
            global_window().orderBy("conversion_date")
        )
        return daily_conversions.withColumns(
            {
                "converted_so_far": running_total,
                "success_rate": running_total / self.audience_size,
            }
        )


class LapseAlerts(StreamJob):
    """Raises an alert when a customer does not order again within the inactivity timeout, ``silence``.

    The clock is the feed's event time: the latest change of any type. Each customer's purchases are sessionized
    with the timeout as the maximum gap. An alert fires once the clock is more than the timeout past a session's
    end, and is retracted if an out-of-order purchase extends that session. Each purchase registers a timer in the
    hourly slot in which it expires, so a batch can find its alerts without scanning other sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        shop: Shop,
        *,
        silence: timedelta = timedelta(days=30),
    ):
        super().__init__(spark, output_dir)
        self.silence = silence
        self.owners = self._indexed(get_known_account_owners(shop), ACCOUNT_ID)
        self.clock = self._table("feed_time", "changed_at timestamp_ntz")
        self.timers = self._table(
            "timers", f"slot bigint, {PERSON_ID} string", ["slot"]
        )
        self.streaks = self._keyed_table(
            "lapse_alerts",
            f"{PERSON_ID} string, first_order_at timestamp_ntz, last_order_at timestamp_ntz, alert_at timestamp_ntz",
            [PERSON_ID],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(~is_late()).select(
            "change_type", "order_status", ACCOUNT_ID, "changed_at"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        event_times = union_all([self.clock.read(before=batch_id), batch_df])
        self.clock.replace(
            event_times.agg(F.max("changed_at").alias("changed_at")), batch_id
        )
        due_at = F.col("last_order_at") + interval(self.silence)
        is_due = due_at < self.clock.read().scalar()

        purchases = filter_new_purchases(batch_df).distinct()
        purchase_intervals = purchases.join(
            self.owners.lookup(purchases), ACCOUNT_ID
        ).select(
            PERSON_ID,
            F.col("changed_at").alias("first_order_at"),
            F.col("changed_at").alias("last_order_at"),
        )
        incoming_df = self._stage(purchase_intervals, "arrived")
        self.timers.append(
            incoming_df.select(
                time_bucket(due_at, _TIMER_SLOT).alias("slot"), PERSON_ID
            ).distinct(),
            batch_id,
        )
        due_timers = self.timers.lookup(self._slots_passed(batch_id), before=batch_id)
        existing_df = self.streaks.lookup(
            union_all([incoming_df, due_timers]), before=batch_id
        )
        intervals = self._stage(union_all([existing_df, incoming_df]), "spans")
        sessions = (
            with_session(
                intervals,
                PERSON_ID,
                start="first_order_at",
                end="last_order_at",
                gap=self.silence,
            )
            .groupBy(PERSON_ID, "session")
            .agg(
                F.min("first_order_at").alias("first_order_at"),
                F.max("last_order_at").alias("last_order_at"),
            )
        )
        self.streaks.upsert(
            sessions.withColumn("alert_at", F.when(is_due, due_at)), batch_id
        )

    def result(self) -> DataFrame:
        return self.streaks.read().dropna(subset="alert_at").drop("first_order_at")

    def _slots_passed(self, batch_id: int) -> DataFrame:
        """Return the hourly timer slots that the clock advances through in this batch.

        The range is capped at one timeout past the previous clock time, since no existing timer expires later.
        """
        previous_time = F.col("changed_at")
        end_time = F.least(
            self.clock.read().scalar(), previous_time + interval(self.silence)
        )
        slots = F.sequence(
            time_bucket(previous_time, _TIMER_SLOT), time_bucket(end_time, _TIMER_SLOT)
        )
        return (
            self.clock.read(before=batch_id)
            .select(slots.alias("slots"))
            .select(F.explode("slots").alias("slot"))
        )
