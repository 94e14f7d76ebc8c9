"""Account history (SCD Type 2) and revenue by the account's state at purchase time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.money import to_amount
from patronage.functions.times import month_of
from patronage.operators.groups import first_per_group, union_all
from patronage.operators.sequence import with_sequence
from patronage.sales import aggregate_line_totals, filter_orders_by_status
from patronage.schemas import ACCOUNT_ID, CLEAN_SCHEMAS
from patronage.shop import Shop
from patronage.sources.scratch import drop_materialized, materialize
from patronage.sources.versioned import KeyedTable

TRACKED_COLUMNS = tuple(
    name for name in CLEAN_SCHEMAS["customers"].names if name != ACCOUNT_ID
)


def account_events(customers: DataFrame, account_changes: DataFrame) -> DataFrame:
    """Return each account's values as of each ``valid_from``, which is null for the initial snapshot."""
    return _keep_last_event_per_timestamp(
        union_all(
            [_build_initial_events(customers), _build_update_events(account_changes)]
        )
    ).drop("change_id")


def _build_initial_events(customers: DataFrame) -> DataFrame:
    return first_per_group(
        customers, [ACCOUNT_ID], [F.asc_nulls_last(name) for name in TRACKED_COLUMNS]
    )


def _build_update_events(account_changes: DataFrame) -> DataFrame:
    return account_changes.withColumnRenamed("changed_at", "valid_from")


def _keep_last_event_per_timestamp(events: DataFrame) -> DataFrame:
    """Deduplicate events by account and timestamp, keeping the highest ``change_id``."""
    latest = first_per_group(events, [ACCOUNT_ID, "valid_from"], [F.desc("change_id")])
    return latest.select(ACCOUNT_ID, *TRACKED_COLUMNS, "valid_from", "change_id")


def account_history(events: DataFrame) -> DataFrame:
    """Return numbered account versions with their validity intervals, skipping no-op updates."""
    order_by = [F.col("valid_from")]
    tracked_values = F.struct(*TRACKED_COLUMNS)
    sequenced = with_sequence(
        materialize(events), order_by, within=ACCOUNT_ID, value=tracked_values
    )
    versions = materialize(
        sequenced.filter(~tracked_values.eqNullSafe(F.col("sequence.previous"))).drop(
            "sequence"
        )
    )
    return with_sequence(
        versions, order_by, within=ACCOUNT_ID, value=F.col("valid_from")
    ).select(
        ACCOUNT_ID,
        F.col("sequence.position").alias("version_number"),
        *TRACKED_COLUMNS,
        "valid_from",
        F.col("sequence.following").alias("valid_to"),
        F.col("sequence.following").isNull().alias("is_current"),
    )


class AccountStore:
    """Incrementally maintained tables of account events, history and current rows, stored in one directory.

    The events are the source of truth. Each batch rebuilds only the affected accounts from their events, so
    late-arriving changes are ordered correctly. Merges are idempotent: it is safe to replay a batch or retry a failure.
    """

    def __init__(self, spark: SparkSession, path: str):
        def make_table(name: str, columns_ddl: str) -> KeyedTable:
            return KeyedTable(
                spark,
                f"{path}/{name}",
                f"{ACCOUNT_ID} string, {columns_ddl}",
                [ACCOUNT_ID],
            )

        tracked_ddl = ", ".join(f"{name} string" for name in TRACKED_COLUMNS)
        valid_from_ddl = "valid_from timestamp_ntz"
        self.events = make_table(
            "account_events", f"{tracked_ddl}, {valid_from_ddl}, change_id bigint"
        )
        self.history = make_table(
            "account_history",
            f"version_number bigint, {tracked_ddl}, {valid_from_ddl}, valid_to timestamp_ntz, is_current boolean",
        )
        self.customers = make_table("customers", tracked_ddl)

    def load(self, customers: DataFrame) -> None:
        """Overwrite all tables with the initial account snapshot."""
        first_version = {"version_number": F.lit(1), "is_current": F.lit(True)}
        null_columns = dict.fromkeys(
            ("valid_from", "valid_to", "change_id"), F.lit(None)
        )
        initial_events = materialize(_build_initial_events(customers))
        for table in (self.events, self.history, self.customers):
            table.replace(initial_events.withColumns(first_version | null_columns))
        drop_materialized(initial_events)

    def merge(self, account_changes: DataFrame) -> None:
        """Merge a batch of changes, which may be late or out of order."""
        self.events.upsert(
            _keep_last_event_per_timestamp(
                union_all(
                    [
                        self.events.lookup(account_changes),
                        _build_update_events(account_changes),
                    ]
                )
            )
        )
        versions = materialize(account_history(self.events.lookup(account_changes)))
        self.history.upsert(versions)
        self.customers.upsert(versions.filter("is_current"))
        drop_materialized(versions)


def compute_revenue_by_state_at_purchase(shop: Shop, events: DataFrame) -> DataFrame:
    """Compute monthly revenue by state at purchase time, and the portion from accounts now in another state.

    This is an as-of join. Orders and account events are unioned into one timeline per account, and each order takes
    the latest preceding event, so the cost per account scales with orders plus events rather than their product.
    """
    states = materialize(events.select(ACCOUNT_ID, "valid_from", "customer_state"))
    current_states = first_per_group(
        states, [ACCOUNT_ID], [F.desc_nulls_last("valid_from")]
    )
    current_states = materialize(
        current_states.select(
            ACCOUNT_ID, F.col("customer_state").alias("current_state")
        )
    )
    has_moved = ~F.col("customer_state").eqNullSafe(F.col("current_state"))
    addresses = states.join(current_states, ACCOUNT_ID).select(
        ACCOUNT_ID,
        F.col("valid_from").alias("moment"),
        F.struct(
            F.col("customer_state").alias("state"), has_moved.alias("has_moved")
        ).alias("address"),
    )
    orders = (
        filter_orders_by_status(shop.orders)
        .dropna(subset=[ACCOUNT_ID, "purchased_at"])
        .groupBy("order_id", ACCOUNT_ID, F.col("purchased_at").alias("moment"))
        .agg(F.count("*").alias("copies"))
        .join(aggregate_line_totals(shop), "order_id")
        .select(
            ACCOUNT_ID,
            "moment",
            "order_id",
            (F.col("cents") * F.col("copies")).alias("cents"),
        )
    )
    # Events have a null order_id, so they sort before orders with the same timestamp.
    timeline = with_sequence(
        materialize(union_all([addresses, orders])),
        [F.col("moment"), F.col("order_id")],
        within=ACCOUNT_ID,
        value=F.col("address"),
    )
    address = F.col("sequence.previous")
    return (
        timeline.filter(F.col("order_id").isNotNull() & address.isNotNull())
        .groupBy(
            month_of("moment").alias("purchase_month"), address.state.alias("state")
        )
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            to_amount(F.zeroifnull(F.sum("cents"))).alias("revenue"),
            to_amount(
                F.zeroifnull(F.sum(F.when(address.has_moved, F.col("cents"))))
            ).alias("moved_revenue"),
        )
    )
