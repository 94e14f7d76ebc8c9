"""Segment history: month-end snapshots, transitions between segments and segment size forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.literals import collect_nested, nested_literal
from patronage.functions.times import calendar_days_between, month_of
from patronage.operators.groups import spread, global_window
from patronage.operators.tiles import Tiling
from patronage.sales import dated_sales
from patronage.schemas import PERSON_ID, SEGMENT
from patronage.segments.rfm import (
    ALL_SCORES,
    QUARTILES,
    score_orderings,
    segment_name,
    with_recency,
)
from patronage.shop import Shop
from patronage.sources.scratch import materialize

NEW_SEGMENT = "New"


def _compute_running_totals(shop: Shop) -> DataFrame:
    """Compute each person's running totals per purchase month, valid from ``month`` until ``next_month``."""
    order_months = (
        dated_sales(shop)
        .groupBy("order_id", PERSON_ID, month_of("purchased_at").alias("month"))
        .agg(
            F.max("purchased_at").alias("last_purchase"), F.sum("cents").alias("cents")
        )
    )
    # Conflicting rows can place one order in several months; count it only in the earliest.
    is_first_month = F.col("month") == F.min("month").over(
        Window.partitionBy("order_id", PERSON_ID)
    )
    person_months = (
        order_months.withColumn("is_first_month", is_first_month)
        .groupBy(PERSON_ID, "month")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.count_if("is_first_month").alias("new_orders"),
            F.sum("cents").alias("cents"),
        )
    )
    running_window = Window.partitionBy(PERSON_ID).orderBy("month")
    return person_months.select(
        PERSON_ID,
        "month",
        F.lead("month").over(running_window).alias("next_month"),
        "last_purchase",
        F.sum("new_orders").over(running_window).alias("frequency"),
        F.sum("cents").over(running_window).alias("cents"),
    )


def build_monthly_snapshots(
    shop: Shop, scores: Sequence[str] = ALL_SCORES
) -> DataFrame:
    """Compute every buyer's measures, scores and segment at the end of each month that has a purchase.

    Only the months in which a person's totals changed are materialized, shuffled and used to find quartiles. Each
    row is then exploded across the snapshots in its validity range, and a person's snapshots stay in one partition.
    """
    purchase_months = shop.orders.select(
        month_of("order_purchase_timestamp").alias("month")
    ).distinct()
    calendar = nested_literal(
        sorted(row["month"] for row in collect_nested(purchase_months) if row),
        "array<date>",
    )

    def get_snapshot_index(month_col: str) -> Column:
        return (F.array_position(calendar, F.col(month_col)) - 1).cast("int")

    validity_range = {
        "first": get_snapshot_index("month"),
        "last": F.coalesce(get_snapshot_index("next_month"), F.size(calendar)) - 1,
    }
    totals = (
        _compute_running_totals(shop)
        .withColumns(validity_range)
        .drop("month", "next_month")
    )
    # Recency order is independent of the reference date, so use one date for all snapshots and add the offset later.
    totals = materialize(with_recency(totals, as_of=F.get(calendar, 0)))
    tiling = Tiling(
        totals,
        score_orderings(scores),
        QUARTILES,
        groups=(F.col("first"), F.col("last")),
    )

    totals = spread(totals, PERSON_ID, growing_to=sum(tiling.group_sizes))
    exploded = totals.withColumn("snapshot", F.explode(F.sequence("first", "last")))
    month = F.get(calendar, "snapshot")
    recency = F.col("recency_days") + calendar_days_between(
        F.get(calendar, 0), F.add_months(month, 1)
    )
    return tiling.apply(exploded, F.col("snapshot")).select(
        month.alias("snapshot_month"),
        PERSON_ID,
        recency.alias("recency_days"),
        "frequency",
        "cents",
        *scores,
        segment_name().alias(SEGMENT),
    )


def count_segment_transitions(snapshots: DataFrame) -> DataFrame:
    """Count people per segment transition between consecutive snapshots. First-time buyers start from ``New``."""
    # A person has one row in every snapshot from their first onward, so lag() returns the preceding snapshot.
    previous_segment = F.lag(SEGMENT, default=NEW_SEGMENT).over(
        Window.partitionBy(PERSON_ID).orderBy("snapshot_month")
    )
    transitions = (
        snapshots.select(
            "snapshot_month",
            previous_segment.alias("from_segment"),
            F.col(SEGMENT).alias("to_segment"),
        )
        .groupBy("snapshot_month", "from_segment", "to_segment")
        .agg(F.count("*").alias("people"))
    )
    origin_window = Window.partitionBy("snapshot_month", "from_segment")
    return transitions.withColumn(
        "share_of_origin", F.col("people") / F.sum("people").over(origin_window)
    )


def forecast_segment_sizes(transitions: DataFrame, *, months: int = 12) -> DataFrame:
    """Forecast monthly segment sizes with a Markov chain fitted to the output of :func:`count_segment_transitions`."""
    is_latest = F.col("snapshot_month") == F.max("snapshot_month").over(global_window())
    transition_totals = (
        transitions.withColumn("is_latest", is_latest)
        .groupBy("from_segment", "to_segment")
        .agg(
            F.sum("people").alias("people"),
            F.sum(F.when(F.col("is_latest"), F.col("people"))).alias("latest"),
        )
    )
    probability = F.col("people") / F.sum("people").over(
        Window.partitionBy("from_segment")
    )
    transition = F.when(
        F.col("from_segment") != NEW_SEGMENT,
        F.struct("from_segment", "to_segment", "chance"),
    )
    inflows = (
        transition_totals.withColumn("chance", probability)
        .groupBy("to_segment")
        .agg(
            F.zeroifnull(F.sum("latest")).cast("double").alias("size"),
            F.collect_list(transition).alias("transitions"),
        )
    )
    # Aggregate the whole chain into one row, with an entry per segment and per pair of segments.
    markov_chain = inflows.agg(
        F.map_from_entries(F.collect_list(F.struct("to_segment", "size"))).alias(
            "sizes"
        ),
        F.sort_array(F.flatten(F.collect_list("transitions"))).alias("transitions"),
    )
    horizons = markov_chain.withColumn(
        "months_ahead", F.explode(F.sequence(F.lit(0), F.lit(months)))
    )
    sizes = F.aggregate(
        F.array_repeat(F.lit(0), F.col("months_ahead")),
        "sizes",
        lambda acc, _: _apply_transitions(acc),
    )
    return horizons.select(
        F.col("months_ahead").cast("long"),
        F.explode(sizes).alias(SEGMENT, "expected_people"),
    )


def _apply_transitions(sizes: Column) -> Column:
    """Advance a map of segment sizes by one Markov step using the row's ``transitions``."""

    def compute_expected_size(segment: Column, size: Column) -> Column:
        def add_inflow(acc: Column, transition: Column) -> Column:
            return acc + F.when(
                transition.to_segment == segment,
                sizes[transition.from_segment] * transition.chance,
            ).otherwise(0)

        # Treat a segment with no observed outgoing transitions as an absorbing state.
        retained_size = F.when(
            F.array_contains("transitions.from_segment", segment), 0.0
        ).otherwise(size)
        return F.aggregate("transitions", retained_size, add_inflow)

    return F.transform_values(sizes, compute_expected_size)
