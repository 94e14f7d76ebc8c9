"""Campaign lift measurement against a holdout control group.

Groups are never sampled here. They come from an *assignment*: a stored table with each customer's ``campaign``,
``campaign_group`` and ``contacted_at``, which for the control group is when the message would have been sent.
"""

from datetime import timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.changes.feeds import filter_new_purchases
from patronage.cohorts.orders import get_known_account_owners
from patronage.functions.literals import collect_as_literal
from patronage.functions.times import interval
from patronage.operators.joins import salted_join
from patronage.schemas import ACCOUNT_ID, PERSON_ID, SEGMENT
from patronage.segments.rfm import segment_buyers
from patronage.shop import Shop
from patronage.sources.parquet import read_feed
from patronage.sources.scratch import materialize

_CAMPAIGN_GROUPS = ("contact", "control")
_ASSIGNMENT_COLUMNS = ("campaign", "campaign_group", "contacted_at")
CONVERSION_WINDOW = timedelta(days=30)


def build_assignment_from_log(contacts: DataFrame) -> DataFrame:
    """The assignment in a log of messages. A person counts from their first one, unless they stand in both groups."""
    cleaned = contacts.withColumns(
        {name: F.lower(F.trim(name)) for name in ("campaign", "campaign_group")}
    )
    grouped = (
        cleaned.filter(F.col("campaign_group").isin(*_CAMPAIGN_GROUPS))
        .dropna(subset=PERSON_ID)
        .groupBy("campaign", PERSON_ID)
    )
    unique_group = F.when(
        F.min("campaign_group") == F.max("campaign_group"), F.min("campaign_group")
    )
    return grouped.agg(
        unique_group.alias("campaign_group"),
        F.min("contacted_at").alias("contacted_at"),
    ).dropna()


def build_assignment_from_holdout(
    stored_holdout: DataFrame, campaign: str, start: str
) -> DataFrame:
    """Build an assignment from a stored holdout split, for a campaign sent to all contacts at ``start``."""
    return stored_holdout.withColumns(
        {
            "campaign": F.lit(campaign),
            "contacted_at": F.lit(start).cast("timestamp_ntz"),
        }
    )


def with_pre_campaign_history(assignment: DataFrame, shop: Shop) -> DataFrame:
    """Add each assigned customer's RFM metrics and segment, based on orders placed before the first message.

    Later orders are the outcome and are excluded to prevent leakage. If the assignment already has a segment column,
    it is preserved along with all rows; otherwise customers with no prior purchases are dropped.
    """
    is_post_start = F.col("order_purchase_timestamp") >= collect_as_literal(
        assignment.agg(F.min("contacted_at").alias("start"))
    )
    buyers = segment_buyers(
        shop.replacing(orders=shop.orders.filter(~is_post_start.eqNullSafe(True)))
    )
    if SEGMENT in assignment.columns:
        return assignment.select(PERSON_ID, SEGMENT, *_ASSIGNMENT_COLUMNS).join(
            buyers.drop(SEGMENT), PERSON_ID, "left"
        )
    return assignment.join(buyers, PERSON_ID)


def with_conversions(
    assignment: DataFrame,
    shop: Shop,
    order_changes: DataFrame,
    window: timedelta = CONVERSION_WINDOW,
) -> DataFrame:
    """Add ``converted``: whether the customer ordered from any account within ``window`` after ``contacted_at``."""
    keys = ["campaign", PERSON_ID]
    start = F.col("contacted_at")
    ordered_at = F.col("changed_at")
    accounts = assignment.select(*keys, start).join(
        get_known_account_owners(shop), PERSON_ID
    )
    purchases = salted_join(filter_new_purchases(order_changes), accounts, ACCOUNT_ID)
    buyers = (
        purchases.filter(
            (start <= ordered_at) & (ordered_at < start + interval(window))
        )
        .select(*keys)
        .distinct()
    )
    return assignment.join(
        buyers.withColumn("converted", F.lit(True)), keys, "left"
    ).fillna({"converted": False})


def compute_campaign_outcomes(
    spark: SparkSession,
    data_dir: str,
    assignment: DataFrame | None = None,
    window: timedelta = CONVERSION_WINDOW,
) -> DataFrame:
    """The people of an assignment, or else of the folder's log of messages, with their history and their outcome."""
    shop = Shop.from_raw(spark, data_dir)
    if assignment is None:
        assignment = materialize(
            build_assignment_from_log(read_feed(spark, data_dir, "campaign_contacts"))
        )
    customers = with_pre_campaign_history(assignment, shop)
    return with_conversions(
        customers, shop, read_feed(spark, data_dir, "order_changes"), window
    )


def compute_lift_by_segment(
    outcomes: DataFrame, *, confidence: float = 0.95
) -> DataFrame:
    """Compute lift (contact minus control conversion rate) and its confidence interval per campaign and segment.

    Many customers reorder organically, so a campaign's return depends on this incremental rate rather than on the
    contact group's raw conversion rate. Lift is null if either group is empty. The interval adds one success and one
    failure to each group to maintain coverage for small samples (Agresti and Caffo, 2000).
    """
    counts = []
    for group in _CAMPAIGN_GROUPS:
        is_member = F.col("campaign_group") == group
        counts.append(F.count_if(is_member).alias(f"{group}_people"))
        counts.append(
            F.count_if(is_member & F.col("converted")).alias(f"{group}_converted")
        )

    def rate(group: str, pseudocount: int = 0) -> Column:
        return F.try_divide(
            F.col(f"{group}_converted") + pseudocount,
            F.col(f"{group}_people") + 2 * pseudocount,
        )

    lift = rate("contact") - rate("control")
    center = F.when(lift.isNotNull(), rate("contact", 1) - rate("control", 1))
    variance = sum(
        rate(group, 1) * (1 - rate(group, 1)) / (F.col(f"{group}_people") + 2)
        for group in _CAMPAIGN_GROUPS
    )
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * F.sqrt(variance)
    totals = outcomes.groupBy("campaign", SEGMENT).agg(*counts)
    return totals.withColumns(
        {"lift": lift, "lift_low": center - margin, "lift_high": center + margin}
    )
