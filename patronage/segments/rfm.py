"""Score buyers by recency, frequency and monetary value (RFM), and assign marketing segments.

Buyer DataFrames hold spend as exact ``cents``; :func:`with_monetary` converts it to an amount for display.
Guests have a null person ID and are grouped together as one buyer.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.literals import nested_literal
from patronage.functions.money import to_amount
from patronage.functions.times import day_of, calendar_days_between
from patronage.operators.key_ranges import ascending, descending
from patronage.operators.tiles import with_tiles
from patronage.sales import sales
from patronage.schemas import DELIVERED, PERSON_ID, SEGMENT
from patronage.shop import Shop
from patronage.sources.scratch import materialize_and_measure

QUARTILES = 4
SCORED_MEASURES = {
    "r_score": "recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}
ALL_SCORES = tuple(SCORED_MEASURES)
# Segment assignment does not depend on spend, so jobs that need only the segment skip the monetary score.
SEGMENT_SCORES = ("r_score", "f_score")


class SegmentRule(NamedTuple):
    """A segment and the recency and frequency scores that map to it."""

    name: str
    r_scores: Sequence[int]
    f_scores: Sequence[int]


# Marketing segment rules. The first matching rule applies.
SEGMENT_RULES = (
    SegmentRule("Champions", r_scores=(3, 4), f_scores=(3, 4)),
    SegmentRule("Potential Loyalists", r_scores=(3, 4), f_scores=(1, 2)),
    SegmentRule("At Risk", r_scores=(1, 2), f_scores=(3, 4)),
    SegmentRule("Needs Attention", r_scores=(2,), f_scores=(1, 2)),
    SegmentRule("Hibernating", r_scores=(1,), f_scores=(1, 2)),
)
FALLBACK_SEGMENT = "Other"


def analysis_date(orders: DataFrame) -> DataFrame:
    """Return one row with the reference date for recency: the day after the latest purchase of any status."""
    return orders.agg(
        F.date_add(day_of(F.max("order_purchase_timestamp")), 1).alias("analysis_date")
    )


def buyer_totals(shop: Shop, *, status: str = DELIVERED) -> DataFrame:
    """Aggregate ``last_purchase``, ``frequency`` and ``cents`` for each buyer with a delivered order line."""
    sales_df = (
        shop.ledger.sales()
        if status == DELIVERED and shop.ledger
        else sales(shop, status=status)
    )
    return sales_df.groupBy(PERSON_ID).agg(
        F.max("last_purchase").alias("last_purchase"),
        F.count("*").alias("frequency"),
        F.sum("cents").alias("cents"),
    )


def with_recency(totals: DataFrame, as_of: Column) -> DataFrame:
    """Replace ``last_purchase`` with ``recency_days``, the calendar days from that purchase to ``as_of``."""
    recency = totals.withColumn(
        "last_purchase", calendar_days_between("last_purchase", as_of)
    )
    return recency.withColumnRenamed("last_purchase", "recency_days")


def compute_buyer_measures(shop: Shop, *, status: str = DELIVERED) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``cents`` for each buyer."""
    return with_recency(
        buyer_totals(shop, status=status), analysis_date(shop.orders).scalar()
    )


def score_orderings(
    scores: Sequence[str] = ALL_SCORES, *, recent_is_high: bool = False
) -> dict[str, list[Column]]:
    """Return the sort keys for each score: its measure, then the person ID as a tie-breaker.

    Every measure is ranked ascending, so by default the *most recent* buyers get ``r_score`` 1 and Champions
    come from the less recent half. Existing reports depend on this; ``recent_is_high`` reverses the recency order.
    """
    sort_keys = {
        "r_score": (
            descending("recency_days", nulls_first=True)
            if recent_is_high
            else ascending("recency_days")
        ),
        "f_score": ascending("frequency"),
        "m_score": ascending("cents"),
    }
    return {score: sort_keys[score] + ascending(PERSON_ID) for score in scores}


def with_scores(
    measures: DataFrame,
    scores: Sequence[str] = ALL_SCORES,
    *,
    recent_is_high: bool = False,
    tiles: int = QUARTILES,
) -> DataFrame:
    """Add an ntile score for each of the :func:`score_orderings` to a materialized DataFrame of buyers."""
    return with_tiles(
        measures, score_orderings(scores, recent_is_high=recent_is_high), tiles
    )


def segment_name(rules: Sequence[SegmentRule] = SEGMENT_RULES) -> Column:
    """Map a row's ``r_score`` and ``f_score`` to its segment using a lookup table of all score pairs."""

    def match_segment(r_score: int, f_score: int) -> str | None:
        return next(
            (
                rule.name
                for rule in rules
                if r_score in rule.r_scores and f_score in rule.f_scores
            ),
            None,
        )

    scores = range(
        1 + max(score for rule in rules for score in (*rule.r_scores, *rule.f_scores))
    )
    lookup = nested_literal(
        [[match_segment(r, f) for f in scores] for r in scores], "array<array<string>>"
    )
    r_score, f_score = (F.col(score).cast("int") for score in SEGMENT_SCORES)
    return F.coalesce(F.get(F.get(lookup, r_score), f_score), F.lit(FALLBACK_SEGMENT))


def segment_buyers(
    shop: Shop,
    scores: Sequence[str] = SEGMENT_SCORES,
    *,
    recent_is_high: bool = False,
    tiles: int = QUARTILES,
    rules: Sequence[SegmentRule] = SEGMENT_RULES,
    status: str = DELIVERED,
) -> DataFrame:
    """Return each buyer's measures, scores and ``rfm_segment``.

    The measures are materialized eagerly, so the result is a plain scan that is cheap to reuse.
    """
    measures, stats = materialize_and_measure(
        compute_buyer_measures(shop, status=status), size=F.count("*")
    )
    scored = with_tiles(
        measures, score_orderings(scores, recent_is_high=recent_is_high), tiles, **stats
    )
    return scored.withColumn(SEGMENT, segment_name(rules))


def rescore_recent_high(segments: DataFrame) -> DataFrame:
    """Reassign segments with recent buyers scoring high, keeping the original segment in ``default_segment``."""
    rescored = with_scores(segments, ["r_score"], recent_is_high=True)
    return rescored.withColumns(
        {SEGMENT: segment_name(), "default_segment": F.col(SEGMENT)}
    )


def get_segment_members(segments: DataFrame, *segment_names: str) -> DataFrame:
    """Return the members of the given segments (all by default), excluding guests, who cannot be contacted."""
    people = segments.filter(F.col(PERSON_ID).isNotNull())
    return (
        people.filter(F.col(SEGMENT).isin(*segment_names)) if segment_names else people
    )


def with_segment(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Add each person's segment with an inner join on person ID, dropping unmatched rows."""
    return df.join(segments.select(PERSON_ID, SEGMENT), PERSON_ID)


def with_monetary(buyers: DataFrame) -> DataFrame:
    """Replace ``cents`` with the currency amount ``monetary``."""
    return buyers.withColumn("cents", to_amount("cents")).withColumnRenamed(
        "cents", "monetary"
    )


def build_segment_listing(segments: DataFrame) -> DataFrame:
    """Format segmented buyers for publishing, with spend as a currency amount and the highest scores first."""
    return with_monetary(segments).orderBy(
        F.desc("r_score"), F.desc("f_score"), PERSON_ID
    )


def rescore_listing(listing: DataFrame, *, recent_is_high: bool) -> DataFrame:
    """Recompute ``r_score`` and the segment for the stored output of :func:`build_segment_listing`.

    The measures and the other scores do not depend on ``recent_is_high``.
    """
    rescored = with_scores(listing, ["r_score"], recent_is_high=recent_is_high)
    return rescored.withColumn(SEGMENT, segment_name()).orderBy(
        F.desc("r_score"), F.desc("f_score"), PERSON_ID
    )


def compute_score_bands(segments: DataFrame) -> DataFrame:
    """Compute the value range for each score of each measure.

    Tiles are split by row count, so equal values can get different scores. ``tied_people`` counts people whose value
    also occurs under another score. When most people have only one order, it shows how uninformative ``f_score`` is.
    """
    entries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(score).alias("score"),
            F.col(measure).alias("value"),
        )
        for score, measure in SCORED_MEASURES.items()
    ]
    value_counts = (
        with_monetary(segments)
        .select(F.inline(F.array(*entries)))
        .groupBy("measure", "value", "score")
        .count()
    )
    is_tied = F.count("*").over(Window.partitionBy("measure", "value")) > 1
    return (
        value_counts.withColumn("is_tied", is_tied)
        .groupBy("measure", "score")
        .agg(
            F.sum("count").alias("people"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum(F.when(F.col("is_tied"), F.col("count")).otherwise(0)).alias(
                "tied_people"
            ),
        )
    )
