"""Approximate quantiles: reusable score thresholds and the distribution of order values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.money import to_amount
from patronage.functions.times import month_of
from patronage.sales import dated_sales
from patronage.schemas import PERSON_ID, SEGMENT
from patronage.segments.rfm import SCORED_MEASURES, with_segment
from patronage.shop import Shop

# Each quantile is an actual input value, with a relative rank error of at most 1 / ACCURACY.
ACCURACY = 2000

ORDER_VALUE_QUANTILES = {"p25": 0.25, "p50": 0.50, "p75": 0.75, "p95": 0.95}


def estimate_quartile_thresholds(buyers: DataFrame) -> DataFrame:
    """Estimate the upper bounds of quartiles 1-3, as nine rows of ``measure``, ``quartile`` and ``threshold``."""
    measures = list(SCORED_MEASURES.values())
    quartiles = buyers.agg(
        *(
            F.percentile_approx(
                F.col(name).cast("double"), [0.25, 0.5, 0.75], ACCURACY
            ).alias(name)
            for name in measures
        )
    )
    thresholds = quartiles.unpivot([], measures, "measure", "thresholds").select(
        "measure", F.posexplode("thresholds").alias("quartile", "threshold")
    )
    return thresholds.withColumn("quartile", F.col("quartile") + 1)


def score_by_thresholds(buyers: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Score buyers against stored output of :func:`estimate_quartile_thresholds`, so equal values get equal scores."""
    threshold_rows = thresholds.collect()

    def compute_score(measure: str) -> Column:
        exceeded_flags = (
            (F.col(measure) > row.threshold).cast("long")
            for row in threshold_rows
            if row.measure == measure
        )
        return F.when(
            F.col(measure).isNotNull(), sum(exceeded_flags, F.lit(1).cast("long"))
        )

    return buyers.withColumns(
        {name: compute_score(measure) for name, measure in SCORED_MEASURES.items()}
    )


def estimate_order_value_quantiles(shop: Shop, segments: DataFrame) -> DataFrame:
    """Compute the exact range and approximate percentiles of order value per segment and month."""
    orders = (
        dated_sales(shop)
        .dropna(subset="cents")
        .groupBy("order_id", PERSON_ID)
        .agg(
            month_of(F.min("purchased_at")).alias("purchase_month"),
            to_amount(F.sum("cents")).alias("value"),
        )
    )
    quantiles = F.percentile_approx(
        "value", list(ORDER_VALUE_QUANTILES.values()), ACCURACY
    )
    return (
        with_segment(orders, segments)
        .groupBy(SEGMENT, "purchase_month")
        .agg(
            F.count("*").alias("total_orders"),
            F.min("value").alias("min_value"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(ORDER_VALUE_QUANTILES)
            ),
            F.max("value").alias("max_value"),
        )
    )
