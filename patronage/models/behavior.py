"""Predict customer churn and future spend from order history.

Both models predict a period of ``horizon`` days. They are trained on features and labels from one horizon earlier,
which prevents leakage from the prediction period. With ``backtest``, the period covers the last days of the data and
actual outcomes are included. Otherwise, the period starts where the data ends and the actual outcomes are null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.cohorts.orders import get_purchase_days
from patronage.functions.literals import collect_as_literal
from patronage.functions.money import to_amount
from patronage.functions.times import day_of, calendar_days_between
from patronage.models.linear import fit_and_save
from patronage.sales import dated_sales
from patronage.schemas import PERSON_ID
from patronage.shop import Shop
from patronage.sources.scratch import materialize

HORIZON_DAYS = 180

# An order's weight in a customer's activity score decays by a factor of e over this many days.
_ACTIVITY_DECAY_DAYS = 180
# Baseline activity added for every customer, however long they have been inactive.
_BASE_ACTIVITY = 0.02
# Prior weight, in orders, used to shrink a customer's mean order value towards the mean across customers.
_TYPICAL_ORDERS = 3

_FEATURES = (
    "log_recency",
    "root_recency",
    "log_tenure",
    "one_over_orders",
    "lull",
    "is_active",
)


def _materialize_with_age(daily_orders: DataFrame) -> DataFrame:
    """Materialize rows per customer and ``day``, and add their ``age`` in days, which is 1 on the latest day."""
    materialized = materialize(daily_orders)
    return materialized.withColumn(
        "age",
        calendar_days_between("day", collect_as_literal(materialized.agg(F.max("day"))))
        + 1,
    )


def _build_features_as_of(
    daily_orders: DataFrame, days_ago: int, horizon: int, *sum_cols: str
) -> DataFrame:
    """Build each customer's features as of ``days_ago``, with ``past_`` and ``next_`` totals of ``sum_cols``."""
    age = F.col("age") - days_ago
    is_past = age > 0
    is_next = age.between(1 - horizon, 0)

    def sum_if(value: Column, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, value)))

    customer_stats = daily_orders.groupBy(PERSON_ID).agg(
        F.min(F.when(is_past, age)).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        sum_if(F.col("orders") * F.exp(-age / _ACTIVITY_DECAY_DAYS), is_past).alias(
            "activity"
        ),
        *(sum_if(F.col(name), is_past).alias(f"past_{name}") for name in sum_cols),
        *(sum_if(F.col(name), is_next).alias(f"next_{name}") for name in sum_cols),
    )
    # Order-count features saturate so that a single high-volume trade account cannot skew the fit.
    return customer_stats.dropna(subset="recency_days").withColumns(
        {
            "log_recency": F.log("recency_days"),
            "root_recency": F.sqrt("recency_days"),
            "log_tenure": F.log("tenure_days"),
            "one_over_orders": 1 / F.col("past_orders"),
            "lull": F.col("recency_days") / F.col("tenure_days"),
            "is_active": F.col("activity") / (F.col("activity") + 3),
            "log_activity": F.log(F.col("activity") + _BASE_ACTIVITY),
        }
    )


def churn_risk(
    shop: Shop, model_path: str, *, horizon: int = HORIZON_DAYS, backtest: bool = True
) -> DataFrame:
    """Predict each existing customer's probability of not ordering in the period, with the actual ``churned`` label."""
    holdout_days = horizon if backtest else 0
    daily_orders = _materialize_with_age(
        get_purchase_days(shop).select(PERSON_ID, "day", "orders")
    )
    training_set, scoring_set = (
        _build_features_as_of(daily_orders, days_ago, horizon, "orders").withColumn(
            "churned", F.col("next_orders") == 0
        )
        for days_ago in (holdout_days + horizon, holdout_days)
    )
    model = fit_and_save(training_set, model_path, label="churned", numbers=_FEATURES)
    return model.transform(scoring_set).select(
        PERSON_ID,
        F.col("past_orders").alias("prior_orders"),
        "recency_days",
        F.when(F.lit(backtest), F.col("churned")).alias("churned"),
        F.col("prediction").alias("churn_probability"),
    )


def predicted_value(
    shop: Shop,
    model_path: str,
    *,
    horizon: int = HORIZON_DAYS,
    backtest: bool = True,
    ordinary_share: float = 0.999,
) -> DataFrame:
    """Predict each existing customer's spend in the period, alongside their past and actual spend.

    A Poisson regression predicts the order count, using recent activity as the exposure. The count is multiplied by
    the customer's mean order value, shrunk towards the mean across customers when they have few orders. Order values
    are first capped at the ``ordinary_share`` quantile to limit outliers; a value of 1 disables the cap.
    """
    holdout_days = horizon if backtest else 0
    grouped_sales = dated_sales(shop).groupBy(
        PERSON_ID, day_of("purchased_at").alias("day")
    )
    daily_orders = _materialize_with_age(
        grouped_sales.agg(F.count("*").alias("orders"), F.sum("cents").alias("cents"))
    )
    training_set = _build_features_as_of(
        daily_orders, holdout_days + horizon, horizon, "orders"
    )
    model = fit_and_save(
        training_set,
        model_path,
        label="next_orders",
        numbers=_FEATURES,
        family="poisson",
        offset="log_activity",
    )

    past_values = daily_orders.filter(F.col("age") > holdout_days).selectExpr(
        "double(cents) / orders AS value"
    )
    order_value_cap = past_values.agg(
        F.percentile_approx("value", ordinary_share)
    ).scalar()
    daily_orders = daily_orders.withColumn(
        "ordinary_cents",
        F.least(F.zeroifnull("cents"), F.col("orders") * order_value_cap),
    )
    scoring_set = materialize(
        _build_features_as_of(
            daily_orders, holdout_days, horizon, "orders", "cents", "ordinary_cents"
        )
    )
    capped_spend = F.greatest("past_ordinary_cents", F.lit(0))
    prior_mean = scoring_set.agg(F.avg(capped_spend / F.col("past_orders"))).scalar()
    order_cents = (capped_spend + prior_mean * _TYPICAL_ORDERS) / (
        F.col("past_orders") + _TYPICAL_ORDERS
    )
    return model.transform(scoring_set).select(
        PERSON_ID,
        to_amount("past_cents").alias("past_spend"),
        F.when(F.lit(backtest), to_amount("next_cents")).alias("actual_spend"),
        to_amount(F.col("prediction") * order_cents).alias("predicted_spend"),
    )
