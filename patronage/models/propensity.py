"""Second-order propensity for new customers, predicted from their first order alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.cohorts.orders import get_first_orders, purchases
from patronage.functions.money import to_cents
from patronage.functions.times import calendar_days_between
from patronage.models.linear import fit_and_save
from patronage.operators.joins import salted_join
from patronage.sales import get_account_owners
from patronage.schemas import ACCOUNT_ID, CATEGORY, PERSON_ID
from patronage.shop import Shop
from patronage.sources.scratch import materialize

_NUMERIC_FEATURES = (
    "has_lines",
    "one_over_lines",
    "is_mixed",
    "log_price",
    "freight_share",
)
_CATEGORICAL_FEATURES = ("main_category", "state")


def _with_first_order_features(first_orders: DataFrame, shop: Shop) -> DataFrame:
    """Add the features known when each first order was placed: line item aggregates, main category and state."""
    price, freight = (
        F.greatest(to_cents(F.col(name)), F.lit(0.0))
        for name in ("price", "freight_value")
    )
    categories = materialize(
        shop.products.groupBy("product_id").agg(F.min(CATEGORY).alias(CATEGORY))
    )
    item_features = (
        salted_join(
            shop.order_items,
            categories,
            "product_id",
            "left",
            hot=shop.hot_keys("order_items"),
        )
        .groupBy(F.col("order_id").alias("first_order_id"))
        .agg(
            F.lit(1).alias("has_lines"),
            (1 / F.count("*")).alias("one_over_lines"),
            (F.min("product_id") != F.max("product_id")).cast("int").alias("is_mixed"),
            F.log1p(F.sum(price)).alias("log_price"),
            F.try_divide(F.sum(freight), F.sum(price + freight)).alias("freight_share"),
            F.max(F.struct(price, CATEGORY))[CATEGORY].alias("main_category"),
        )
    )
    states = (
        salted_join(
            shop.orders,
            get_account_owners(shop, "customer_state"),
            ACCOUNT_ID,
            hot=shop.hot_keys("orders"),
        )
        .groupBy(PERSON_ID, F.col("order_id").alias("first_order_id"))
        .agg(F.min("customer_state").alias("state"))
    )
    features = first_orders.join(states, [PERSON_ID, "first_order_id"], "left").join(
        item_features, "first_order_id", "left"
    )
    return features.fillna(0, list(_NUMERIC_FEATURES))


def second_order_propensity(
    shop: Shop,
    model_path: str,
    *,
    within_days: int = 90,
    scored_days: int = 180,
    backtest: bool = True
) -> DataFrame:
    """Predict the probability of a second order ``within_days`` for the latest ``scored_days`` of new customers.

    With ``backtest``, score the latest customers whose outcome is known; otherwise ``returned`` reflects only orders
    placed so far. The model trains on earlier customers whose outcome was known when the scoring window started.
    """
    orders = materialize(purchases(shop))
    first_orders = get_first_orders(orders).withColumns(
        {
            "age": calendar_days_between(
                "first_purchase", orders.agg(F.max("purchased_at")).scalar()
            ),
            "returned": (
                calendar_days_between("first_purchase", "second_purchase")
                <= within_days
            ).eqNullSafe(True),
        }
    )
    features = materialize(_with_first_order_features(first_orders, shop))
    min_age_days = within_days if backtest else 0
    training = features.filter(F.col("age") >= min_age_days + scored_days + within_days)
    scoring = features.filter(
        F.col("age").between(min_age_days, min_age_days + scored_days - 1)
    )
    model = fit_and_save(
        training,
        model_path,
        label="returned",
        numbers=_NUMERIC_FEATURES,
        texts=_CATEGORICAL_FEATURES,
    )
    return model.transform(scoring).select(
        PERSON_ID,
        "first_order_id",
        "returned",
        F.col("prediction").alias("return_probability"),
    )
