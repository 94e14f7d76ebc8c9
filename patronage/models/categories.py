"""Predict a product's category from its listing and package measurements with Gaussian naive Bayes.

The model needs only counts, sums and sums of squares per category, so one aggregation fits all folds at
once. Missing feature values are ignored in both fitting and scoring.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.missing import is_finite
from patronage.schemas import CATEGORY, PRODUCT_MEASURES, UNKNOWN_CATEGORY
from patronage.sources.scratch import materialize

# Prior weight, in products, used to smooth each category towards the catalogue's overall mean and variance.
_PRIOR_PRODUCTS = 0.3
_MIN_VARIANCE = 1e-3
# Breaks ties between equally likely categories in favor of the first by name.
_TIE_BREAK = 1e-9


def _build_product_features(products: DataFrame, folds: int) -> DataFrame:
    """Return one row per product with its ``known_category``, ``fold`` and log-transformed features (``logs``)."""

    def mean_log(name: str) -> Column:
        return F.avg(F.when(is_finite(F.col(name)), F.log(name)))

    features = products.groupBy("product_id").agg(
        F.min(F.nullif(CATEGORY, F.lit(UNKNOWN_CATEGORY))).alias("known_category"),
        F.array(*map(mean_log, PRODUCT_MEASURES)).alias("logs"),
    )
    return features.withColumn("fold", F.pmod(F.xxhash64("product_id"), F.lit(folds)))


def _fit_naive_bayes(features: DataFrame, folds: int) -> DataFrame:
    """Fit a prior and per-feature Gaussians for each fold and category, using labelled products from the other folds."""
    log_value = F.col("log")
    moments = {
        "products": F.lit(1),
        "present": log_value.isNotNull().cast("int"),
        "total": log_value,
        "squares": log_value * log_value,
    }
    sufficient_stats = (
        features.dropna(subset="known_category")
        .select("*", F.posexplode("logs").alias("measure", "log"))
        .groupBy(
            F.col("known_category").alias("category"),
            F.col("fold").alias("own_fold"),
            "measure",
        )
        .agg(*(F.sum(value).alias(name) for name, value in moments.items()))
        .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
        .filter("fold != own_fold")
        .groupBy("fold", "category", "measure")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in moments))
    )

    def smooth_moment(moment: str) -> Column:
        catalogue_window = Window.partitionBy("fold", "measure")
        overall_moment = F.try_divide(
            F.sum(moment).over(catalogue_window),
            F.sum("present").over(catalogue_window),
        )
        return (F.col(moment) + overall_moment * _PRIOR_PRODUCTS) / (
            F.col("present") + _PRIOR_PRODUCTS
        )

    mean = smooth_moment("total")
    gaussians = sufficient_stats.withColumns(
        {
            "mean": mean,
            "variance": smooth_moment("squares") - mean * mean + _MIN_VARIANCE,
        }
    )
    gaussian = F.struct(
        "measure", "mean", "variance", F.log("variance").alias("log_variance")
    )
    models = gaussians.groupBy("fold", "category").agg(
        F.log(F.max("products")).alias("log_prior"),
        F.sort_array(F.collect_list(gaussian)).alias("curves"),
    )
    return models.withColumn(
        "choice", F.row_number().over(Window.partitionBy("fold").orderBy("category"))
    )


def _log_likelihood() -> Column:
    score = F.col("log_prior") - F.col("choice") * _TIE_BREAK
    for index in range(len(PRODUCT_MEASURES)):
        gaussian = F.col("curves")[index]
        deviation = F.col("logs")[index] - gaussian["mean"]
        score -= (
            F.coalesce(
                deviation * deviation / gaussian["variance"] + gaussian["log_variance"],
                F.lit(0),
            )
            / 2
        )
    return score


def impute_categories(products: DataFrame, *, folds: int = 10) -> DataFrame:
    """Return each product's known category, if any, and its out-of-fold predicted category."""
    features = materialize(_build_product_features(products, folds))
    # Safe to broadcast: there is one row per fold and lookup category, regardless of catalogue size.
    models = F.broadcast(materialize(_fit_naive_bayes(features, folds)))
    predictions = (
        features.join(models, "fold", "left")
        .groupBy("product_id", "known_category", "fold")
        .agg(F.max_by("choice", _log_likelihood()).alias("choice"))
    )
    return predictions.join(models, ["fold", "choice"], "left").select(
        "product_id", "known_category", F.col("category").alias("predicted_category")
    )
