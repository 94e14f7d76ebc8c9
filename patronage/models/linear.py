"""The generalized linear models behind the churn, propensity, value and uplift predictions."""

from collections.abc import Sequence
from typing import Literal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.literals import create_literal_df
from patronage.operators.groups import union_all
from patronage.sources.scratch import drop_materialized, materialize_and_measure

# Categorical features are hashed into this many buckets, so unseen and dirty values need no vocabulary.
_NUM_HASH_FEATURES = 256
# L2 penalty, divided by the training row count. It regularizes rare feature values and weakens as the data grows.
_PENALTY = 5.0
# One low-weight pseudo-observation per outcome keeps the fit defined when the data is empty or the label is constant.
_PRIOR = ((0.0, 0.01), (1.0, 0.01))


def fit_and_save(
    examples: DataFrame,
    path: str,
    *,
    label: str,
    numbers: Sequence[str],
    texts: Sequence[str] = (),
    family: Literal["binomial", "poisson"] = "binomial",
    offset: str | None = None,
    max_passes: int = 100,
) -> PipelineModel:
    """Fit a model, save it to ``path`` and return the reloaded model, which adds a ``prediction`` column.

    ``numbers`` and ``texts`` name the numeric and categorical features. Iteratively reweighted least squares needs
    only a few iterations, each of which aggregates one small matrix. Raises ``RuntimeError`` if the fit has not
    converged after ``max_passes`` iterations.
    """
    input_cols = [*numbers, *texts, *([offset] if offset else [])]
    weighted = examples.select(
        F.col(label).cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
        *input_cols,
    )
    prior = create_literal_df(
        examples.sparkSession, _PRIOR, "label double, weight double"
    )
    training, metrics = materialize_and_measure(
        union_all([weighted, prior]).fillna(0), examples=F.count("*")
    )

    hash_stages = (
        [
            FeatureHasher(
                inputCols=list(texts),
                outputCol="hashed",
                numFeatures=_NUM_HASH_FEATURES,
            )
        ]
        if texts
        else []
    )
    assembler = VectorAssembler(
        inputCols=[*numbers, *(["hashed"] if texts else [])], outputCol="assembled"
    )
    # Spark does not regularize constant features, such as empty hash buckets, so they make the matrix singular. Each
    # iteration is then solved only approximately, and on large datasets the coefficients of rare values never converge.
    selector = VarianceThresholdSelector(featuresCol="assembled", outputCol="features")
    regression = GeneralizedLinearRegression(
        family=family,
        weightCol="weight",
        regParam=_PENALTY / metrics["examples"],
        tol=1e-3,
        maxIter=max_passes,
    )
    if offset:
        regression.setOffsetCol(offset)
    model = Pipeline(stages=[*hash_stages, assembler, selector, regression]).fit(
        training
    )
    if model.stages[-1].summary.numIterations >= max_passes:
        raise RuntimeError(
            f"The model of {label} has not converged in {max_passes} passes"
        )
    model.write().overwrite().save(path)
    drop_materialized(training)
    return PipelineModel.load(path)
