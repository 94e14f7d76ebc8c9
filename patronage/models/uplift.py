"""Uplift model for the incremental effect of a win-back campaign on conversion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.models.linear import fit_and_save
from patronage.schemas import PERSON_ID
from patronage.sources.scratch import materialize


def _build_features(contacted: Column) -> dict[str, Column]:
    covariates = {
        "log_recency": F.log1p(F.zeroifnull("recency_days")),
        "one_over_orders": 1 / F.greatest("frequency", F.lit(1)),
        "log_spend": F.log1p(F.greatest("cents", F.lit(0))),
    }
    treatment = contacted.cast("double")
    interactions = {
        f"contacted_{name}": treatment * covariate
        for name, covariate in covariates.items()
    }
    return {"contacted": treatment, **covariates, **interactions}


def estimate_uplift(outcomes: DataFrame, model_path: str) -> DataFrame:
    """Predict each customer's conversion probability with and without contact, and the difference as ``uplift``.

    ``outcomes`` holds RFM metrics, the randomized ``campaign_group`` and ``converted``. A single logistic model with
    treatment-covariate interactions is scored under both treatment and control (Lo, "The true lift model", 2002).
    """
    outcomes = materialize(outcomes)
    features = _build_features(F.col("campaign_group") == "contact")
    model = fit_and_save(
        outcomes.withColumns(features),
        model_path,
        label="converted",
        numbers=list(features),
    )

    scored = outcomes
    for output_col, contacted in (
        ("contact_probability", True),
        ("control_probability", False),
    ):
        predictions = model.transform(
            scored.withColumns(_build_features(F.lit(contacted)))
        )
        scored = predictions.select(
            *scored.columns, F.col("prediction").alias(output_col)
        )
    return scored.select(
        PERSON_ID,
        "campaign_group",
        "converted",
        "contact_probability",
        "control_probability",
        (F.col("contact_probability") - F.col("control_probability")).alias("uplift"),
    )
