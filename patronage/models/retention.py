"""Forecasts for the future cells of the retention matrix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.cohorts.retention import COHORT_CELL_KEYS, fill_inactive_cells
from patronage.operators.groups import global_window

# Weight of the fitted curve at each cohort age, as an equivalent number of observed customers.
_CURVE_WEIGHT = 2000


def _estimate_rates_by_age(cells: DataFrame) -> DataFrame:
    """Estimate the pooled retention ``rate`` by cohort age, smoothing small samples towards a fitted decay curve."""

    def sum_observed(column: str) -> Column:
        return F.sum(F.when(F.col("ahead") <= 0, F.col(column)).otherwise(0))

    totals_by_age = cells.groupBy("cohort_index").agg(
        sum_observed("active_customers").alias("active"),
        sum_observed("total_customers").alias("exposed"),
    )

    # Weighted least squares of log(rate) on sqrt(age). A 0.5 pseudocount keeps ages with no activity in the fit.
    weight = F.when(F.col("exposed") > 0, F.col("active") + 0.5)
    sqrt_age = F.sqrt("cohort_index")
    log_rate = F.log(weight / (F.col("exposed") + 1))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(global_window()) / F.sum(weight).over(
            global_window()
        )

    covariance = weighted_mean(sqrt_age * log_rate) - weighted_mean(
        sqrt_age
    ) * weighted_mean(log_rate)
    slope = F.least(
        F.try_divide(
            covariance, weighted_mean(sqrt_age**2) - weighted_mean(sqrt_age) ** 2
        ),
        F.lit(0.0),
    )
    curve = F.least(
        F.zeroifnull(
            F.exp(
                weighted_mean(log_rate) + slope * (sqrt_age - weighted_mean(sqrt_age))
            )
        ),
        F.lit(1.0),
    )
    rate = (F.col("active") + curve * _CURVE_WEIGHT) / (
        F.col("exposed") + _CURVE_WEIGHT
    )
    return totals_by_age.select("cohort_index", rate.alias("rate"))


def forecast_retention(
    retention: DataFrame, *, held_out: int = 3, months: int = 12
) -> DataFrame:
    """Forecast each cohort's active customers for ``months`` months from a materialized cohort retention table.

    The forecast starts ``held_out`` months before the data ends. Those months are excluded from the fit and report
    ``actual_customers`` for evaluation.
    """
    cells = fill_inactive_cells(retention, months_ahead=months - held_out)
    # Exclude cohorts that began in the holdout period, since they are unknown when the forecast starts.
    cells = cells.withColumn("ahead", F.col("months_ahead") + held_out).filter(
        "cohort_index >= ahead"
    )
    return (
        cells.filter("ahead > 0")
        .join(_estimate_rates_by_age(cells), "cohort_index")
        .select(
            *COHORT_CELL_KEYS,
            "total_customers",
            F.when(F.col("ahead") <= held_out, F.col("active_customers")).alias(
                "actual_customers"
            ),
            (F.col("rate") * F.col("total_customers")).alias("predicted_customers"),
        )
    )
