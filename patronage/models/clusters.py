"""Cluster customers by recency, frequency and monetary value (RFM), as an alternative to rule-based segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.literals import create_literal_df
from patronage.schemas import PERSON_ID, SEGMENT
from patronage.segments.rfm import with_monetary
from patronage.sources.parquet import replace_table

MEASURES = ("recency_days", "frequency", "monetary")
# Every k-means iteration lowers the cost, so it converges without an iteration limit.
_MAX_ITERATIONS = 2**31 - 1


def cluster_buyers(
    segments: DataFrame,
    output_dir: str,
    *,
    clusters: int = 5,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Assign a k-means ``cluster_id`` to each buyer with no missing values, and save the scaling parameters and centers.

    RFM features are heavy-tailed, so they are log-transformed and standardized before clustering. Training runs until
    no center moves by more than ``tolerance`` standard deviations.
    """
    spark = segments.sparkSession
    buyers = with_monetary(segments).select(PERSON_ID, *MEASURES, SEGMENT).dropna()
    log_features = {name: F.log1p(F.greatest(name, F.lit(0))) for name in MEASURES}
    moments = buyers.agg(
        *(
            F.struct(F.avg(feature), F.stddev_pop(feature))
            for feature in log_features.values()
        )
    ).first()
    scaling = [
        (name, mean, stddev)
        for name, (mean, stddev) in zip(MEASURES, moments)
        if mean is not None
    ]

    centers = []
    predictions = buyers.withColumn("prediction", F.lit(None))
    if scaling:
        scaled_features = [
            (log_features[name] - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in scaling
        ]
        buyer_features = buyers.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        model = KMeans(
            k=clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=tolerance
        ).fit(buyer_features)
        centers = [
            (cluster_id, *center.tolist())
            for cluster_id, center in enumerate(model.clusterCenters())
        ]
        predictions = model.transform(buyer_features)

    center_schema = "cluster_id bigint, " + ", ".join(
        f"{name} double" for name in MEASURES
    )
    scaling_schema = "measure string, log_mean double, log_deviation double"
    replace_table(
        create_literal_df(spark, scaling, scaling_schema),
        f"{output_dir}/cluster_scaling",
    )
    replace_table(
        create_literal_df(spark, centers, center_schema),
        f"{output_dir}/cluster_centers",
    )
    return predictions.select(
        *buyers.columns, F.col("prediction").cast("long").alias("cluster_id")
    )
