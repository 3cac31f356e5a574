"""Customer segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.money import from_cents
from paylake.gold.measures import aggregate_measures
from paylake.sources import scratch


def segment_customers(
    payments: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster paying customers by payment count, total amount and failure rate.

    Counts and amounts are log-transformed, and all three features are scaled to unit variance.
    """
    profiles_df = scratch.spill(
        aggregate_measures(payments, "customer_id").select(
            "customer_id",
            F.col("payments").alias("total_txns"),
            from_cents("cents").alias("total_amount_aud"),
            (F.col("failed") / F.col("payments")).alias("failure_share"),
        )
    )
    features = [
        F.log("total_txns"),
        F.log1p("total_amount_aud"),
        F.col("failure_share"),
    ]
    customer_count, *stddevs = profiles_df.agg(
        F.count("*"), *map(F.stddev_pop, features)
    ).first()
    if not customer_count:
        return profiles_df.withColumn("segment", F.lit(0))
    scaled_features = [
        col / stddev if stddev else F.lit(0.0) for col, stddev in zip(features, stddevs)
    ]
    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
