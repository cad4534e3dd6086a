"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import at_least_zero
from marketlens.functions.dates import date_id_to_epoch_day
from marketlens.functions.money import money_sum
from marketlens.operators.relational import sum_by_key
from marketlens.session import map_concurrently, materialize, repartition_for_training

log = logging.getLogger(__name__)


def compute_buyer_rfm(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute each buyer's recency (days before the latest purchase overall), order count and GMV."""
    buyers = materialize(
        orders.join(sum_by_key(items, ["order_id"], ["price"]), "order_id")
        .join(customers, "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            date_id_to_epoch_day(F.max("date_id")).alias("last_day"),
            F.count("*").alias("order_count"),
            money_sum("price").alias("gmv"),
        )
    )
    reference_day = F.lit(buyers.agg(F.max("last_day")).first()[0])
    recency = (reference_day - F.col("last_day")).cast("int").alias("recency_days")
    return buyers.select("customer_unique_id", recency, "order_count", "gmv")


def with_segment(
    buyers: DataFrame,
    num_segments: int = 5,
    seed: int = 42,
    num_runs: int = 3,
    max_iter: int = 100,
) -> DataFrame:
    """Add a k-means `segment` to the output of `compute_buyer_rfm`, numbered by ascending GMV.

    Trains on all buyers without sampling and keeps the best of `num_runs` initialisations. Logs a
    warning if that model reaches `max_iter` iterations.
    """
    features = _standardize_features(
        buyers,
        [
            F.log1p(at_least_zero("gmv")),
            F.log("order_count"),
            F.col("recency_days").cast("double"),
        ],
    )
    training_df = buyers.withColumn("features", array_to_vector(F.array(*features)))
    training_df = repartition_for_training(training_df, "customer_unique_id")
    num_segments = training_df.select("features").distinct().limit(num_segments).count()
    if num_segments < 2:
        return buyers.withColumn("segment", F.lit(0))

    def fit_kmeans(run: int) -> KMeansModel:
        return KMeans(k=num_segments, maxIter=max_iter, tol=0.005, seed=seed + run).fit(
            training_df
        )

    models = map_concurrently(buyers.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iter:
        log.warning("the segments did not converge in %d passes", max_iter)
    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = ranks[F.col("prediction")].alias("segment")
    return best_model.transform(training_df).select(*buyers.columns, segment)


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance. Constant features become 0."""
    stats = df.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
