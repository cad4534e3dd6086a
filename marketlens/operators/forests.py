"""Random forests that predict product weight and category, trained on all labelled products."""

import math
import random
import re
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.arrays import complex_literal, count_below
from marketlens.functions.columns import at_least_zero, clamp
from marketlens.operators.warehouse import WEIGHT_COLUMN
from marketlens.session import (
    broadcast_if_small,
    map_concurrently,
    repartition_for_training,
)

VOLUME_COLUMN = "volume_cm3"

# Takes products and an output column name, and returns them with predictions in that column.
Predictor = Callable[[DataFrame, str], DataFrame]

NUM_TREES = 100

# MLlib sends all the trees of a fit to its tasks on every pass, leaving the cluster idle. Trees are
# independent, so a forest is trained as concurrent sub-forests, each with its own vote column.
_VOTE_COLUMNS = [f"_grove_{number}" for number in range(4)]

# Holds the ensemble prediction combined from the sub-forests' votes.
_PREDICTION_COLUMN = "_verdict"

# Minimum products per leaf, so that a single bad record cannot determine a prediction.
MIN_INSTANCES_PER_LEAF = 5

# Log labels are scaled and rounded to integers, so their sums do not depend on task order.
_LOG_STEPS = 1000

# Per-task memory for split statistics in one pass. Lower means more passes, not smaller trees.
_TASK_MB = 16


def fit_weight_model(known: DataFrame, seed: int = 42, depth: int = 10) -> Predictor:
    """Fit a weight regressor on volume and category, clamping predictions to the observed range.

    The target is log density (weight per volume), which generalises to unseen sizes. Categories
    are target-encoded with their mean log density, so any cardinality is supported.
    """
    labelled = known.withColumn(
        "label",
        F.round((F.log(WEIGHT_COLUMN) - _log_transform(VOLUME_COLUMN)) * _LOG_STEPS),
    )
    mean_label = F.avg(F.when(F.col(VOLUME_COLUMN) > 0, F.col("label")))
    min_weight, max_weight, global_mean = labelled.agg(
        F.min(WEIGHT_COLUMN), F.max(WEIGHT_COLUMN), mean_label
    ).first()
    if min_weight is None:
        return _build_null_predictor("double")
    category_means = broadcast_if_small(
        labelled.groupBy("category").agg(mean_label.alias("typical"))
    )

    def with_features(df: DataFrame) -> DataFrame:
        features = F.array(
            _log_transform(VOLUME_COLUMN),
            F.coalesce("typical", F.lit(global_mean or 0.0)),
        )
        return df.join(category_means, "category", "left").withColumn(
            "features", features
        )

    estimator = RandomForestRegressor(
        maxDepth=depth, maxBins=64, featureSubsetStrategy="all"
    )
    subforests = _grow(estimator, with_features(labelled), seed)
    for subforest, vote_col in zip(subforests, _VOTE_COLUMNS):
        subforest.setPredictionCol(vote_col)
    mean_prediction = reduce(add, map(F.col, _VOTE_COLUMNS)) / len(_VOTE_COLUMNS)
    weight = clamp(
        F.exp(F.col(_PREDICTION_COLUMN) / _LOG_STEPS + _log_transform(VOLUME_COLUMN)),
        min_weight,
        max_weight,
    )
    return _build_predictor(subforests, with_features, mean_prediction, weight)


def fit_category_model(
    known: DataFrame, seed: int = 42, depth: int = 10, bins: int = 32
) -> Predictor:
    """Fit a category classifier on weight, volume and density.

    Density is an explicit feature because axis-parallel splits cannot express a ratio.
    Spark allows a `depth` of up to 30, and tries splits at `bins` quantiles of each feature.
    """
    if known.isEmpty():
        return _build_null_predictor("string")

    def with_features(df: DataFrame) -> DataFrame:
        log_weight = _log_transform(WEIGHT_COLUMN)
        log_volume = _log_transform(VOLUME_COLUMN)
        return df.withColumn(
            "features", F.array(log_weight, log_volume, log_weight - log_volume)
        )

    indexer = fit_label_indexer(known, "category", "label")
    estimator = RandomForestClassifier(maxDepth=depth, maxBins=bins)
    subforests = _grow(estimator, indexer.transform(with_features(known)), seed)
    for subforest, vote_col in zip(subforests, _VOTE_COLUMNS):
        subforest.setRawPredictionCol(vote_col).setProbabilityCol("").setPredictionCol(
            ""
        )
    votes = reduce(
        _add_arrays, (vector_to_array(F.col(vote_col)) for vote_col in _VOTE_COLUMNS)
    )
    label_position = F.array_position(votes, F.array_max(votes)).cast("int")
    category = F.element_at(
        complex_literal(indexer.labels, "array<string>"), label_position
    )
    return _build_predictor(
        subforests, with_features, category, F.col(_PREDICTION_COLUMN)
    )


def fit_label_indexer(
    df: DataFrame, input_col: str, output_col: str
) -> StringIndexerModel:
    """Fit an alphabetically ordered StringIndexer; its `labels` maps indices back to values."""
    return StringIndexer(
        inputCol=input_col, outputCol=output_col, stringOrderType="alphabetAsc"
    ).fit(df)


def _log_transform(column: str) -> Column:
    return F.log1p(at_least_zero(column))


def _add_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x + y)


def _grow(estimator: Estimator, products: DataFrame, seed: int) -> list[Model]:
    features = array_to_vector(F.col("features")).alias("features")
    train_df = repartition_for_training(
        products.select("product_id", features, "label"), "product_id"
    )
    estimator.setParams(
        numTrees=NUM_TREES // len(_VOTE_COLUMNS),
        minInstancesPerNode=MIN_INSTANCES_PER_LEAF,
        maxMemoryInMB=_TASK_MB,
    )
    # MLlib adds the partition index to the seed, so consecutive seeds would share random streams.
    seeds = random.Random(seed).sample(range(2**31), len(_VOTE_COLUMNS))
    subforests = [estimator.copy().setSeed(subforest_seed) for subforest_seed in seeds]
    return map_concurrently(
        train_df.sparkSession, lambda subforest: subforest.fit(train_df), subforests
    )


def _get_split_thresholds(subforests: Sequence[Model]) -> list[list[float]]:
    """Return the sorted, distinct split thresholds of each feature across all trees."""
    thresholds = [set() for _ in range(subforests[0].numFeatures)]
    for subforest in subforests:
        # PySpark exposes splits only in the debug string, which prints them at full precision.
        for feature, threshold in re.findall(
            r"If \(feature (\d+) <= (\S+)\)", subforest.toDebugString
        ):
            thresholds[int(feature)].add(float(threshold))
    return [
        sorted(value for value in values if not math.isnan(value))
        for values in thresholds
    ]


def _build_predictor(
    subforests: Sequence[Model],
    with_features: Callable[[DataFrame], DataFrame],
    ensemble_expr: Column,
    output_expr: Column,
) -> Predictor:
    """Build a predictor that combines votes with `ensemble_expr`, then applies `output_expr`.

    The split thresholds divide each feature into bins. Products in the same region (combination
    of bins) reach the same leaf of every tree, so each region is scored once, at its upper bounds.
    The forest's thresholds limit the number of regions.
    """
    bin_exprs, upper_bounds = {}, []
    for feature_idx, thresholds in enumerate(_get_split_thresholds(subforests)):
        bin_col = f"_step_{feature_idx}"
        bin_exprs[bin_col] = count_below(
            thresholds, "double", F.col("features")[feature_idx]
        )
        upper_bound = F.get(complex_literal(thresholds, "array<double>"), bin_col)
        # The last bin is unbounded. NaN is treated as above every threshold, even infinity.
        upper_bounds.append(F.coalesce(upper_bound, F.lit(math.nan)))

    def predict(products: DataFrame, output_col: str) -> DataFrame:
        binned = with_features(products).withColumns(bin_exprs)
        # Regions are few but expensive to score, and AQE would coalesce them into one partition.
        num_partitions = products.sparkSession.sparkContext.defaultParallelism
        regions = binned.select(*bin_exprs).distinct().repartition(num_partitions)
        region_features = regions.withColumn(
            "features", array_to_vector(F.array(*upper_bounds))
        )
        region_votes = PipelineModel(list(subforests)).transform(region_features)
        predictions = broadcast_if_small(
            region_votes.select(*bin_exprs, ensemble_expr.alias(_PREDICTION_COLUMN))
        )
        scored = binned.join(predictions, list(bin_exprs), "left")
        return scored.withColumn(output_col, output_expr).select(
            *dict.fromkeys([*products.columns, output_col])
        )

    return predict


def _build_null_predictor(data_type: str) -> Predictor:
    return lambda products, output_col: products.withColumn(
        output_col, F.lit(None).cast(data_type)
    )
