"""Filter documents using heuristic rules and isolation forest anomaly detection on text statistics.

stats_df = materialize(measure(documents_df).drop("text"))
results_df = fit_rules(stats_df, labels_df).judge(stats_df)
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import zero_if_null, safe_divide
from marketlens.llm.batches import BroadcastModel, make_arrow_udf, flatten_lists
from marketlens.llm.isolation import IsolationForest
from marketlens.llm.joins import pack_rows, unpack_rows
from marketlens.llm.labels import BAD, GOOD, clean_labels, sample_labels
from marketlens.llm.text_statistics import STATISTICS, text_statistics

# Isolation forest features as (numerator, denominator, scale). Each ratio is scaled by the range
# that heuristic filters typically allow, so distances are comparable across features.
_RATIO_FEATURES = (
    ("word_chars", "n_words", 7.0),
    ("n_symbols", "n_words", 0.1),
    ("n_exclamations", "n_words", 0.2),
    ("n_capitals", "word_chars", 0.3),
    ("n_digits", "word_chars", 0.3),
    ("n_dup_lines", "n_lines", 0.3),
    ("n_repeat_words", "n_words", 0.5),
)
_THRESHOLD_STEPS = 10_000


@dataclass(frozen=True)
class RuleSettings:
    """Heuristic thresholds and isolation forest settings. `sample_rows` caps the training set."""

    min_words: int = 50
    max_repeat_percent: int = 50
    sample_rows: int = 20_000
    trees: int = 100
    tree_rows: int = 256
    seed: int = 42

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive


@dataclass(frozen=True)
class QualityRules:
    settings: RuleSettings
    forest: BroadcastModel
    max_anomaly: float = 1.0

    def anomaly(self) -> Column:
        """Return the anomaly score of a row's statistics, from 0 to 1. Outliers score higher."""
        forest = self.forest

        def score_batch(features: pa.Array) -> pa.Array:
            return pa.array(forest.value.scores(_to_feature_matrix(features)))

        return make_arrow_udf(score_batch, "double")(_feature_vector())

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add `base_failed`, `anomaly` and `kept`. Null and empty texts fail `min_words`."""
        is_kept = ~F.col("base_failed") & (F.col("anomaly") <= self.max_anomaly)
        rule_columns = {
            "base_failed": self.settings.base_failed(),
            "anomaly": self.anomaly(),
        }
        return stats_df.withColumns(rule_columns).withColumn("kept", is_kept)


def measure(documents_df: DataFrame) -> DataFrame:
    """Add a column for each of the `STATISTICS` of `text`. Duplicate rows are preserved."""
    packed_df = pack_rows(documents_df, text_statistics("text").alias("counts"))
    return unpack_rows(packed_df, {name: F.col("counts")[name] for name in STATISTICS})


def fit_rules(
    stats_df: DataFrame, labels_df: DataFrame, settings: RuleSettings = RuleSettings()
) -> QualityRules:
    """Fit the isolation forest on good documents and tune its threshold on all labelled ones.

    Only documents that pass the heuristic rules are used. Unless they include both good and bad
    labels, the forest rejects nothing.
    """
    passing_df = stats_df.filter(~settings.base_failed()).select("doc_id", *STATISTICS)
    train_df = (
        passing_df.join(sample_labels(labels_df, settings.sample_rows), "doc_id")
        .filter(F.col("quality") == GOOD)
        .select("doc_id", _feature_vector().alias("point"))
        .orderBy("doc_id", "point")
        .limit(settings.sample_rows)
    )
    features = np.array([row.point for row in train_df.collect()]).reshape(
        -1, len(_RATIO_FEATURES)
    )
    forest = IsolationForest(
        features, settings.trees, settings.tree_rows, settings.seed
    )
    rules = QualityRules(settings, BroadcastModel(stats_df.sparkSession, forest))
    labelled_df = passing_df.join(clean_labels(labels_df), "doc_id").withColumn(
        "anomaly", rules.anomaly()
    )
    return replace(rules, max_anomaly=_find_min_error_threshold(labelled_df))


def _feature_vector() -> Column:
    return F.array(
        *(
            zero_if_null(safe_divide(num, denom)) / scale
            for num, denom, scale in _RATIO_FEATURES
        )
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return flatten_lists(features)[0].reshape(-1, len(_RATIO_FEATURES))


def _find_min_error_threshold(labelled_df: DataFrame) -> float:
    """Return the threshold with the fewest misclassifications, taking the middle one on ties."""
    score_bin = F.ceil(F.col("anomaly") * _THRESHOLD_STEPS)
    histogram = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    for quality, bin_index, count in (
        labelled_df.groupBy("quality", score_bin).count().collect()
    ):
        histogram[quality, bin_index] = count
    if not histogram.any(axis=1).all():
        return 1.0
    n_accepted = histogram.cumsum(axis=1)
    errors = n_accepted[BAD] + n_accepted[GOOD, -1] - n_accepted[GOOD]
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _THRESHOLD_STEPS)
