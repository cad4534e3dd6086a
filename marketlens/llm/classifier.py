"""Compression-based text quality classifier.

One zstandard dictionary is trained on good text and one on bad text. A text is closer to the class
whose dictionary compresses it better, and a logistic function maps the difference to a probability.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName
from marketlens.llm.batches import make_arrow_udf, to_list_array, flatten_texts
from marketlens.llm.labels import BAD, GOOD, sample_labels
from marketlens.session import materialize

_NUM_FEATURES = 3
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ClassifierSettings:
    """Training and compression settings for the quality classifier.

    Training uses at most `sample_rows` labelled documents. Half of them supply up to
    `dictionary_blocks` blocks per dictionary, and the rest calibrate the score. Texts are
    compressed in blocks of about `block_bytes`, because on longer inputs the compressor would
    match against earlier parts of the text instead of the dictionary.
    """

    sample_rows: int = 20_000
    dictionary_blocks: int = 8_000
    dictionary_bytes: int = 65_536
    block_bytes: int = 512
    level: int = 3


@dataclass(frozen=True)
class CompressionDictionaries:
    bad: bytes
    good: bytes
    settings: ClassifierSettings

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return a feature matrix with one row per text.

        The first two columns are the bytes the good dictionary saves over the bad one, per raw and
        per compressed byte. The third is the inverse square root of the text length, because
        neither dictionary saves much on very short texts.
        """
        data, offsets = flatten_texts(texts)
        blocks = [
            _split_into_blocks(data[a:b], self.settings.block_bytes)
            for a, b in pairwise(offsets)
        ]
        bad, good = (
            self._sizes(blocks, dictionary) for dictionary in (self.bad, self.good)
        )
        raw = np.maximum(np.diff(offsets), 16)
        return np.column_stack(
            [(bad - good) / raw, (bad - good) / (bad + good), raw**-0.5]
        )

    def _sizes(self, text_blocks: list[list[bytes]], dictionary: bytes) -> np.ndarray:
        compress = zstandard.ZstdCompressor(
            self.settings.level,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        ).compress
        return np.array(
            [sum(map(len, map(compress, blocks))) for blocks in text_blocks]
        )


@dataclass(frozen=True)
class QualityClassifier:
    dictionaries: CompressionDictionaries
    weights: np.ndarray
    intercept: float

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the whole text is good. Null is scored as an empty string."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            features = self.dictionaries.evidence(texts)
            return pa.array(
                _logistic((features * self.weights).sum(axis=1) + self.intercept)
            )

        return make_arrow_udf(predict_proba, "double")(text)


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityClassifier:
    """Fit a quality classifier using only the `text` of labelled documents.

    The sample is split by text hash, so duplicates cannot leak from the dictionary training set
    into the calibration set. With labels from only one class, every score is close to that label.
    With no labels, every score is 0.5.
    """
    texts = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    sample = materialize(
        texts.join(sample_labels(labels, settings.sample_rows), "doc_id")
    )
    is_calibration = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    bad_dict, good_dict = (
        _train_dictionary(
            sample.filter(~is_calibration & (sample.quality == quality)), settings
        )
        for quality in (BAD, GOOD)
    )
    dictionaries = CompressionDictionaries(bad_dict, good_dict, settings)

    def extract_features(batch: pa.Array) -> pa.Array:
        offsets = _NUM_FEATURES * np.arange(len(batch) + 1)
        return to_list_array(dictionaries.evidence(batch).ravel(), offsets)

    features = make_arrow_udf(extract_features, "array<double>")("text").alias(
        "evidence"
    )
    rows = sample.filter(is_calibration).select("doc_id", "quality", features)
    rows = rows.orderBy("doc_id", "evidence").limit(settings.sample_rows).collect()
    feature_matrix = np.array([row.evidence for row in rows]).reshape(-1, _NUM_FEATURES)
    is_good = np.array([row.quality == GOOD for row in rows])
    return QualityClassifier(dictionaries, *_calibrate(feature_matrix, is_good))


def _split_into_blocks(text: bytes, block_bytes: int) -> list[bytes]:
    count = max(round(len(text) / block_bytes), 1)
    return [
        text[len(text) * i // count : len(text) * (i + 1) // count]
        for i in range(count)
    ]


def _train_dictionary(texts: DataFrame, settings: ClassifierSettings) -> bytes:
    """Train a dictionary on blocks sampled from any position, about the same number per text."""
    block_size = settings.block_bytes
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(block_size))
    blocks = F.transform(
        starts, lambda start: F.col("text").substr(start, F.lit(block_size))
    )
    sampled_blocks = (
        texts.filter(F.length("text") > 0)
        .select(F.length("text").alias("length"), F.explode(blocks).alias("block"))
        .groupBy("block")
        .agg(F.min("length").alias("length"))
        .orderBy(F.pmod(F.xxhash64("block"), "length"), "block")
        .limit(settings.dictionary_blocks)
    )
    samples = [bytes(row.block) for row in sampled_blocks.collect()]
    try:
        return zstandard.train_dictionary(
            settings.dictionary_bytes, samples, k=200, d=8, level=settings.level
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so use them directly as a raw-content dictionary.
        return b"".join(samples)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept with Platt scaling. Its soft targets keep them finite."""
    if not len(features):
        return np.zeros(_NUM_FEATURES), 0.0
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    design = np.column_stack([(features - mean) / std, np.ones(len(features))])
    ridge = np.diag([0.05] * _NUM_FEATURES + [0])
    coefficients = np.zeros(_NUM_FEATURES + 1)
    for _ in range(_NEWTON_STEPS):
        scores = _logistic(design @ coefficients)
        gradient = design.T @ (scores - targets) + ridge @ coefficients
        step = np.linalg.solve(
            (design.T * scores * (1 - scores)) @ design + ridge, gradient
        )
        coefficients -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    weights = coefficients[:-1] / std
    return weights, float(coefficients[-1] - weights @ mean)
