"""Text quality classifier trained without negative labels, by positive-unlabelled (PU) learning.

Unlabelled text is a mixture of positives (high quality) and negatives (low quality), and the
class prior is the fraction of positives. The loss on negatives can therefore be estimated as the
loss on the mixture minus the prior times the loss on labelled positives. Clamping that estimate
at zero gives the non-negative risk of Kiryo et al. (2017). The prior is the best-bin estimate of
Garg et al. (2021).
"""

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    exp,
    floor,
    get,
    lit,
    pmod,
    xxhash64,
    zip_with,
)

from tallygrove.llm.batches import map_texts
from tallygrove.llm.columns import null_to_empty
from tallygrove.llm.documents import sample_by_lowest_hash
from tallygrove.session import materialize, store

# Language-independent signals of low-quality text. Each is a ratio in [0, 1].
FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "sentence_marks",
    "white_space",
    "short_words",
    "long_words",
    "stuttered_words",
    "repeated_word_pairs",
    "repeated_lines",
    "compressibility",
    "brevity",
)

_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b".,;:?",
    b" \t\n\v\f\r",
)
_SCORE_BINS = 1000


def extract_text_features(text: Column | str) -> Column:
    """Compute `FEATURES` over the full text and return them as an array column."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        byte_strings = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(map(_compute_features, byte_strings), pa.list_(pa.float64()))

    return map_texts(text, lambda: featurize_batch, "array<double>")


def _compute_features(text: bytes) -> list[float]:
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line]
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    bigrams = np.sort(hashes[:-1] << 32 | hashes[1:])
    return [
        *[
            byte_counts[list(byte_class)].sum() / n_bytes
            for byte_class in _BYTE_CLASSES
        ],
        np.count_nonzero(lengths <= 3) / n_words,
        lengths[lengths > 30].sum() / n_bytes,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        np.count_nonzero(bigrams[1:] == bigrams[:-1]) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
        max(0.0, 1 - len(zlib.compress(text, 1)) / n_bytes),
        1 / math.sqrt(n_words),
    ]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over `FEATURES`, with the class prior used to fit it."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, features: Column) -> Column:
        """Return a score in [0, 1], where 0.5 or above indicates high quality."""
        terms = zip_with(
            features, lit(list(self.weights)), lambda x, weight: x * weight
        )
        return 1 / (1 + exp(-aggregate(terms, lit(self.bias), lambda acc, x: acc + x)))

    def score_documents(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, score)` for every row, without a shuffle.

        Null text is scored as empty, and identical texts get the same score. Features are ratios,
        so they remain comparable for very long texts. IDs may be null or duplicated.
        """
        features_df = docs.select(
            "doc_id", extract_text_features("text").alias("features")
        )
        return features_df.select("doc_id", self.score(col("features")).alias("score"))


@dataclass(frozen=True)
class AdamOptimizer:
    """Full-batch Adam on standardized features, with linear learning rate decay toward zero."""

    steps: int = 600
    learning_rate: float = 0.05
    l2: float = 1e-4

    def minimize(
        self, gradient_fn: Callable, positives: np.ndarray, mixture: np.ndarray
    ) -> np.ndarray:
        """Return the fitted weights on the original feature scale, followed by the bias."""
        mean = mixture.mean(axis=0)
        scale = np.maximum(mixture.std(axis=0), 0.01)
        x_positive, x_mixture = (
            np.column_stack([(x - mean) / scale, np.ones(len(x))])
            for x in (positives, mixture)
        )
        weights, moment1, moment2 = np.zeros((3, x_mixture.shape[1]))
        for step in range(1, self.steps + 1):
            grad = gradient_fn(weights, x_positive, x_mixture) + self.l2 * weights
            moment1 = 0.9 * moment1 + 0.1 * grad
            moment2 = 0.999 * moment2 + 0.001 * grad**2
            update = (
                moment1
                / (1 - 0.9**step)
                / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
            )
            weights = (
                weights - self.learning_rate * (1 - step / (self.steps + 1)) * update
            )
        raw_weights = weights[:-1] / scale
        return np.append(raw_weights, weights[-1] - raw_weights @ mean)


@dataclass(frozen=True)
class PositiveUnlabelledTrainer:
    """Fits a `QualityModel` from trusted positives and unlabelled rows.

    All unlabelled rows are used. They are hash-partitioned into shards, each shard minimizes the
    risk in its own task, and the resulting weights are averaged.

    Attributes:
        max_trusted: maximum number of positive rows broadcast to the shards, sampled by hash.
        prior: the fraction of positives among the unlabelled rows, if known.
    """

    max_trusted: int = 30_000
    shard_rows: int = 30_000
    prior: float | None = None
    optimizer: AdamOptimizer = AdamOptimizer()

    def describe(self, docs: DataFrame) -> DataFrame:
        """Compute and store `(doc_id, lot, features)` for every row, as input to `fit`."""
        row_hash = xxhash64("doc_id", null_to_empty()).alias("lot")
        features = extract_text_features("text").alias("features")
        return store(docs.select("doc_id", row_hash, features), "features")

    def fit(self, positive_df: DataFrame, unlabelled_df: DataFrame) -> QualityModel:
        """Fit a model on two outputs of `describe`, deduplicating each first.

        If either is empty, the model scores every text as 0.5.
        """
        positive_df, unlabelled_df = (
            materialize(df.distinct()) for df in (positive_df, unlabelled_df)
        )
        sample = _to_feature_matrix(
            sample_by_lowest_hash(positive_df, col("lot"), self.max_trusted).toArrow()
        )
        n_shards = math.ceil(unlabelled_df.count() / self.shard_rows)
        if not len(sample) or not n_shards:
            return QualityModel((0.0,) * len(FEATURES), 0.0, 0.5)
        positives = positive_df.sparkSession.sparkContext.broadcast(sample)
        optimizer = self.optimizer
        sharded_df = unlabelled_df.withColumn(
            "shard", pmod("lot", lit(n_shards)).cast("int")
        )
        shards = sharded_df.repartitionById(n_shards, "shard").groupBy("shard")

        def train(gradient_fn: Callable, prior: float) -> QualityModel:
            def fit_shard(shard: pa.Table) -> pa.Table:
                bound_gradient_fn = partial(gradient_fn, prior=prior)
                weights = optimizer.minimize(
                    bound_gradient_fn, positives.value, _to_feature_matrix(shard)
                )
                return pa.table({"weights": [weights]})

            weights_df = shards.applyInArrow(fit_shard, "weights array<double>")
            means = [avg(get("weights", i)) for i in range(len(FEATURES) + 1)]
            *weights, bias = weights_df.agg(*means).first()
            return QualityModel(tuple(weights), bias, prior)

        prior = self.prior or estimate_prior(
            train(_compute_logistic_gradient, 0.5), positive_df, unlabelled_df
        )
        return train(non_negative_risk_gradient, prior)


def _to_feature_matrix(table: pa.Table) -> np.ndarray:
    values = table.sort_by("lot")["features"].combine_chunks().flatten()
    return values.to_numpy().reshape(-1, len(FEATURES))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_logistic_gradient(
    weights: np.ndarray, positives: np.ndarray, mixture: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the logistic loss gradient for classifying positive versus unlabelled rows."""
    positive_grad = (_sigmoid(positives @ weights) - 1) @ positives / len(positives)
    return prior * positive_grad + (1 - prior) * _sigmoid(
        mixture @ weights
    ) @ mixture / len(mixture)


def non_negative_risk_gradient(
    weights: np.ndarray, positives: np.ndarray, mixture: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk.

    The risk is `prior * R+(positives) + max(0, R-(mixture) - prior * R-(positives))`, where R+ and
    R- are the mean sigmoid losses against positive and negative labels respectively.
    """

    def compute_negative_risk(x: np.ndarray) -> tuple[float, np.ndarray]:
        scores = _sigmoid(x @ weights)
        return scores.mean(), (scores * (1 - scores)) @ x / len(x)

    positive_risk, positive_grad = compute_negative_risk(positives)
    mixture_risk, mixture_grad = compute_negative_risk(mixture)
    grad = -prior * positive_grad
    if mixture_risk > prior * positive_risk:
        grad += mixture_grad - prior * positive_grad
    return grad


def estimate_prior(
    model: QualityModel, positive_df: DataFrame, unlabelled_df: DataFrame
) -> float:
    """Estimate the class prior of the unlabelled rows, given a model that ranks negatives low.

    Above a score threshold that no negative reaches, the fraction of unlabelled rows equals the
    prior times the fraction of positive rows. The threshold is chosen to minimize the upper
    confidence bound of that ratio.
    """

    def get_cumulative_counts(features_df: DataFrame) -> np.ndarray:
        bin_index = floor((1 - model.score(col("features"))) * _SCORE_BINS)
        bins, counts = zip(
            *features_df.groupBy(bin_index).count().collect(), strict=True
        )
        return np.cumsum(np.bincount(bins, counts, _SCORE_BINS + 1))

    positives = get_cumulative_counts(positive_df)
    mixture = get_cumulative_counts(unlabelled_df)
    margin = sum(
        math.sqrt(math.log(40) / (2 * counts[-1])) for counts in (positives, mixture)
    )
    has_positives = positives > 0
    positive_rates, mixture_rates = (
        c[has_positives] / c[-1] for c in (positives, mixture)
    )
    best_bin = np.argmin((mixture_rates + margin) / positive_rates)
    return float(
        np.clip(mixture_rates[best_bin] / positive_rates[best_bin], 0.01, 0.99)
    )
