"""Quality classifier using regularised quadratic discriminant analysis on document statistics.

See Friedman, "Regularized Discriminant Analysis" (1989). The model is fitted from per-class counts,
sums and sums of products, which are aggregated over all labelled documents without sampling.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import StructType

from tidebook.llm.arrays import to_list_array
from tidebook.llm.tasks import Columns, map_texts, pack_row_struct
from tidebook.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tidebook.operators.skew import broadcast_if_small
from tidebook.scratch import Scratch

# Lower bound on the standard deviation of features that are nearly constant in the training data.
MIN_STDDEV = 0.02


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional density with a precomputed Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_weight(self, features: np.ndarray) -> np.ndarray:
        """Return the log prior plus the log likelihood, up to a constant shared by all classes."""
        whitened = (features - self.mean).T.copy()
        for i, factor_column in enumerate(self.factor.T):
            whitened[i] /= factor_column[i]
            whitened[i + 1 :] -= factor_column[i + 1 :, None] * whitened[i]
        squared_mahalanobis = sum(values**2 for values in whitened)
        return (
            self.log_prior
            - np.log(self.factor.diagonal()).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_weight(features) - self.poor.log_weight(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the classifier on the documents that have a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, and then towards
    the overall variances by ``shrinkage``. This keeps it positive definite even with very few
    examples. Other labels and null ids are ignored. Labels are deduplicated, but documents are not.
    If either class has no examples, every text is scored with the smoothed prior of the good class,
    which is 0.5 if there are no examples at all.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        col("quality").isin(0, 1)
    )
    num_columns = 1 + len(STATISTIC_NAMES)

    def compute_batch_moments(batch: pa.RecordBatch) -> Columns:
        features = np.insert(compute_text_statistics(batch["text"]), 0, 1, axis=1)
        features_by_class = (
            features[batch["quality"].to_numpy() == quality] for quality in (0, 1)
        )
        products = np.concatenate(
            [(rows.T @ rows).ravel() for rows in features_by_class]
        )
        return [0, 1], to_list_array(products, np.arange(3) * num_columns * num_columns)

    moments = np.zeros((2, num_columns * num_columns))
    with Scratch(docs.sparkSession) as scratch:
        valid_labels = broadcast_if_small(scratch.save(valid_labels.distinct()))
        examples = (
            docs.select("doc_id", "text").join(valid_labels, "doc_id").drop("doc_id")
        )
        partial_moments = map_texts(
            examples, compute_batch_moments, "quality int, products array<double>"
        )
        grouped = partial_moments.select("quality", posexplode("products")).groupBy(
            "quality", "pos"
        )
        for quality, pos, total in grouped.agg(F.sum("col")).collect():
            moments[quality, pos] = total
    return fit_discriminant(
        moments.reshape(2, num_columns, num_columns), pooling, shrinkage
    )


def fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Fit the model from per-class ``X.T @ X`` matrices, where ``X`` has a leading column of ones."""
    counts = moments[:, 0, 0]
    if not counts.all():
        moments = np.stack([moments.sum(axis=0)] * 2)
    means, covariances = zip(*map(_mean_and_covariance, moments))
    priors = (counts + 1) / (counts.sum() + 2)
    pooled_cov = np.average(covariances, axis=0, weights=priors)
    variances = _mean_and_covariance(moments.sum(axis=0))[1].diagonal()
    diagonal_cov = np.diag(np.maximum(variances, MIN_STDDEV**2))

    def build_gaussian(
        prior: float, mean: np.ndarray, class_cov: np.ndarray
    ) -> Gaussian:
        covariance = (1 - shrinkage) * (
            (1 - pooling) * class_cov + pooling * pooled_cov
        ) + shrinkage * diagonal_cov
        return Gaussian(np.log(prior), mean, np.linalg.cholesky(covariance))

    return QualityModel(*map(build_gaussian, priors, means, covariances))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is good, based only on its full text.

    Null text is scored as empty text. Identical texts get identical scores, every row is scored
    regardless of its id, and an existing ``score`` column is overwritten.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return batch["row"], model.probability(compute_text_statistics(batch["text"]))

    rows = pack_row_struct(docs.drop("score"))
    schema = StructType([rows.schema["row"]]).add("score", "double")
    return map_texts(rows, score_batch, schema).select("row.*", "score")


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
