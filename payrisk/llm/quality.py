"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each task computes
partial sums of the normal equations, so fitting takes one fixed-size solve for any number of labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.frames import aggregate, hot_join
from payrisk.llm.arrays import list_array_to_matrix, matrix_to_list_array
from payrisk.llm.corpus import sum_vectors, make_text_udf, text_or_empty
from payrisk.llm.text_statistics import STATISTICS, text_statistics
from payrisk.sources.scratch import materialize

# Ridge scores are clipped to [-1, 2] and binned at this width before calibration.
_CALIBRATION_STEP = 0.001

# Floor the standard deviation so a near-constant training statistic does not make other texts outliers.
_MIN_SPREAD = 0.02


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose inner product approximates a Gaussian kernel, plus an intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample ``n_features`` features for a kernel with one length scale per dimension."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        angles = (
            list_array_to_matrix(statistics, len(self.frequencies)) @ self.frequencies
            + self.phases
        )
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(angles)
        return np.column_stack([cosine_features, np.ones(len(cosine_features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge feature ``weights`` and the isotonic calibration curve from score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``statistics``, materialized so texts are read only once."""
    stats_udf = make_text_udf(
        lambda texts: matrix_to_list_array(text_statistics(texts)), "array<double>"
    )
    statistics = docs.select("doc_id", stats_udf(text_or_empty()).alias("statistics"))
    return materialize(statistics, "statistics")


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 1.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all documents listed in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    The kernel's length scale is ``bandwidth`` times the spread of the standardised statistics.
    Isotonic calibration uses leave-one-out ridge scores, so it needs no separate holdout set.

    Null labels and labels with a null id are ignored, and multiple labels per id are averaged.
    With only one class, every text gets that class; with no labels, every text scores 0.5.
    """
    targets = aggregate(
        labels.where("quality is not null"), ["doc_id"], "avg(quality) as target"
    )
    examples = materialize(
        hot_join(statistics, targets, ["doc_id"]).selectExpr(
            "statistics", "double(target) target"
        ),
        "examples",
    )
    stddevs = examples.selectExpr(
        *(f"coalesce(stddev_pop(statistics[{i}]), 0)" for i in range(len(STATISTICS)))
    ).first()
    length_scales = (
        bandwidth
        * np.sqrt(len(STATISTICS))
        * np.maximum(np.round(stddevs, 6), _MIN_SPREAD)
    )
    features = FourierFeatures.draw(length_scales, n_features, seed)

    gram, moments = _build_normal_equations(examples, features)
    gram_inverse = np.linalg.inv(gram + l2_penalty * np.eye(len(gram)))
    weights = gram_inverse @ moments
    return QualityModel(
        features, weights, *_fit_calibration(examples, features, weights, gram_inverse)
    )


def score_quality(
    statistics: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the probability of label 1 as ``score``, with ``predicted`` 1 if ``score >= threshold``.

    The score depends only on the text, so identical texts tie. A null, empty or blank text scores 0.
    Long texts are not truncated, and duplicate rows and rows with a null id are each scored.
    Other columns are ignored regardless of name, and empty input produces an empty result.
    """

    @F.arrow_udf("double")
    def predict_probability(stats_batch: pa.Array) -> pa.Array:
        ridge_scores = np.round(model.features(stats_batch) @ model.weights, 9)
        return pa.array(np.interp(ridge_scores, model.knots, model.probabilities))

    has_words = F.col("statistics")[STATISTICS.index("log_words")] > 0
    score = F.when(has_words, predict_probability("statistics")).otherwise(0.0)
    scored = statistics.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def isotonic_fit(
    points: Iterable[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on (x, y, weight) points; return each pool's weighted means."""
    pools: list[np.ndarray] = []
    for x, y, weight in sorted(points):
        pool = np.array([x * weight, y * weight, weight])
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    x, y, weight = np.transpose(pools)
    return x / weight, y / weight


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    n_columns = len(features.phases) + 2

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_columns, n_columns))
        for batch in batches:
            augmented = np.column_stack(
                [features(batch["statistics"]), batch["target"].to_numpy()]
            )
            gram += augmented.T @ augmented
        if gram.any():
            yield pa.record_batch(
                [np.arange(n_columns), matrix_to_list_array(gram)], ["row", "vector"]
            )

    summed = sum_vectors(
        examples.mapInArrow(compute_partial_sums, "row long, vector array<double>"),
        "row",
    )
    gram = np.zeros((n_columns, n_columns))
    gram[summed["row"].to_numpy()] = list_array_to_matrix(
        summed["vector"].combine_chunks(), n_columns
    )
    return gram[:-1, :-1], gram[:-1, -1]


def _fit_calibration(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    @F.arrow_udf("double")
    def score_leave_one_out(stats_batch: pa.Array, targets: pa.Array) -> pa.Array:
        design_matrix = features(stats_batch)
        leverage = ((design_matrix @ gram_inverse) * design_matrix).sum(axis=1)
        scores = (design_matrix @ weights - leverage * targets.to_numpy()) / (
            1 - leverage
        )
        return pa.array(
            np.round(np.clip(scores, -1, 2) / _CALIBRATION_STEP) * _CALIBRATION_STEP
        )

    scored = examples.withColumn("score", score_leave_one_out("statistics", "target"))
    bins = aggregate(scored, ["score"], "avg(target)", "count(*)").collect()
    return isotonic_fit(bins or [(0.0, 0.5, 1.0)])
