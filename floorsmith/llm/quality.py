"""Quality classifier using kernel ridge regression on text statistics and isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting needs
only the normal equations, which are accumulated per partition. Calibration uses leave-one-out
scores, which have a closed form for ridge regression. All labelled rows can therefore be used
for both steps without label leakage.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorsmith.llm.arrays import list_array_to_matrix, matrix_to_list_array
from floorsmith.llm.frames import fits_broadcast, reduce_partitions, workspace
from floorsmith.llm.text_statistics import STATISTICS, text_statistics

_ROWS_PER_BATCH = 2048
_ROWS_PER_TASK = 20_000
# The regression targets are 0 and 1. Scores are binned on this grid for calibration.
_SCORE_GRID = np.linspace(-0.5, 1.5, 2001)


@dataclass(frozen=True)
class QualitySettings:
    """``bandwidth`` is the kernel's length scale, in standard deviations of the statistics."""

    fourier_features: int = 512
    bandwidth: float = 5.0
    penalty: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FourierMap:
    """Maps statistics to features whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, stddevs: np.ndarray, settings: QualitySettings
    ) -> "FourierMap":
        """Sample a random feature map for statistics with these means and standard deviations."""
        rng = np.random.default_rng(settings.seed)
        frequencies = rng.standard_normal((len(means), settings.fourier_features))
        phases = rng.uniform(0, 2 * math.pi, settings.fourier_features)
        return cls(means, frequencies / (settings.bandwidth * stddevs[:, None]), phases)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies + self.phases
        return math.sqrt(2 / len(self.phases)) * np.cos(angles)


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with the positive class prior as its intercept, and its calibration curve."""

    features: FourierMap
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty text."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            ridge_scores = np.empty(len(texts))
            for start in range(0, len(texts), _ROWS_PER_BATCH):
                batch_slice = slice(start, start + _ROWS_PER_BATCH)
                ridge_scores[batch_slice] = (
                    self.features(text_statistics(texts[batch_slice])) @ self.weights
                )
            return pa.array(
                np.interp(self.prior + ridge_scores, self.knots, self.probabilities)
            )

        return quality(text)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a model on the documents that have a row (``doc_id``, ``quality`` 0 or 1) in ``labels``.

    Features are computed only from the text, without truncation. Null ids and null labels are
    ignored. Multiple labels for an id are averaged, and documents are not deduplicated. If all
    labels are equal, the model always predicts that label; with no labels, it always predicts 0.5.
    """

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(text_statistics(texts))

    texts = documents.select("doc_id", "text")
    with workspace(documents.sparkSession) as store:
        valid_labels = labels.select("doc_id", F.col("quality").cast("double")).dropna()
        valid_labels = store(
            valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
        )
        # Both branches avoid shuffling the text column.
        if fits_broadcast(valid_labels):
            examples = texts.join(F.broadcast(valid_labels), "doc_id").withColumn(
                "x", compute_statistics("text")
            )
        else:
            examples = texts.select(
                "doc_id", compute_statistics("text").alias("x")
            ).join(valid_labels, "doc_id")
        return _fit(store(examples.select("x", "label")), settings)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns and avoiding a shuffle."""
    return documents.filter(model.score() >= threshold)


def _fit(examples: DataFrame, settings: QualitySettings) -> QualityModel:
    columns = [F.col("x")[index] for index in range(len(STATISTICS))]
    num_rows, prior, means, stddevs = examples.agg(
        F.count("*"),
        F.avg("label"),
        F.array(*[F.coalesce(F.avg(column), F.lit(0.0)) for column in columns]),
        F.array(*[F.greatest(F.stddev_pop(column), F.lit(0.02)) for column in columns]),
    ).first()
    feature_map = FourierMap.draw(np.array(means), np.array(stddevs), settings)
    num_features = settings.fourier_features
    if num_rows == 0:
        return QualityModel(
            feature_map, 0.5, np.zeros(num_features), np.array([0.5]), np.array([0.5])
        )

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                chunk = batch[start : start + _ROWS_PER_BATCH]
                yield feature_map(list_array_to_matrix(chunk["x"])), chunk[
                    "label"
                ].to_numpy()

    def sum_normal_equations(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((num_features + 1, num_features))
        for features, labels in featurize_batches(batches):
            sums[:num_features] += features.T @ features
            sums[num_features] += (labels - prior) @ features
        return sums

    examples = examples.coalesce(math.ceil(num_rows / _ROWS_PER_TASK))
    sums = reduce_partitions(
        examples, sum_normal_equations, (num_features + 1, num_features), np.float64
    )
    # Avoid ``inv``: its multithreaded LU decomposition can deadlock after a fork, and PySpark forks.
    inverse = np.linalg.pinv(
        sums[:num_features] + settings.penalty * np.eye(num_features), hermitian=True
    )
    weights = inverse @ sums[num_features]

    def bin_leave_one_out_scores(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((2, len(_SCORE_GRID)))
        for features, labels in featurize_batches(batches):
            leverage = np.einsum("ij,ij->i", features @ inverse, features)
            scores = prior + (features @ weights - leverage * (labels - prior)) / (
                1 - leverage
            )
            bin_indices = np.searchsorted(_SCORE_GRID[:-1], scores)
            np.add.at(counts[0], bin_indices, 1)
            np.add.at(counts[1], bin_indices, labels)
        return counts

    totals, positives = reduce_partitions(
        examples, bin_leave_one_out_scores, (2, len(_SCORE_GRID)), np.float64
    )
    non_empty = totals > 0
    curve = isotonic_curve(
        _SCORE_GRID[non_empty], totals[non_empty], positives[non_empty]
    )
    return QualityModel(feature_map, prior, weights, *curve)


def isotonic_curve(
    scores: np.ndarray, totals: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve to ``positives / totals`` over ascending scores (pool adjacent violators).

    Returns each pool's mean score and positive rate, for use as interpolation points.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([totals, positives, scores * totals]):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_totals, pool_positives, score_sums = np.transpose(pools)
    return score_sums / pool_totals, pool_positives / pool_totals
