"""Document quality grading using ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed features scores each text, and ordered thresholds map the score to grades:
``P(grade >= g) = sigmoid(score - threshold of g)``.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.optimize import minimize
from tallyhouse.llm.tasks import make_batch_udf, expand_struct
from tallyhouse.llm.text_features import SLOTS, SparseFeatures, extract_hashed_features
from tallyhouse.session import materialize_as_parquet

PREDICTION_SCHEMA = "expected_grade double, tail_probability double, keep boolean"
NOISE_Z_THRESHOLD = 4.5
VALUES_PER_CHUNK = 2**18


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model over ascending grades. ``thresholds[i]`` separates ``grades[i]`` and ``grades[i + 1]``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        max_rated: int = 10_000,
        l2_penalty: float = 0.005,
    ) -> Self:
        """Train on ``ratings`` (``doc_id``, numeric ``grade``) for up to ``max_rated`` documents, sampled by hash.

        The lowest rating of each document is used. Null ratings and ratings of unknown documents are ignored. With no
        ratings, the model predicts a null expected grade and accepts every non-blank text.
        """
        sampled_ratings = materialize_as_parquet(
            ratings.filter("grade IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.min("grade").cast("double").alias("grade"))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_rated)
        )
        feature_udf = make_batch_udf(
            docs.sparkSession,
            _extract_feature_lists,
            "slots array<int>, values array<float>",
        )
        rated_docs = docs.select("doc_id", "text").join(
            F.broadcast(sampled_ratings), "doc_id"
        )
        rated_docs = rated_docs.groupBy("doc_id", "grade").agg(
            F.max("text").alias("text")
        )
        labels, slots, matrix = _collect_training_data(
            expand_struct(rated_docs, feature_udf("text")).drop("text")
        )
        grades, levels = np.unique(labels, return_inverse=True)
        weights = np.zeros(SLOTS, np.float32)
        if len(grades) < 2:
            return cls(grades, np.zeros(0), weights)
        thresholds, weights[slots] = _fit(matrix, len(slots), levels, l2_penalty)
        return cls(grades, thresholds, weights)

    def grade(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Add the columns ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``keep``.

        ``keep`` is true if the tail probability is at least ``min_probability``. Null and blank texts score zero and
        are never kept. Long texts are not truncated. Rows are scored independently, so ids and duplicates have no
        effect. Other columns are preserved, and empty input returns an empty DataFrame.
        """
        spark = docs.sparkSession
        model = spark.sparkContext.broadcast(self)
        predict = partial(
            _predict_batch,
            model=model,
            min_grade=min_grade,
            min_probability=min_probability,
        )
        return expand_struct(
            docs, make_batch_udf(spark, predict, PREDICTION_SCHEMA)("text")
        )

    def select(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Return the rows that :meth:`grade` marks as ``keep``, with only the input columns."""
        graded = self.grade(
            docs.select("text", F.struct("*").alias("doc")), min_grade, min_probability
        )
        return graded.filter("keep").select("doc.*")

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return a probability matrix with one row per score and one column per grade."""
        edges = np.concatenate([[-np.inf], self.thresholds, [np.inf]])[
            : len(self.grades) + 1
        ]
        return -np.diff(_sigmoid(scores[:, None] - edges))


def ordinal_loss(
    scores: np.ndarray, steps: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients w.r.t. ``scores`` and ``steps`` (see :func:`_thresholds`)."""
    edges = np.concatenate([[-np.inf], _thresholds(steps), [np.inf]])
    lower, upper = edges[levels], edges[levels + 1]
    gap_factor = -np.expm1(lower - upper)
    loss = (
        np.logaddexp(0, lower - scores)
        + np.logaddexp(0, scores - upper)
        - np.log(gap_factor)
    )
    prob_below = _sigmoid(lower - scores)
    prob_above = _sigmoid(scores - upper)
    gap_term = 1 / gap_factor - 1
    edge_grad = np.bincount(levels, prob_below + gap_term, len(edges))
    edge_grad -= np.bincount(levels + 1, prob_above + gap_term, len(edges))
    step_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(1, _sigmoid(steps[1:]))
    return loss.sum(), prob_above - prob_below, step_grad


def _collect_training_data(
    sample: DataFrame,
) -> tuple[np.ndarray, np.ndarray, SparseFeatures]:
    """Collect the labels, the slots with a document frequency above one, and the features reindexed to those slots."""
    table = sample.toArrow()
    order = np.argsort(table["doc_id"].to_numpy()).tolist()
    doc_features = [
        tuple(table[name][row].values.to_numpy() for name in ("slots", "values"))
        for row in order
    ]
    doc_freq = np.zeros(SLOTS, np.int32)
    for slots, _ in doc_features:
        doc_freq[slots] += 1
    is_shared = doc_freq > 1
    slot_to_column = np.cumsum(is_shared, dtype=np.int32) - 1
    offset = 0
    matrix = SparseFeatures(
        *(
            np.empty(doc_freq[is_shared].sum(), dtype)
            for dtype in (np.int32, np.int32, np.float32)
        )
    )
    for row, (slots, values) in enumerate(doc_features):
        mask = is_shared[slots]
        dest = slice(offset, offset := offset + mask.sum())
        matrix.rows[dest], matrix.slots[dest], matrix.values[dest] = (
            row,
            slot_to_column[slots[mask]],
            values[mask],
        )
    return table["grade"].to_numpy()[order], np.flatnonzero(is_shared), matrix


def _fit(
    features: SparseFeatures, n_slots: int, levels: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by L2-regularized maximum likelihood and return the thresholds and weights."""
    scales = _feature_scales(features, n_slots, levels)
    active_slots = np.flatnonzero(scales)
    is_active = (scales > 0)[features.slots]
    rows, slots, values = (array[is_active] for array in features)
    columns, values, n_steps = (
        np.searchsorted(active_slots, slots),
        values * scales[slots],
        levels.max(),
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        steps, weights = np.split(parameters, [n_steps])
        loss, score_grad, step_grad = ordinal_loss(
            np.bincount(rows, values * weights[columns], len(levels)), steps, levels
        )
        weight_grad = (
            np.bincount(columns, values * score_grad[rows], len(active_slots))
            + l2_penalty * weights
        )
        return loss + l2_penalty * (weights @ weights) / 2, np.concatenate(
            [step_grad, weight_grad]
        )

    steps, fitted_weights = np.split(
        minimize(objective, np.zeros(n_steps + len(active_slots)), steps=150), [n_steps]
    )
    weights = np.zeros(n_slots, np.float32)
    weights[active_slots] = fitted_weights * scales[active_slots]
    return _thresholds(steps), weights


def _feature_scales(
    features: SparseFeatures, n_slots: int, levels: np.ndarray
) -> np.ndarray:
    """Compute each feature's scale from how well it separates adjacent grades (its chance-corrected correlation).

    This weakens the penalty on the few predictive words and stops rare words from overfitting individual documents.
    """
    counts, sums, squares = moments = np.zeros((3, levels.max() + 1, n_slots))
    for start in range(0, len(features.rows), VALUES_PER_CHUNK):
        rows, slots, values = (
            array[start : start + VALUES_PER_CHUNK] for array in features
        )
        for power, moment in enumerate(moments):
            np.add.at(
                moment.ravel(),
                levels[rows] * n_slots + slots,
                values.astype(np.float64) ** power,
            )
    explained_ratio = np.zeros(n_slots)
    grade_stats = zip(np.bincount(levels), sums, squares)
    for (n_low, low_sum, low_squares), (n_high, high_sum, high_squares) in pairwise(
        grade_stats
    ):
        correction = (low_sum + high_sum) ** 2 / (n_low + n_high)
        ss_between = low_sum**2 / n_low + high_sum**2 / n_high - correction
        ss_total = low_squares + high_squares - correction
        noise_floor = min(NOISE_Z_THRESHOLD**2 / (n_low + n_high), 0.5)
        explained_ratio = np.maximum(
            explained_ratio, ss_between / np.maximum(ss_total, 1e-6) - noise_floor
        )
    return np.sqrt(explained_ratio * counts.sum(axis=0) / squares.sum(axis=0))


def _thresholds(steps: np.ndarray) -> np.ndarray:
    """Build thresholds by starting at ``steps[0]`` and adding the softplus of each later step, keeping them ordered."""
    return np.cumsum(np.append(steps[0], np.logaddexp(0, steps[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    rows, slots, values = extract_hashed_features(texts)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    list_arrays = [arrays.list_array(array, offsets) for array in (slots, values)]
    return pa.StructArray.from_arrays(list_arrays, ["slots", "values"])


def _predict_batch(
    texts: pa.Array, model: Broadcast, min_grade: float, min_probability: float
) -> pa.Array:
    fitted_model, (rows, slots, values) = model.value, extract_hashed_features(texts)
    probabilities = fitted_model.probabilities(
        np.bincount(rows, values * fitted_model.weights[slots], len(texts))
    )
    tail_prob = np.maximum(
        1 - probabilities[:, fitted_model.grades < min_grade].sum(axis=1), 0
    )
    expected = (
        probabilities @ fitted_model.grades
        if len(fitted_model.grades)
        else pa.nulls(len(texts), pa.float64())
    )
    keep = (tail_prob >= min_probability) & (
        np.bincount(rows, minlength=len(texts)) > 0
    )
    return pa.StructArray.from_arrays(
        [expected, tail_prob, keep], ["expected_grade", "tail_probability", "keep"]
    )
