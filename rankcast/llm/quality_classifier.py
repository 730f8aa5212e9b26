"""Score text quality with positive-unlabelled (PU) learning, using trusted documents as the only labels."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, when

from rankcast.llm.arrays import to_binary_array, flatten, sigmoid
from rankcast.llm.corpus import apply_chunked_udf, settle, text_bytes
from rankcast.llm.text_profile import PROFILE_SIZE, compute_text_profiles
from rankcast.operators.joins import skew_aware_join

L2_PENALTY = 3e-5
MAX_ITERATIONS = 30
TOLERANCE = 1e-5
BISECTION_STEPS = 50

# Strongly regularize the ranking model used to estimate the prior: overfitting the trusted rows would bias it low.
RANKING_L2_PENALTY = 1e-2
SCORE_BINS = 1000

# Allowed failure probability of the confidence bounds on the class prior.
PRIOR_RISK = 0.1


class Quadratic(NamedTuple):
    """A function's value, gradient and Hessian at one point."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def unpack(cls, packed: np.ndarray) -> "Quadratic":
        return cls(
            packed[0],
            packed[1 : 1 + PROFILE_SIZE],
            packed[1 + PROFILE_SIZE :].reshape(PROFILE_SIZE, -1),
        )

    def at(self, step: np.ndarray) -> float:
        return self.value + self.gradient @ step + step @ self.hessian @ step / 2


class QualityModel(NamedTuple):
    """A linear model over text profiles, with the class prior (fraction of good documents) used in training."""

    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        trusted: DataFrame,
        prior: float | None = None,
        penalty: float = L2_PENALTY,
    ) -> "QualityModel":
        """Fit the model with documents whose `doc_id` is in `trusted` as positives and the whole corpus as unlabelled.

        No negative examples are needed. The negative-class risk is estimated as the loss of labelling the whole
        corpus negative, minus the contribution of the positives, and is clamped at zero (Kiryo et al., 2017).
        If `prior` is not given, it is estimated first. Each Newton step makes one full pass over the materialized
        profiles, without sampling.

        Null ids are never trusted, trusted ids are deduplicated, and duplicate documents count once per row.
        If no document is trusted, every non-empty text scores 0.5.
        """
        trusted_ids = (
            trusted.select("doc_id", lit(True).alias("trusted")).dropna().distinct()
        )
        profiles = documents.select(
            "doc_id",
            apply_chunked_udf(_pack_profiles, "binary", text_bytes()).alias("profile"),
        )
        joined = skew_aware_join(profiles, trusted_ids, ["doc_id"], "left")
        samples = settle(joined.selectExpr("profile", "trusted is not null as trusted"))
        n_trusted, n_total = samples.selectExpr("count_if(trusted)", "count(*)").first()
        if not n_trusted:
            return cls(np.zeros(PROFILE_SIZE), 0.5)
        counts = np.array([[n_trusted], [n_total]])

        def compute_mean_losses(weights: np.ndarray) -> np.ndarray:
            return (
                _sum_over_batches(
                    samples,
                    lambda features, is_trusted: _compute_losses(
                        features, is_trusted, weights
                    ),
                ).reshape(2, -1)
                / counts
            )

        if prior is None:
            ranking_weights = _minimise(
                compute_mean_losses, _ranking_risk, RANKING_L2_PENALTY
            )
            histograms = _sum_over_batches(
                samples,
                lambda features, is_trusted: _score_histograms(
                    features, is_trusted, ranking_weights
                ),
            )
            prior = estimate_class_prior(*histograms.reshape(2, -1))
        return cls(
            _minimise(compute_mean_losses, partial(_non_negative_risk, prior), penalty),
            prior,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` column between 0 and 1, computed solely from each document's full text.

        Null or empty texts carry no signal and score 0. Ids are ignored, so duplicate rows get identical
        scores. Columns other than `score` are preserved. Empty input produces empty output.
        """
        weights = self.weights

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid((compute_text_profiles(texts) * weights).sum(axis=1))
            )

        probability = apply_chunked_udf(predict_probabilities, "double", text_bytes())
        return documents.withColumn(
            "score", when(length(text_bytes()) > 0, probability).otherwise(0.0)
        )


def estimate_class_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the positive class prior from histograms of a score that ranks positives highest (Garg et al., 2021).

    Above any threshold, the ratio of the unlabelled fraction to the trusted fraction is at least the prior, with
    equality once only positives remain. The threshold with the lowest upper confidence bound is used.
    """
    trusted_above, unlabelled_above = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in (trusted, unlabelled)
    )
    confidence_margin = sum(
        np.sqrt(np.log(4 / PRIOR_RISK) / (2 * counts.sum()))
        for counts in (trusted, unlabelled)
    )
    trusted_above, unlabelled_above = (
        trusted_above[trusted_above > 0],
        unlabelled_above[trusted_above > 0],
    )
    best_bin = np.argmin((unlabelled_above + confidence_margin) / trusted_above)
    return float(unlabelled_above[best_bin] / trusted_above[best_bin])


def _minimise(
    loss_fn: Callable[[np.ndarray], np.ndarray],
    risk_fn: Callable[..., list],
    penalty: float,
) -> np.ndarray:
    """Minimise the maximum of the one or two terms from `risk_fn`, plus an L2 penalty, using damped Newton steps."""
    weights = np.zeros(PROFILE_SIZE)
    best_risk = np.inf
    step = np.zeros(PROFILE_SIZE)
    for _ in range(MAX_ITERATIONS):
        trial_weights = weights + step
        ridge = penalty * np.concatenate(
            [
                [trial_weights @ trial_weights / 2],
                trial_weights,
                np.eye(PROFILE_SIZE).ravel(),
            ]
        )
        risks = np.array(risk_fn(*loss_fn(trial_weights))) + ridge
        if risks[:, 0].max() >= best_risk:
            step /= 3
            continue
        weights = trial_weights
        best_risk = risks[:, 0].max()
        predicted_risk, step = _newton_step(risks[0], risks[-1])
        if best_risk - predicted_risk < TOLERANCE:
            break
    return weights


def _newton_step(first: np.ndarray, second: np.ndarray) -> tuple[float, np.ndarray]:
    """Minimise the maximum of two packed quadratics, returning the minimum value and the step that reaches it.

    The solution minimises some convex combination of the two. Bisection shifts the mixing weight towards
    whichever quadratic is larger at the current combination's minimum.
    """
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        mix_weight = (low + high) / 2
        combined = Quadratic.unpack(first + mix_weight * (second - first))
        step = -np.linalg.solve(combined.hessian, combined.gradient)
        low, high = (
            (mix_weight, high)
            if Quadratic.unpack(second - first).at(step) > 0
            else (low, mix_weight)
        )
    return combined.at(step), step


def _pack_profiles(texts: pa.Array) -> pa.Array:
    profiles = np.ascontiguousarray(compute_text_profiles(texts), np.float32)
    return to_binary_array(
        profiles.ravel(), np.arange(len(profiles) + 1) * profiles.strides[0]
    )


def _sum_over_batches(
    samples: DataFrame, statistic: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `statistic(profiles, trusted)` over all batches. The statistic must be a fixed-length vector."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            statistic(
                flatten(batch["profile"])[0]
                .view(np.float32)
                .reshape(-1, PROFILE_SIZE)
                .astype(float),
                batch["trusted"].to_numpy(zero_copy_only=False),
            )
            for batch in batches
        )
        yield pa.record_batch(
            {"place": np.arange(np.size(total)), "value": np.ravel(total).astype(float)}
        )

    sums = (
        samples.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    return np.array([value for _, value in sorted(sums.collect())])


def _compute_losses(
    features: np.ndarray, is_trusted: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return packed quadratics of the sigmoid loss for trusted rows labelled positive and all rows labelled negative.

    The loss is bounded, so an overestimated prior only admits the excess fraction as positives. It is non-convex,
    so the Hessian uses the first derivative, which bounds the magnitude of the second, in its place.
    """

    def compute_negative_label_loss(samples: np.ndarray) -> np.ndarray:
        losses = sigmoid(samples @ weights)
        slopes = losses * (1 - losses)
        return np.concatenate(
            [[losses.sum()], slopes @ samples, ((samples.T * slopes) @ samples).ravel()]
        )

    return np.concatenate(
        [
            compute_negative_label_loss(-features[is_trusted]),
            compute_negative_label_loss(features),
        ]
    )


def _ranking_risk(trusted_good: np.ndarray, all_bad: np.ndarray) -> list[np.ndarray]:
    return [(trusted_good + all_bad) / 2]


def _non_negative_risk(
    prior: float, trusted_good: np.ndarray, all_bad: np.ndarray
) -> list[np.ndarray]:
    """Return the positive-class risk without and with the unbiased estimate of the negative-class risk.

    The non-negative PU risk is the larger of the two.
    """
    # The losses for the two labels sum to one. They share the same curvature bound, which is not subtracted.
    correction = trusted_good.copy()
    correction[0] -= 1
    return [prior * trusted_good, prior * trusted_good + all_bad + prior * correction]


def _score_histograms(
    features: np.ndarray, is_trusted: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    scores = sigmoid(features @ weights)
    return np.concatenate(
        [
            np.histogram(subset, SCORE_BINS, (0, 1))[0]
            for subset in (scores[is_trusted], scores)
        ]
    )
