"""Detect personal data (PII) without labelled examples, using weak supervision to weight labeler votes."""

from collections import Counter
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from rankcast.llm.arrays import sigmoid
from rankcast.llm.corpus import (
    arrow_schema,
    map_chunks,
    apply_chunked_udf,
    text_or_empty,
)
from rankcast.llm.labelers import (
    DETECTORS,
    KINDS,
    TRAIT_CARDINALITIES,
    Candidate,
    find_candidates,
)

# Label model priors, and their strength as an equivalent number of candidates.
PRIOR_RELIABILITY = 0.9
PRIOR_POSITIVE_RATE = 0.3
PRIOR_PSEUDOCOUNT = 20

# These bounds keep a candidate with no positive votes below 0.5 probability, and one with two from being ruled out.
POSITIVE_RATE_RANGE = (0.05, 0.4)
RELIABILITY_RANGE = (0.5, 0.99)

ITERATIONS = 200
TRAIT_PENALTY = 0.02

N_LABELERS = 3
N_FEATURES = 1 + N_LABELERS + sum(TRAIT_CARDINALITIES)
SPANS_DDL = (
    "array<struct<kind: string, start: int, end: int, certain: boolean, score: double>>"
)


class PersonalDataModel(NamedTuple):
    """Per-detector labeler reliabilities (regex, gazetteer and context) and span classifier weights."""

    reliabilities: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "PersonalDataModel":
        """Fit the model to the labeler votes on every candidate in the corpus.

        Spark counts candidates grouped by votes and traits, giving at most 3,456 groups per detector.
        Expectation-maximisation estimates reliabilities and soft labels from those counts, and a logistic
        classifier is fitted to the soft labels. A detector with no candidates falls back to the priors.
        """
        ddl = "detector int, votes array<int>, traits array<int>, count long"
        partial_counts = map_chunks(
            documents.select(_valid_utf8_text()), _count_candidates, ddl
        )
        rows = sorted(
            partial_counts.groupBy("detector", "votes", "traits")
            .agg(F.sum("count").alias("total"))
            .collect()
        )
        reliabilities, weights = [], []
        for detector_index in range(len(DETECTORS)):
            detector_rows = [row for row in rows if row.detector == detector_index]
            votes = np.array([row.votes for row in detector_rows], int).reshape(
                -1, N_LABELERS
            )
            traits = np.array([row.traits for row in detector_rows], int).reshape(
                -1, len(TRAIT_CARDINALITIES)
            )
            counts = np.array([row.total for row in detector_rows])
            positive_rate, reliability = estimate_reliabilities(votes, counts)
            reliabilities.append(reliability)
            vote_weights = _logit(
                np.append(np.clip(positive_rate, *POSITIVE_RATE_RANGE), reliability)
            )
            weights.append(
                _train_classifier(_build_features(votes, traits), counts, vote_weights)
            )
        return cls(np.array(reliabilities), np.array(weights))

    def find(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add a `spans` column with fields `kind`, `start`, `end`, `certain` and `score`, sorted by start and kind.

        Spans marked `certain` are emails, IP addresses, card numbers and international phone numbers that pass
        format and checksum validation. They are always reported and may overlap each other. Other candidates are
        added in descending score order if they score at least `min_score` and overlap no selected span. Offsets
        are in code points, and `end` is exclusive.

        Null or empty texts have no spans, and long texts are not truncated. Ids are ignored, so duplicate rows get
        identical results. Columns other than `spans` are preserved. Empty input produces empty output.
        """
        weights = self.weights
        arrow_type = arrow_schema(f"spans {SPANS_DDL}").types[0]

        def detect_spans(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _select_spans(candidates, weights, min_score)
                    for candidates in _extract_candidates(texts)
                ],
                arrow_type,
            )

        return documents.withColumn(
            "spans", apply_chunked_udf(detect_spans, SPANS_DDL, _valid_utf8_text())
        )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate the positive rate and each labeler's accuracy when it does not abstain (Dawid and Skene, 1979)."""
    positive_rate = PRIOR_POSITIVE_RATE
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(ITERATIONS):
        expected_positives = counts * sigmoid(
            _logit(positive_rate) + votes @ _logit(reliability)
        )
        expected_correct = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        reliability = np.clip(
            _smooth_rate(expected_correct, counts @ (votes != 0), PRIOR_RELIABILITY),
            *RELIABILITY_RANGE,
        )
        positive_rate = _smooth_rate(
            expected_positives.sum(), counts.sum(), PRIOR_POSITIVE_RATE
        )
    return positive_rate, reliability


def _smooth_rate(successes: np.ndarray, trials: np.ndarray, prior: float) -> np.ndarray:
    return (successes + prior * PRIOR_PSEUDOCOUNT) / (trials + PRIOR_PSEUDOCOUNT)


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _build_features(votes: np.ndarray, traits: np.ndarray) -> np.ndarray:
    one_hot_traits = [
        np.eye(cardinality)[values]
        for cardinality, values in zip(TRAIT_CARDINALITIES, traits.T)
    ]
    return np.column_stack([np.ones(len(votes)), votes, *one_hot_traits])


def _train_classifier(
    features: np.ndarray, counts: np.ndarray, vote_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to the soft labels, initialized at and regularized towards the vote-only weights.

    The training set is augmented with copies of each candidate that mask one labeler's vote. This makes the
    classifier learn from span traits, which helps when the labelers give little signal.
    """
    prior_weights = np.pad(vote_weights, (0, N_FEATURES - len(vote_weights)))
    views = [
        features,
        *(
            features * (np.arange(N_FEATURES) != 1 + labeler)
            for labeler in range(N_LABELERS)
        ),
    ]
    samples = np.concatenate(views)
    targets = np.tile(sigmoid(features @ prior_weights), len(views))
    sample_weights = np.tile(
        counts / (counts.sum() + PRIOR_PSEUDOCOUNT), len(views)
    ) / len(views)
    weights = prior_weights
    ridge = TRAIT_PENALTY * np.eye(N_FEATURES)
    # The logistic loss has curvature at most 1/4, so steps using this fixed Hessian bound always decrease the loss.
    hessian_bound = (samples.T * sample_weights) @ samples / 4 + ridge
    for _ in range(ITERATIONS):
        gradient = samples.T @ (
            sample_weights * (sigmoid(samples @ weights) - targets)
        ) + ridge @ (weights - prior_weights)
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def _extract_candidates(texts: pa.Array) -> list[list[Candidate]]:
    @cache
    def find_matching_indices(trigger: str) -> list[int]:
        return pc.indices_nonzero(pc.match_substring_regex(texts, trigger)).to_pylist()

    candidates_by_text = [[] for _ in range(len(texts))]
    for detector_index, detector in enumerate(DETECTORS):
        for text_index in find_matching_indices(detector.trigger):
            candidates_by_text[text_index] += find_candidates(
                texts[text_index].as_py(), detector_index
            )
    return candidates_by_text


def _count_candidates(chunk: pa.RecordBatch) -> dict:
    counts = Counter(
        candidate[2:]
        for candidates in _extract_candidates(chunk["text"])
        for candidate in candidates
    )
    columns = {
        name: [key[index] for key in counts]
        for index, name in enumerate(Candidate._fields[2:])
    }
    return columns | {"count": list(counts.values())}


def _select_spans(
    candidates: list[Candidate], weights: np.ndarray, min_score: float
) -> list[tuple]:
    if not candidates:
        return []
    _, ends, detectors, votes, traits = map(np.array, zip(*candidates))
    scores = sigmoid(
        (_build_features(votes, traits) * weights[detectors]).sum(axis=1)
    ).tolist()
    covered, selected = np.zeros(ends.max(), bool), []
    for score, span in sorted(
        zip(scores, candidates),
        key=lambda entry: (not entry[1].is_certain, -entry[0], entry[1]),
    ):
        if span.is_certain or (
            score >= min_score and not covered[span.start : span.end].any()
        ):
            covered[span.start : span.end] = True
            selected.append(
                (
                    DETECTORS[span.detector].kind,
                    span.start,
                    span.end,
                    span.is_certain,
                    score,
                )
            )
    return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0])))
