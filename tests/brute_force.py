"""Brute-force reference implementations of the statistics, for small datasets."""

import numpy as np

from rankcast.domain import FEATURES, LABEL


def auc(labels, scores):
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def log_losses(labels, probabilities):
    return -np.log(np.where(np.asarray(labels) == 1, probabilities, 1 - probabilities))


def fit_isotonic(positives, counts):
    """Fit non-decreasing rates by least-squares isotonic regression, using the min-max formula."""
    cum_positives = np.r_[0, np.cumsum(positives)]
    cum_counts = np.r_[0, np.cumsum(counts)]
    interval_rates = (
        (cum_positives[end:] - cum_positives[:end, None])
        / (cum_counts[end:] - cum_counts[:end, None])
        for end in range(1, len(cum_counts))
    )
    return [float(rates.min(axis=1).max()) for rates in interval_rates]


class ReferenceLogisticRegression:
    """Class-balanced, L2-regularised logistic regression, fitted to convergence on a pandas DataFrame."""

    def __init__(self, rows, features=FEATURES, loss_weight=1.0):
        self.features = list(features)
        self.means = rows[self.features].mean()
        self.deviations = (
            rows[self.features]
            .std(ddof=0)
            .where(rows[self.features].nunique() > 1, 1.0)
        )
        inputs = self._inputs(rows)
        labels = rows[LABEL].to_numpy()
        weights = loss_weight * len(rows) / (2 * np.bincount(labels)[labels])
        penalty_matrix = np.diag([1.0] * len(self.features) + [0.0])
        self.terms = np.zeros(len(penalty_matrix))
        for _ in range(300):
            probabilities = self.chances(rows)
            gradient = (
                inputs.T @ (weights * (probabilities - labels))
                + penalty_matrix @ self.terms
            )
            if np.abs(gradient).max() < 1e-9:
                return
            hessian = (
                inputs.T
                @ (inputs * (weights * probabilities * (1 - probabilities))[:, None])
                + penalty_matrix
            )
            self.terms -= np.linalg.solve(hessian, gradient) / 2
        raise AssertionError("The gradient did not vanish.")

    def chances(self, rows):
        return (1 + np.tanh((self._inputs(rows) * self.terms).sum(axis=1) / 2)) / 2

    def auc(self, rows):
        return auc(rows[LABEL], self.chances(rows))

    def log_losses(self, rows):
        return log_losses(rows[LABEL], self.chances(rows))

    def _inputs(self, rows):
        return (
            ((rows[self.features] - self.means) / self.deviations)
            .assign(intercept=1.0)
            .to_numpy(dtype=float)
        )
