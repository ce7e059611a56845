"""Weak supervision: learning from labeller votes without ground truth (Dawid and Skene, 1979; Ratner et al., 2016).

Spark aggregates all candidate spans into counts per pattern of votes and traits. The number of patterns is
bounded by their definition, not by the corpus size, so both models are cheap to fit on the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from duebook.llm.logistic import fit_logistic, sigmoid

# Each labeller has a prior accuracy of 80%, weighted as ten pseudo-votes plus a tenth of the votes it casts,
# so that a single large cluster of noisy spans cannot pull the estimate down to chance.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 10
_PRIOR_POSITIVE_RATE = 0.1
_MAX_ITERATIONS = 500
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class SpanClassifier:
    """Each labeller's accuracy when it does not abstain, and the final classifier's weight for each feature."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the probability that a span is PII, given its ``votes`` and ``traits`` struct columns."""
        return 1 / (
            1 + exp(-sum(col(name) * weight for name, weight in self.weights.items()))
        )


def fit_span_classifier(spans: DataFrame) -> SpanClassifier:
    """Estimate labeller accuracies from ``votes``, then train a classifier on the resulting soft labels.

    The final classifier is a logistic regression that also uses the span's binary ``traits``. It is initialised
    with the label model's weights, which therefore still apply wherever the corpus provides little evidence.
    """
    labellers, traits = (
        spans.schema[name].dataType.names for name in ("votes", "traits")
    )
    feature_cols = [f"votes.{name}" for name in labellers] + [
        f"traits.{name}" for name in traits
    ]
    patterns = np.array(spans.groupBy(*feature_cols).count().collect(), float).reshape(
        -1, len(feature_cols) + 1
    )
    patterns = patterns[np.lexsort(patterns.T)]
    features = patterns[:, :-1]
    counts = patterns[:, -1]

    accuracies, soft_labels = estimate_labeller_accuracies(
        features[:, : len(labellers)], counts
    )
    initial_weights = np.append(_log_odds(accuracies), np.zeros(len(traits)))
    weights = fit_logistic(features, soft_labels, _L2_PENALTY, counts, initial_weights)
    return SpanClassifier(
        dict(zip(labellers, accuracies.tolist(), strict=True)),
        dict(zip(feature_cols, weights.tolist(), strict=True)),
    )


def estimate_labeller_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeller's accuracy and each pattern's probability of being positive by expectation-maximisation.

    ``votes`` has one row of 1, -1 or 0 per pattern, and ``counts`` holds the pattern frequencies. Labeller errors
    are assumed independent, and a span without votes has probability 0.5. Accuracies are floored at 0.5, so a
    labeller that is outvoted on many noisy spans can drop to zero weight, but its votes are never inverted.
    """
    n_votes = counts @ np.abs(votes)
    prior_weight = _PRIOR_VOTES + _PRIOR_POSITIVE_RATE * n_votes
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        posterior = sigmoid(votes @ _log_odds(accuracies))
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        accuracies, previous = (
            np.maximum(
                (n_correct + prior_weight * _PRIOR_ACCURACY) / (n_votes + prior_weight),
                0.5,
            ),
            accuracies,
        )
        if np.abs(accuracies - previous).max() < 1e-9:
            break
    return accuracies, sigmoid(votes @ _log_odds(accuracies))


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
