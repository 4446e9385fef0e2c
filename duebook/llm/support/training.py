"""Sample labelled training data and fit sparse linear classifiers."""

import logging
from collections import deque

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.support.texts import as_text

_log = logging.getLogger(__name__)

MAX_TRAINING_ROWS = 20_000

_MAX_ITERATIONS = 5_000


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` labelled documents, sampled by id hash.

    Labels other than 0 and 1 are ignored. Texts are deduplicated so that a heavily duplicated
    document doesn't dominate training. Conflicting labels resolve to 1.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = labels_by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts_by_id = texts.groupBy("doc_id", "label").agg(F.min(as_text()).alias("text"))
    return texts_by_id.groupBy("text").agg(F.max("label").alias("label"))


def probability(margin: Column) -> Column:
    """Convert a margin to a probability with the logistic function."""
    return 1 / (1 + F.exp(-margin))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one smoothing to keep them finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_lasso_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    l1: float,
    l2: float = 0.0,
    positive: bool = False,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the total log loss plus L1 and L2 penalties.

    Uses proximal gradient descent with spectral step sizes (Wright, Nowak and Figueiredo, 2009).
    ``positive`` constrains the weights to be non-negative. If a class is missing, all weights are zero.
    """
    weights = np.zeros(features.shape[1] + 1)
    weights[0] = prior_log_odds(labels)
    if len(np.unique(labels)) < 2:
        return weights[0], weights[1:]
    is_penalised = np.arange(len(weights)) > 0
    scale = np.sqrt(
        np.append(len(labels), np.einsum("ij,ij->j", features, features)) + 1
    )

    def compute_cost_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features @ params[1:] + params[0]
        errors = sigmoid(margins) - labels
        loss = np.logaddexp(0, margins).sum() - margins @ labels
        cost = loss + l1 * np.abs(params[1:]).sum() + l2 / 2 * params[1:] @ params[1:]
        return cost, np.append(errors.sum(), errors @ features + l2 * params[1:])

    def take_proximal_step(
        params: np.ndarray, gradient: np.ndarray, step_sizes: np.ndarray | float
    ) -> np.ndarray:
        updated = params - step_sizes * gradient
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * l1, 0
        )
        return np.where(
            is_penalised,
            np.maximum(thresholded, 0) if positive else thresholded,
            updated,
        )

    cost, gradient = compute_cost_and_gradient(weights)
    recent_costs = deque([cost], maxlen=10)
    step_size = 0.01
    for _ in range(_MAX_ITERATIONS):
        if (
            np.abs(take_proximal_step(weights, gradient, 1.0) - weights).max()
            < 0.05 * l1
        ):
            break
        trial_weights = take_proximal_step(weights, gradient, step_size / scale)
        cost, trial_gradient = compute_cost_and_gradient(trial_weights)
        delta = trial_weights - weights
        squared_distance = delta @ (scale * delta)
        if cost > max(recent_costs) - 1e-4 * squared_distance / step_size:
            step_size /= 2
            continue
        step_size = min(
            squared_distance / max(delta @ (trial_gradient - gradient), 1e-300), 1e4
        )
        weights, gradient = trial_weights, trial_gradient
        recent_costs.append(cost)
    else:
        _log.warning("the weights had not settled after %d steps", _MAX_ITERATIONS)
    return float(weights[0]), weights[1:]
