"""Logistic regression on binned features, trained from a single aggregation of the rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_MAX_NEWTON_ITERATIONS = 100
_INTERCEPT_PENALTY = 1e-2


@dataclass(frozen=True)
class Feature:
    """A SQL expression cast to an integer and clamped between 0 and ``top``. Null becomes 0."""

    name: str
    sql: str
    top: int = 1

    @property
    def binned(self) -> str:
        return f"least(greatest(try_cast({self.sql} AS int), 0), {self.top})"


@dataclass(frozen=True)
class Scorecard:
    """A linear model of log-odds: an intercept plus a coefficient (``points``) per feature."""

    intercept: float
    points: dict[Feature, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[Feature],
        target: Column,
        penalty: float = 1.0,
    ) -> "Scorecard":
        """Fit the model to a target between 0 and 1, with a ridge penalty on the coefficients.

        The row count and target sum per feature combination are sufficient statistics, so the
        result equals a fit on all rows. The feature ranges bound the number of combinations.
        """
        grouped = df.groupBy(
            *(F.expr(f"{feature.binned} AS {feature.name}") for feature in features)
        )
        totals = grouped.agg(F.count("*"), F.sum(target)).collect()
        stats = np.array(sorted(totals), dtype=float).reshape(-1, len(features) + 2)
        intercept, *points = _fit_logistic_regression(
            stats[:, :-2], stats[:, -2], stats[:, -1], penalty
        ).tolist()
        return cls(intercept, dict(zip(features, points, strict=True)))

    def score(self) -> Column:
        """Return the prediction, which is never null and is 0.5 if the training set was empty."""
        terms = (
            f"{points!r}D * {feature.binned}" for feature, points in self.points.items()
        )
        return F.expr(f"1 / (1 + exp(-({self.intercept!r}D + {' + '.join(terms)})))")


def _fit_logistic_regression(
    features: np.ndarray, counts: np.ndarray, target_sums: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the penalised log loss by Newton's method, halving steps that overshoot."""
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.array([_INTERCEPT_PENALTY] + [penalty] * features.shape[1])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            counts @ np.logaddexp(0, logits)
            - target_sums @ logits
            + ridge @ weights**2 / 2
        )

    weights = np.zeros(len(ridge))
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (counts * probs - target_sums) + ridge * weights
        hessian = (design.T * (counts * probs * (1 - probs))) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    else:
        log.warning(
            "the scorecard's points were still moving after %d steps",
            _MAX_NEWTON_ITERATIONS,
        )
    return weights
