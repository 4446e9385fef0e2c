"""A sparse, interpretable rule ensemble (Friedman and Popescu, 2008), compiled to Spark columns.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. Lasso logistic regression then selects a small subset of them.
"""

import json
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.llm.support.training import (
    fit_lasso_logistic,
    prior_log_odds,
    probability,
    sigmoid,
)

_LEARNING_RATE = 0.3
_FEATURE_FRACTION = 0.5
_MIN_LEAF_ROWS = 2
_MIN_SPLIT_GAIN = 0.5


class Condition(NamedTuple):
    """A threshold test: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


type Rule = tuple[Condition, ...]


def evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    """Return whether each row meets all conditions, given a struct column or a dict of arrays."""
    predicates = ((features[c.feature] > c.threshold) == c.above for c in rule)
    return reduce(operator.and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds are the intercept plus the weights of matching rules."""

    intercept: float
    rules: Sequence[tuple[Rule, float]]

    def score(self, features: Column) -> Column:
        """Return the probability of label 1 as a native Spark expression over a feature struct."""
        terms = (
            F.when(evaluate_rule(rule, features), weight).otherwise(0)
            for rule, weight in self.rules
        )
        return probability(_balanced_sum([F.lit(self.intercept), *terms]))

    def to_json(self) -> str:
        """Serialise the ensemble at full precision, so scores are identical after a round trip."""
        rules = [
            {
                "weight": weight,
                "conditions": [condition._asdict() for condition in rule],
            }
            for rule, weight in self.rules
        ]
        return json.dumps({"intercept": self.intercept, "rules": rules}, indent=2)

    @classmethod
    def from_json(cls, text: str | bytes) -> "RuleEnsemble":
        """Deserialise an ensemble written by :meth:`to_json`."""
        payload = json.loads(text)
        rules = [
            (
                tuple(Condition(**condition) for condition in rule["conditions"]),
                rule["weight"],
            )
            for rule in payload["rules"]
        ]
        return cls(payload["intercept"], rules)

    def __str__(self) -> str:
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def _balanced_sum(terms: Sequence[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def fit_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int,
    depth: int,
    penalty: float,
) -> RuleEnsemble:
    """Fit an ensemble with rules sorted by descending absolute weight.

    The model is intercept-only unless both classes are present.
    """
    # Deduplicate rules that cover the same rows, keeping the shortest.
    by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(
        set(_generate_boosted_rules(features, labels, trees, depth)),
        key=_rule_complexity_key,
    ):
        by_coverage.setdefault(
            np.packbits(evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(by_coverage.values())

    design_matrix = np.empty((len(labels), len(rules)), order="F")
    for column, rule in enumerate(rules):
        design_matrix[:, column] = evaluate_rule(rule, features)
    support = design_matrix.sum(axis=0) / max(len(labels), 1)
    design_matrix -= support
    intercept, weights = fit_lasso_logistic(
        design_matrix, labels, penalty * len(labels) ** 0.5
    )
    selected_rules = [
        (rules[i], float(weights[i]))
        for i in np.argsort(-np.abs(weights))
        if weights[i]
    ]
    return RuleEnsemble(float(intercept - support @ weights), selected_rules)


def _rule_complexity_key(rule: Rule) -> tuple:
    return len(rule), rule


def _generate_boosted_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, trees: int, depth: int
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the path to each non-root node as a candidate rule."""
    rng = np.random.default_rng(0)
    sorted_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    margins = np.full(len(labels), prior_log_odds(labels))
    for _ in range(trees):
        probs = sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sampled_features = rng.permutation(list(features))[
            : round(_FEATURE_FRACTION * len(features)) or 1
        ]
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            node_indices = {
                str(name): sorted_indices[name][node_mask[sorted_indices[name]]]
                for name in sampled_features
            }
            split = (
                _find_best_split(features, node_indices, residuals, hessians)
                if len(path) < depth
                else None
            )
            if split is None:
                leaf_value = residuals[node_mask].sum() / (
                    hessians[node_mask].sum() + 1
                )
                margins[node_mask] += _LEARNING_RATE * leaf_value
                continue
            for condition in split, split._replace(above=False):
                yield (child_path := tuple(sorted((*path, condition))))
                nodes.append(
                    (child_path, node_mask & evaluate_rule((condition,), features))
                )


def _find_best_split(
    features: dict[str, np.ndarray],
    sorted_indices: dict[str, np.ndarray],
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Condition | None:
    """Find the split with the highest second-order gain, midway between two adjacent values."""
    best_split, best_gain = None, _MIN_SPLIT_GAIN
    for name, rows in sorted_indices.items():
        values = features[name][rows]
        candidates = np.flatnonzero(values[1:] > values[:-1])
        candidates = candidates[
            (candidates + 1 >= _MIN_LEAF_ROWS)
            & (candidates < len(rows) - _MIN_LEAF_ROWS)
        ]
        if not len(candidates):
            continue
        cum_residual = np.cumsum(residuals[rows])
        cum_hessian = np.cumsum(hessians[rows])
        gains = (
            cum_residual[candidates] ** 2 / (cum_hessian[candidates] + 1)
            + (cum_residual[-1] - cum_residual[candidates]) ** 2
            / (cum_hessian[-1] - cum_hessian[candidates] + 1)
            - cum_residual[-1] ** 2 / (cum_hessian[-1] + 1)
        )
        if gains.max() > best_gain:
            split_index = candidates[gains.argmax()]
            best_split = Condition(
                name, True, float(values[split_index] + values[split_index + 1]) / 2
            )
            best_gain = gains.max()
    return best_split
