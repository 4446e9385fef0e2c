"""Model the loan portfolio as a Markov chain over ageing buckets, using observed roll rates."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import date_literal
from duebook.functions.delinquency import BUCKETS, DEFAULTED
from duebook.operators.histories import count_bucket_transitions
from duebook.sources.local import create_local_df


@dataclass(frozen=True)
class RollChain:
    """Transition counts between buckets, and the loan count per bucket on the as-of date."""

    moves: np.ndarray
    book: np.ndarray

    @classmethod
    def observe(cls, silver: DataFrame, as_of_date: date) -> "RollChain":
        """Count transitions up to ``as_of_date`` and loans per bucket on that date, in one pass."""
        history = silver.filter(F.col("snapshot_date") <= date_literal(as_of_date))
        totals = (
            count_bucket_transitions(history, as_of_date)
            .groupBy("from_bucket", "to_bucket")
            .sum("loans")
        )
        transitions = np.zeros((len(BUCKETS), len(BUCKETS)))
        bucket_counts = np.zeros(len(BUCKETS))
        for source, target, loan_count in totals.collect():
            if target is None:
                bucket_counts[BUCKETS.index(source)] = loan_count
            else:
                transitions[BUCKETS.index(source), BUCKETS.index(target)] = loan_count
        return cls(transitions, bucket_counts)

    @property
    def shares(self) -> np.ndarray:
        """The monthly transition matrix. Buckets with no observed transitions are absorbing."""
        transitions = self.moves + np.diag(self.moves.sum(axis=1) == 0)
        return transitions / transitions.sum(axis=1, keepdims=True)

    def default_chances(self) -> np.ndarray:
        """Return each bucket's lifetime default probability, solved exactly without iteration."""
        transition_matrix = self.shares
        default_index = BUCKETS.index(DEFAULTED)
        probs = np.eye(len(BUCKETS))[default_index]
        # Buckets that can't reach default stay at 0; including them could make the system singular.
        paths = np.linalg.matrix_power(
            np.eye(len(BUCKETS)) + (transition_matrix > 0), len(BUCKETS)
        )
        at_risk = (paths[:, default_index] > 0) & (probs == 0)
        coefficients = (
            np.eye(at_risk.sum()) - transition_matrix[np.ix_(at_risk, at_risk)]
        )
        probs[at_risk] = np.linalg.solve(
            coefficients, transition_matrix[at_risk, default_index]
        )
        return probs.clip(0, 1)

    def book_after(self, months: int) -> np.ndarray:
        """Return expected loan counts per bucket after ``months``, assuming no new originations."""
        return self.book @ np.linalg.matrix_power(self.shares, months)


def default_chances(silver: DataFrame, as_of_date: date) -> DataFrame:
    """Return lifetime default probabilities for non-default buckets with observed transitions."""
    chain = RollChain.observe(silver, as_of_date)
    rows = zip(
        BUCKETS, map(int, chain.moves.sum(axis=1)), chain.default_chances(), strict=True
    )
    observed = [
        (name, count, prob) for name, count, prob in rows if count and name != DEFAULTED
    ]
    schema = {"bucket": "string", "moves": "bigint", "default_chance": "double"}
    return create_local_df(silver.sparkSession, observed, schema)


def forecast_buckets(
    silver: DataFrame, as_of_date: date, months: int = 12
) -> DataFrame:
    """Forecast the expected loan count per bucket for each month after ``as_of_date``."""
    chain = RollChain.observe(silver, as_of_date)
    rows = [
        (months_ahead, bucket, expected_loans)
        for months_ahead in range(1, months + 1)
        for bucket, expected_loans in zip(
            BUCKETS, chain.book_after(months_ahead), strict=True
        )
    ]
    schema = {"months_ahead": "int", "bucket": "string", "expected_loans": "double"}
    return create_local_df(silver.sparkSession, rows, schema)
