"""Decompose bad rates into loan age and vintage (origination month) effects."""

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.curves import vintage_curves
from duebook.policy import BAD_DPD, FINAL_INSTALLMENT
from duebook.sources.local import create_local_df

log = logging.getLogger(__name__)

_EFFECTS_COLUMNS = {
    "vintage": "date",
    "mob": "int",
    "row_count": "bigint",
    "bad_rows": "bigint",
    "vintage_factor": "double",
    "mob_factor": "double",
    "fitted_rate": "double",
}

# Convergence is slow when the exact fit requires an infinite factor, so after _TIGHT_SWEEPS
# iterations the marginal totals only need to match within the loose tolerance.
_TIGHT_SWEEPS, _MOST_SWEEPS = 1_000, 1_000_000
_TIGHT, _LOOSE = 1e-9, 5e-4


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
    )


def fit_factors(counts: np.ndarray, bads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit multiplicative row and column factors that reproduce the marginal totals of ``bads``.

    Uses iterative proportional fitting, which finds the Poisson maximum-likelihood estimate.
    Row factors are scaled to a weighted mean of 1, so column factors can be read as bad rates.
    """
    row_bads = bads.sum(axis=1)
    column_bads = bads.sum(axis=0)
    column_factors = np.ones(counts.shape[1])
    for iteration in range(_MOST_SWEEPS):
        row_factors = _safe_divide(row_bads, counts @ column_factors)
        column_factors = _safe_divide(column_bads, row_factors @ counts)
        tolerance = _TIGHT if iteration < _TIGHT_SWEEPS else _LOOSE
        if np.allclose(
            row_factors * (counts @ column_factors), row_bads, tolerance, tolerance
        ):
            if tolerance == _LOOSE:
                log.warning(
                    "the age and vintage factors meet their margins only within %g",
                    _LOOSE,
                )
            scale = (
                np.average(row_factors, weights=counts.sum(axis=1))
                if bads.any()
                else 1.0
            )
            return row_factors / scale, column_factors * scale
    raise ArithmeticError("the age and vintage factors did not converge")


def fit_age_vintage_effects(
    silver: DataFrame, threshold: int = BAD_DPD, max_mob: int = FINAL_INSTALLMENT
) -> DataFrame:
    """Return both factors and the fitted bad rate per vintage and month on book, from month 1.

    The fit uses one pair of counts per vintage and age, regardless of portfolio size.
    """
    curves = vintage_curves(silver.filter(F.col("mob").between(1, max_mob)), threshold)
    cells = sorted(curves.select("vintage", "mob", "row_count", "bad_rows").collect())
    vintage_index = {
        vintage: i for i, vintage in enumerate(sorted({cell.vintage for cell in cells}))
    }
    counts = np.zeros((2, len(vintage_index), max_mob))
    for vintage, mob, row_count, bad_count in cells:
        counts[:, vintage_index[vintage], mob - 1] = row_count, bad_count

    vintage_factors, mob_factors = fit_factors(*counts)
    factors = (
        (vintage_factors[vintage_index[cell.vintage]], mob_factors[cell.mob - 1])
        for cell in cells
    )
    fitted_rows = [
        (*cell, a, b, a * b) for cell, (a, b) in zip(cells, factors, strict=True)
    ]
    return create_local_df(silver.sparkSession, fitted_rows, _EFFECTS_COLUMNS)
