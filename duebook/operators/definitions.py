"""Compare candidate label definitions on loans whose outcome is known."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.delinquency import is_bad
from duebook.functions.numbers import sum_where
from duebook.operators.curves import bad_rate_by_threshold
from duebook.operators.filters import filter_completed_loans, filter_has_loan_id
from duebook.operators.gold import create_definitions_df
from duebook.policy import BAD_DPD, COHORT_CUTOFF, FINAL_INSTALLMENT, LabelDefinition

_DEFINITION_COLUMNS = ["dpd_threshold", "label_mob"]
_LEVELLED_OFF = "levelled_off"
_NO_BAD_ROWS = "no_bad_rows"

# The outcome that a label is meant to predict.
FINAL_OUTCOME = LabelDefinition(BAD_DPD, FINAL_INSTALLMENT)


def _max_dpd_at_mob(mob: int) -> Column:
    """Return the maximum days past due at a month on book, or null if the loan has no such row.

    A null ``dpd`` is treated as negative infinity, so it is below every threshold.
    """
    return F.max(F.when(F.col("mob") == mob, F.coalesce("dpd", F.lit(-math.inf))))


def backtest(
    silver: DataFrame,
    definitions: Sequence[LabelDefinition],
    outcome: LabelDefinition = FINAL_OUTCOME,
    cutoff: date = COHORT_CUTOFF,
) -> DataFrame:
    """Compute each definition's confusion matrix, precision and recall against the outcome.

    Loans are shuffled once to get their maximum days past due at each relevant month on book.
    Definitions are then joined to a histogram of those values, so adding more is cheap.
    """
    mobs = sorted({definition.mob for definition in (*definitions, outcome)})
    cohort = filter_has_loan_id(filter_completed_loans(silver, cutoff)).filter(
        F.col("mob").isin(mobs)
    )
    loans = cohort.groupBy("loan_id").agg(
        F.map_from_arrays(F.lit(mobs), F.array(*map(_max_dpd_at_mob, mobs))).alias(
            "ages"
        ),
        _max_dpd_at_mob(outcome.mob).alias("final_dpd"),
    )
    observations = loans.selectExpr(
        "explode(ages) AS (label_mob, dpd)", "final_dpd"
    ).dropna()
    histogram = observations.groupBy(*observations.columns).count()

    predicted_bad = is_bad("dpd_threshold")
    actual_bad = is_bad(outcome.dpd, "final_dpd")
    confusion_conditions = {
        "true_bad": predicted_bad & actual_bad,
        "false_bad": predicted_bad & ~actual_bad,
        "missed_bad": ~predicted_bad & actual_bad,
        "true_good": ~predicted_bad & ~actual_bad,
    }
    joined = create_definitions_df(silver.sparkSession, definitions).join(
        histogram, "label_mob", "left"
    )
    counts = joined.groupBy(*_DEFINITION_COLUMNS).agg(
        *(
            sum_where(condition, "count").alias(name)
            for name, condition in confusion_conditions.items()
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(true_bad, true_bad + false_bad) AS label_precision",
        "try_divide(true_bad, true_bad + missed_bad) AS label_recall",
    )


def assess_definitions(
    silver: DataFrame,
    definitions: Sequence[LabelDefinition],
    max_slope_ratio: float = 0.25,
    min_maturity: float = 0.9,
    final_mob: int = FINAL_INSTALLMENT,
    cutoff: date = COHORT_CUTOFF,
) -> DataFrame:
    """Assess whether each definition's bad-rate curve has levelled off by its month on book.

    ``slope_before`` is the mean monthly increase since the first month with bad rows,
    ``slope_after`` the steepest mean increase to any later month, and ``maturity`` the bad rate as
    a fraction of its peak from that month on. The ``finding`` is ``levelled_off`` if the slopes
    satisfy ``max_slope_ratio`` and maturity is at least ``min_maturity``. Otherwise it is
    ``still_rising``, ``end_of_curve`` if there is no later month to confirm a plateau, or
    ``no_bad_rows``, which also covers months past the final installment.

    Each curve's knee, the first month at which it levels off, is included even if it wasn't
    ``requested``.
    """
    in_term = silver.filter(F.col("mob").between(0, final_mob))
    curves = bad_rate_by_threshold(
        in_term, [definition.dpd for definition in definitions], cutoff
    )
    curve_window = Window.partitionBy("dpd_threshold")
    following_window = curve_window.orderBy("mob").rowsBetween(
        1, Window.unboundedFollowing
    )
    point = F.struct("mob", "bad_rate")
    onset = F.min(F.when(F.col("bad_rows") > 0, point)).over(
        curve_window.orderBy("mob")
    )
    windowed = curves.withColumns(
        {"onset": onset, "later": F.collect_list(point).over(following_window)}
    )
    metrics = windowed.selectExpr(
        "dpd_threshold",
        "mob AS label_mob",
        "row_count",
        "bad_rate",
        "nullif(bad_rate, 0) / greatest(bad_rate, array_max(later.bad_rate)) AS maturity",
        "coalesce(try_divide(bad_rate - onset.bad_rate, mob - onset.mob), 0) AS slope_before",
        "array_max(transform(later, p -> (p.bad_rate - bad_rate) / (p.mob - mob))) AS slope_after",
    )
    has_flattened = F.col("slope_after") <= max_slope_ratio * F.greatest(
        "slope_before", F.lit(0)
    )
    finding = (
        F.when(F.col("maturity").isNull(), _NO_BAD_ROWS)
        .when(F.col("slope_after").isNull(), "end_of_curve")
        .when(has_flattened & (F.col("maturity") >= min_maturity), _LEVELLED_OFF)
        .otherwise("still_rising")
    )
    knee_mob = F.min(F.when(finding == _LEVELLED_OFF, F.col("label_mob"))).over(
        curve_window
    )
    assessed = metrics.withColumns(
        {"finding": finding, "is_knee": F.col("label_mob") == knee_mob}
    )

    requested = create_definitions_df(silver.sparkSession, definitions)
    joined = requested.selectExpr(*_DEFINITION_COLUMNS, "true AS requested").join(
        assessed, _DEFINITION_COLUMNS, "full"
    )
    defaults = {"requested": False, "row_count": 0, "finding": _NO_BAD_ROWS}
    return joined.filter("requested OR is_knee").drop("is_knee").fillna(defaults)


def rank_definitions(assessments: DataFrame) -> DataFrame:
    """Rank the output of one or more :func:`assess_definitions` calls and recommend the best.

    Labels that are available sooner are more useful, so definitions that have levelled off rank
    first, by lowest month on book and then highest DPD threshold. The rest follow by descending
    maturity. If no curve levels off, nothing is recommended.
    """
    value_columns = [
        name for name in assessments.columns if name not in _DEFINITION_COLUMNS
    ]
    deduplicated = assessments.groupBy(*_DEFINITION_COLUMNS).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )
    is_levelled_off = F.col("finding") == _LEVELLED_OFF
    rank_window = Window.orderBy(
        is_levelled_off.desc(),
        F.when(is_levelled_off, F.col("label_mob"))
        .otherwise(-F.col("maturity"))
        .asc_nulls_last(),
        F.desc("dpd_threshold"),
        "label_mob",
    )
    rank = F.row_number().over(rank_window)
    return deduplicated.select(
        *_DEFINITION_COLUMNS,
        F.format_string("%ddpd_%dmob", *_DEFINITION_COLUMNS).alias("label_def"),
        *value_columns,
        rank.alias("rank_no"),
        ((rank == 1) & is_levelled_off).alias("recommended"),
    )
