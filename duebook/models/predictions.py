"""Predict a loan's future delinquency from its history to date.

Each model is trained on outcomes known by a split date and scores loan months from that date on.
Features are point-in-time correct: no score uses features dated after the month being scored.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import date_literal
from duebook.functions.delinquency import bad_flag
from duebook.functions.numbers import clamp
from duebook.models.scorecard import Feature, Scorecard
from duebook.operators.histories import loan_history_window, previous_month_value
from duebook.operators.silver import deduplicate_loan_months
from duebook.policy import (
    BAD_DPD,
    FINAL_INSTALLMENT,
    MIN_AMOUNT,
    STANDARD_LABEL,
    LabelDefinition,
)
from duebook.sources.scratch import materialize

_AMOUNTS = ("loan_amt", "due_amt", "paid_amt", "overdue_amt")
_FEATURE_INPUT_COLUMNS = ("tenure", "mob", *_AMOUNTS, "installments_missed", "dpd")


def build_behaviour_features(months_ahead: int) -> list[Feature]:
    """Build the features for predicting a loan's state ``months_ahead`` months later."""
    matures = f"tenure > 0 AND tenure - {months_ahead} < mob"
    outcome_in_march = f"month(add_months(snapshot_date, {months_ahead})) = 3"
    return [
        Feature("owing", "owes"),
        Feature("missed", "if(owes, installments_missed, 0)", top=10),
        Feature("missed_several", "installments_missed >= 2"),
        Feature("owing_with_nothing_due", "owes AND dpd IS NULL"),
        Feature("paid_nothing", "owes AND due_amt > 0 AND paid_amt <= 0"),
        Feature("in_credit", "overdue_amt < 0"),
        Feature("cured_months", "if(owes, 0, months_owing)", top=4),
        Feature("size", "if(loan_amt > 0, rint(log2(loan_amt / 1000)), 3)", top=6),
        # Nothing is due after maturity, so arrears then count as zero missed installments.
        Feature("matures", matures),
        # A single installment missed over February is less than 30 days past due.
        Feature("short_month", f"NOT owes AND {outcome_in_march}"),
    ]


def _with_cumulative_arrears(loan_months: DataFrame) -> DataFrame:
    """Add an arrears flag (``owes``) and a running count of months in arrears."""
    flagged = loan_months.withColumn("owes", F.col("overdue_amt") >= MIN_AMOUNT)
    return flagged.withColumn(
        "months_owing", F.count_if("owes").over(loan_history_window())
    )


def _with_later_outcome(
    silver: DataFrame, mob: int, outcome_mob: int, outcome: Column
) -> DataFrame:
    """Pair each loan's first snapshot at ``mob`` with its first ``outcome`` at ``outcome_mob``."""
    loan_window = Window.partitionBy("loan_id")

    def min_at_mob(target_mob: int, value: Column) -> Column:
        return F.min(F.when(F.col("mob") == target_mob, value)).over(loan_window)

    dated_outcome = F.struct(
        F.col("snapshot_date").alias("outcome_date"), outcome.alias("outcome")
    )
    loan_months = deduplicate_loan_months(silver, *_FEATURE_INPUT_COLUMNS).filter(
        f"mob <= {mob} OR mob = {outcome_mob}"
    )
    paired = _with_cumulative_arrears(loan_months).withColumns(
        {
            "scored_on": min_at_mob(mob, F.col("snapshot_date")),
            "later": min_at_mob(outcome_mob, dated_outcome),
        }
    )
    valid_pairs = paired.filter(
        "snapshot_date = scored_on AND later.outcome_date > scored_on"
    )
    return valid_pairs.select("*", "later.*").drop("later")


def _train_and_score(
    examples: DataFrame, months_ahead: int, split_date: date, top_outcome: int = 1
) -> DataFrame:
    """Train up to the split date; return rows from then on with expected outcome as ``score``."""
    examples = materialize(examples)
    training_df = examples.filter(F.col("outcome_date") <= date_literal(split_date))
    # A count out of n is as informative as n binary outcomes, so it needs less regularisation.
    target = F.col("outcome") / top_outcome
    penalty = 1 / top_outcome
    model = Scorecard.fit(
        training_df, build_behaviour_features(months_ahead), target, penalty
    )
    scoring_df = examples.filter(F.col("snapshot_date") >= date_literal(split_date))
    return scoring_df.withColumn("score", model.score() * top_outcome)


def predict_label(
    silver: DataFrame,
    split_date: date,
    at_mob: int = 3,
    definition: LabelDefinition = STANDARD_LABEL,
) -> DataFrame:
    """Score loans at ``at_mob`` for the probability of a bad label, alongside the actual label."""
    examples = _with_later_outcome(
        silver, at_mob, definition.mob, bad_flag(definition.dpd)
    )
    scored = _train_and_score(examples, definition.mob - at_mob, split_date)
    return scored.selectExpr("loan_id", "scored_on", "outcome AS label", "score")


def predict_final_missed(
    silver: DataFrame,
    split_date: date,
    at_mob: int = STANDARD_LABEL.mob,
    final_mob: int = FINAL_INSTALLMENT,
) -> DataFrame:
    """Predict each loan's missed installments at ``final_mob`` from its history to ``at_mob``."""
    missed = clamp("installments_missed", 0, final_mob)
    examples = _with_later_outcome(silver, at_mob, final_mob, missed)
    return _train_and_score(
        examples, final_mob - at_mob, split_date, top_outcome=final_mob
    ).select(
        "loan_id",
        "scored_on",
        missed.alias("missed_now"),
        F.col("outcome").alias("missed_final"),
        F.col("score").alias("predicted_missed"),
    )


def predict_next_month(
    silver: DataFrame, split_date: date, threshold: int = BAD_DPD
) -> DataFrame:
    """Predict, for each loan month, the probability that the loan is bad at the next snapshot."""
    examples = _with_cumulative_arrears(
        deduplicate_loan_months(silver, *_FEATURE_INPUT_COLUMNS)
    ).withColumns(
        {
            "outcome": previous_month_value(bad_flag(threshold)),
            "outcome_date": previous_month_value("snapshot_date"),
        }
    )
    return _train_and_score(examples, 1, split_date).select(
        "loan_id",
        "snapshot_date",
        bad_flag(threshold).alias("bad_now"),
        F.col("outcome").alias("bad_next"),
        "score",
    )
