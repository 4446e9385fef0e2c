"""Detect anomalous loan amounts with histogram-based outlier scores (Goldstein & Dengel, 2012)."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.operators.histories import previous_month
from duebook.operators.silver import deduplicate_loan_months
from duebook.policy import MIN_AMOUNT
from duebook.schema import LOAN_MONTH_KEY
from duebook.sources.scratch import materialize

_AMOUNT_COLUMNS = ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")

# These are divided by the installment amount, so large and small loans are comparable.
_RELATIVE_AMOUNT_EXPRS = {
    "due": "due_amt",
    "payment": "paid_amt",
    "arrears": "overdue_amt",
    "balance": "balance",
    "principal_change": "double(loan_amt) - earlier.loan_amt",
    "unexplained_arrears": "double(overdue_amt) - earlier.overdue_amt - due_amt + paid_amt",
    "unexplained_balance": "double(balance) - earlier.balance + paid_amt",
}
_MEASURE_EXPRS = {
    "principal": "usual_principal",
    "tenure": "double(tenure)",
    **{
        name: f"({amount}) / installment"
        for name, amount in _RELATIVE_AMOUNT_EXPRS.items()
    },
}

# Bins on each side of zero. Widths double away from zero, and the outermost bin is open-ended.
_BINS_PER_SIDE = 40


def _bin_index_sql(measure: str) -> str:
    log_magnitude = f"least(rint(log2(1 + 4 * abs({measure}))), {_BINS_PER_SIDE})"
    return f"try_cast(sign({measure}) * {log_magnitude} + {_BINS_PER_SIDE} AS tinyint)"


def _bin_loan_months(silver_with_nulls: DataFrame) -> DataFrame:
    """Bin each measure for each loan month. The bin is null if any required input is missing."""
    loan_months = deduplicate_loan_months(silver_with_nulls, "tenure", *_AMOUNT_COLUMNS)
    loan_window = Window.partitionBy("loan_id")
    installment = F.median(F.expr("if(tenure > 0, loan_amt / tenure, NULL)")).over(
        loan_window
    )
    window_columns = {
        "earlier": previous_month(F.struct("loan_amt", "overdue_amt", "balance")),
        "usual_principal": F.median("loan_amt").over(loan_window),
        "installment": F.when(installment >= MIN_AMOUNT, installment),
    }
    bin_exprs = (
        f"{_bin_index_sql(measure)} AS {name}"
        for name, measure in _MEASURE_EXPRS.items()
    )
    return loan_months.withColumns(window_columns).selectExpr(
        *LOAN_MONTH_KEY, *bin_exprs
    )


def _compute_rarity_scores(binned: DataFrame) -> dict[str, Column]:
    """Return a rarity score in bits for each measure: log2(largest bin count / row's bin count)."""
    bins = binned.unpivot([], list(_MEASURE_EXPRS), "measure", "bin").filter(
        "bin IS NOT NULL"
    )
    histograms = {name: [1] * (2 * _BINS_PER_SIDE + 1) for name in _MEASURE_EXPRS}
    for name, bin_index, count in bins.groupBy("measure", "bin").count().collect():
        histograms[name][bin_index] = count

    def build_score_lookup(name: str, counts: list[int]) -> Column:
        scores_sql = ", ".join(
            f"{math.log2(max(counts) / count)!r}D" for count in counts
        )
        return F.expr(f"coalesce(get(array({scores_sql}), {name}), 0)")

    return {
        name: build_score_lookup(name, counts) for name, counts in histograms.items()
    }


def _score_loans(silver_with_nulls: DataFrame) -> DataFrame:
    binned = materialize(_bin_loan_months(silver_with_nulls))
    reasons = sorted(_MEASURE_EXPRS)
    structs_sql = ", ".join(
        f"named_struct('bits', {name}, 'no', {i})" for i, name in enumerate(reasons)
    )
    scored = binned.withColumns(_compute_rarity_scores(binned)).selectExpr(
        *LOAN_MONTH_KEY,
        f"rint(100 * ({' + '.join(_MEASURE_EXPRS)})) / 100 AS score",
        f"greatest({structs_sql}).no AS reason_no",
    )
    # A numeric ordering key allows hash aggregation, whereas a struct would sort every loan month.
    ordering_key = F.expr(
        "shiftleft(bigint(rint(100 * score)), 32) + unix_date(snapshot_date)"
    )
    return scored.groupBy("loan_id").agg(
        F.max("score").alias("score"),
        F.max_by("snapshot_date", ordering_key).alias("snapshot_date"),
        F.get(F.lit(reasons), F.max_by("reason_no", ordering_key)).alias("main_reason"),
        F.count("*").cast("int").alias("months"),
    )


def rank_outlier_loans(silver_with_nulls: DataFrame) -> DataFrame:
    """Rank all loans by their most anomalous month, with its date and top contributing measure.

    Expects the output of ``to_silver_with_nulls``. Missing or unparseable values add nothing to the
    score, since rule-based checks cover them. Amounts are also ignored for loans whose installment
    can't be derived.

    ``score`` is how many bits rarer that month is than a typical one. Ties share a rank. Scores are
    rounded to two decimals, giving fewer than 60,000 distinct values regardless of portfolio size,
    so ranks are computed from the score histogram instead of sorting every loan in a single task.
    """
    loans = materialize(_score_loans(silver_with_nulls))
    num_higher = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")
    ranks = (
        loans.groupBy("score")
        .count()
        .select("score", (num_higher + 1).alias("rank_no"))
    )
    ranked = loans.join(F.broadcast(ranks), "score").select("rank_no", *loans.columns)
    return ranked.orderBy("rank_no", "loan_id")
