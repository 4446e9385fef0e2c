"""Test silver-layer days past due, null filling and loan-month deduplication."""

from datetime import date

import pytest

from duebook.functions.delinquency import bad_flag
from duebook.operators.silver import deduplicate_loan_months, to_silver
from duebook.schema import LOAN_COLUMNS, SILVER_COLUMNS
from duebook.sources.extract import MissingColumnsError
from tests.support.checks import collect_sorted
from tests.support.rows import loan_row, month, create_raw_df, create_silver_df
from tests.support.session import with_settings

# (due_amt, overdue_amt, snapshot_date) -> (installments_missed, first_missed_date, dpd, bad)
ARREARS_CASES = {
    "up to date": ((100, 0, month(7)), (0, None, 0, 0)),
    "one missed over 30 days": ((100, 100, month(7)), (1, month(6), 30, 1)),
    "one missed over February": ((100, 100, month(3)), (1, month(2), 28, 0)),
    "one missed over a leap February": ((100, 100, month(15)), (1, month(14), 29, 0)),
    "two missed": ((100, 200, month(3)), (2, month(1), 59, 1)),
    "a part counts as one": ((100, 1, month(7)), (1, month(6), 30, 1)),
    "32-bit amounts add one": ((333.33, 999.99, month(7)), (4, month(3), 122, 1)),
    "nothing due": ((0, 50, month(7)), (0, None, None, 0)),
    "nothing due or owed": ((0, 0, month(7)), (0, None, 0, 0)),
    "unknown due": ((None, 50, month(7)), (0, None, None, 0)),
    "NaN due": (("NaN", 50, month(7)), (0, None, None, 0)),
    "negative due": ((-100, 50, month(7)), (0, None, None, 0)),
    "unknown arrears": ((100, None, month(7)), (0, None, 0, 0)),
    "NaN arrears": ((100, "NaN", month(7)), (0, None, 0, 0)),
    "a credit": ((100, -150, month(7)), (-1, None, 0, 0)),
    "a credit on a negative due": ((-100, -150, month(7)), (2, month(5), 0, 0)),
    "from a month's end": ((100, 100, "2023-03-31"), (1, date(2023, 2, 28), 31, 1)),
    "from February's end": ((100, 100, "2023-02-28"), (1, date(2023, 1, 28), 31, 1)),
    "no snapshot date": ((100, 100, None), (1, None, None, 0)),
    "a count beyond 32 bits": (("4.5E-13", 100, month(7)), (0, None, None, 0)),
    "a count beyond the calendar": ((1, 2**30, month(7)), (2**30, None, None, 0)),
}


@pytest.mark.parametrize("ansi", [True, False])
def test_days_past_due(spark, ansi):
    rows = [
        loan_row(case, day, due_amt=due, overdue_amt=overdue)
        for case, ((due, overdue, day), _) in ARREARS_CASES.items()
    ]
    # Force a shuffle so Spark uses codegen, as it does for file sources.
    raw_df = create_raw_df(
        with_settings(spark, {"spark.sql.ansi.enabled": ansi}), rows
    ).repartition(2)
    flagged_df = to_silver(raw_df).withColumn("bad", bad_flag())
    actual = collect_sorted(
        flagged_df, "loan_id", "installments_missed", "first_missed_date", "dpd", "bad"
    )
    assert {row[0]: row[1:] for row in actual} == {
        case: pair[1] for case, pair in ARREARS_CASES.items()
    }


def test_fills_null_numerics_but_not_ids_or_dates(spark):
    silver_df = create_silver_df(spark, [dict.fromkeys(LOAN_COLUMNS)])
    assert silver_df.dtypes == list(SILVER_COLUMNS.items())
    assert collect_sorted(silver_df) == [
        (None, None, None, 0, 0, 0, 0, 0, 0, 0, None, 0, 0, None, 0)
    ]


def test_preserves_extra_columns_and_fills_numeric_nulls(spark):
    extras = [{"fee.due": "1.5", "the note": " 7 "}, {"fee.due": "N/A", "the note": ""}]
    silver_df = to_silver(
        create_raw_df(spark, [loan_row(**fields) for fields in extras]), ["fee.due"]
    )
    assert silver_df.columns[10:14] == ["snapshot_date", "fee.due", "the note", "mob"]
    assert collect_sorted(silver_df, "fee.due", "the note") == [(0, None), (1.5, " 7 ")]


def test_column_resolution_ignores_case_and_order(spark):
    raw_df = create_raw_df(spark, [loan_row()])
    reordered_df = raw_df.selectExpr(
        *(f"{name} AS {name.upper()}" for name in reversed(raw_df.columns))
    )
    assert to_silver(reordered_df).toArrow() == to_silver(raw_df).toArrow()


def test_missing_columns_error_lists_column_names(spark):
    with pytest.raises(MissingColumnsError, match="tenure, balance"):
        to_silver(create_raw_df(spark, [loan_row()]).drop("balance", "tenure"))


@pytest.fixture(scope="module")
def rivals(spark):
    """Return two conflicting row versions per loan, with paid_amt=1 marking the worse one."""
    pairs = {
        "days": (
            {"overdue_amt": 100, "due_amt": 50},
            {"overdue_amt": 900, "due_amt": 900},
        ),
        "unknown days": ({}, {"overdue_amt": 900, "due_amt": 0}),
        "arrears": ({"overdue_amt": 60}, {"overdue_amt": 50, "customer_id": "C9"}),
        "unknown borrower": ({}, {"customer_id": None}),
        "code points": ({"customer_id": "😀"}, {"customer_id": "～"}),
        "signed zero": ({"overdue_amt": "-0.0", "tenure": 12}, {}),
    }
    rows = [loan_row(None)]
    for loan, (worse, better) in pairs.items():
        rows += [
            loan_row(loan, paid_amt=2, **better),
            loan_row(loan, paid_amt=1, **worse),
        ] * 2
    return create_silver_df(spark, rows)


def test_deduplication_keeps_worst_row_per_loan_month(rivals):
    assert collect_sorted(deduplicate_loan_months(rivals), "paid_amt") == [(1,)] * 6


@pytest.mark.parametrize(
    "columns", [["dpd"], ["customer_id", "overdue_amt"], ["paid_amt", "mob"]]
)
def test_deduplication_keeps_same_row_for_column_subset(rivals, columns):
    expected = collect_sorted(
        deduplicate_loan_months(rivals), "loan_id", "snapshot_date", *columns
    )
    assert collect_sorted(deduplicate_loan_months(rivals, *columns)) == expected
