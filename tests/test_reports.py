"""Test reports on small datasets against manually calculated results."""

import math

import pytest

from duebook.operators import (
    borrowers,
    curves,
    definitions,
    feed,
    gold,
    histories,
    label_audit,
    monitoring,
    portfolio,
    quality,
)
from duebook.operators.bronze import with_snapshot_date
from duebook.policy import LabelDefinition
from duebook.sources.local import union_chunk_results
from tests.support.checks import collect_sorted
from tests.support.rows import (
    change_row,
    create_changes_df,
    loan_history_rows,
    loan_row,
    month,
    create_raw_df,
    create_silver_df_with_nulls,
    create_silver_df,
)


@pytest.fixture(scope="module")
def book(spark):
    """Return silver rows for three loans from February to July 2023."""
    loans = {
        "cures": [0, 100, 200, 0, 0, 0],
        "has a gap": [100, None, None, 400, 500, 600],
        "leaves": [0, 0],
    }
    return create_silver_df(
        spark, [row for loan in loans.items() for row in loan_history_rows(*loan)] * 2
    )


def test_delinquency_spells_are_classified_as_cured_gone_or_open(book):
    assert collect_sorted(histories.delinquency_spells(book, month(7))) == [
        ("cures", month(3), month(4), 2, 59, 200, "cured"),
        ("has a gap", month(2), month(2), 1, 31, 100, "gone"),
        ("has a gap", month(5), month(7), 3, 181, 600, "open"),
    ]


def test_dpd_record_has_one_character_per_month(book):
    assert collect_sorted(
        histories.loan_outcomes(book), "loan_id", "dpd_record", "first_bad_date"
    ) == [
        ("cures", "012000", month(4)),
        ("has a gap", "2--444", month(2)),
        ("leaves", "00", None),
    ]


def test_history_gaps_include_only_interior_months(book):
    assert collect_sorted(quality.find_history_gaps(book)) == [
        ("has a gap", month(3), month(4), 2)
    ]


def test_loan_missing_next_month_rolls_to_gone(book):
    assert collect_sorted(histories.roll_rates(book, month(3))) == [
        (month(2), "30-59", "gone", 1, 1.0),
        (month(2), "current", "1-29", 1, 0.5),
        (month(2), "current", "current", 1, 0.5),
    ]


def test_survival_curve_removes_censored_loans_from_risk_set(book):
    assert collect_sorted(curves.survival_curve(book)) == [
        (1, 3, 1, 0, pytest.approx(1 / 3), pytest.approx(2 / 3)),
        (2, 2, 0, 1, 0, pytest.approx(2 / 3)),
        (3, 1, 1, 0, 1, 0),
    ]


def test_roll_forward_reflects_missing_snapshot(spark):
    rows = [
        *loan_history_rows("open", [0, 0, None, 0]),
        *loan_history_rows("repaid", [0], balance=0),
    ]
    months = [month(number) for number in range(2, 6)]
    # Counts per month: opening, new, returned, settled, vanished, closing
    assert collect_sorted(
        portfolio.book_roll_forward(create_silver_df_with_nulls(spark, rows), months)
    ) == [
        (month(2), None, None, None, None, None, 2),
        (month(3), 2, 0, 0, 1, 0, 1),
        (month(4), 1, 0, 0, 0, 1, 0),
        (month(5), 0, 0, 1, 0, 0, 1),
    ]


def test_roll_forward_uses_prior_history_and_settles_only_repaid_loans(spark):
    rows = [
        *loan_history_rows("old", [0, 0, 0]),
        *loan_history_rows("back", [0, None, 0]),
        *loan_history_rows("new", [None, None, 0]),
        *loan_history_rows("repaid", [0, 0], balance=0),
        *loan_history_rows("unreadable", [0, 0], balance="N/A"),
        *loan_history_rows("in arrears", [0, 500], balance=0),
    ]
    roll_forward_df = portfolio.book_roll_forward(
        create_silver_df_with_nulls(spark, rows), [month(4)]
    )
    assert collect_sorted(roll_forward_df) == [(month(4), 4, 1, 1, 1, 2, 3)]


def test_due_schedule_derives_dpd_when_due_amount_is_zero(spark):
    rows = [
        *loan_history_rows("matured", [0, 100, 200]),
        loan_row("matured", month(5), due_amt=0, overdue_amt=200),
        loan_row("matured", month(6), due_amt=0, overdue_amt=100),
        *loan_history_rows("unseen", [100, None, 200]),
    ]
    arrears_df = histories.arrears_by_due_schedule(create_silver_df(spark, rows))
    columns = "loan_id", "snapshot_date", "dpd", "oldest_unpaid_date", "schedule_dpd"
    assert collect_sorted(arrears_df, *columns) == [
        ("matured", month(3), 28, month(3), 0),
        ("matured", month(4), 59, month(3), 31),
        ("matured", month(5), None, month(3), 61),
        ("matured", month(6), None, month(4), 61),
        ("unseen", month(2), 31, month(2), 0),
        ("unseen", month(4), 59, None, None),
    ]


def test_loan_id_variants_map_to_most_frequent_spelling(spark):
    ids = ["LN1", "LN1", "ln1", " LN1 ", "0042", "0042", "42", "LN01", "420", None]
    assert collect_sorted(
        quality.find_loan_id_variants(create_silver_df(spark, list(map(loan_row, ids))))
    ) == [
        (" LN1 ", "LN1", 1, 1),
        ("42", "0042", 1, 1),
        ("ln1", "LN1", 1, 1),
    ]


def test_loan_id_variants_break_ties_by_cleanest_spelling(spark):
    ids = [" LN7", "LN7", "lN7", "LN7 ", " 0042", "42", "0042"]
    variants_df = quality.find_loan_id_variants(
        create_silver_df(spark, list(map(loan_row, ids)))
    )
    assert (
        collect_sorted(variants_df, "usual_loan_id") == [("0042",)] * 2 + [("LN7",)] * 3
    )


def test_deliveries_are_reconciled_with_extract(spark):
    def create_arrears_df(**arrears):
        return create_silver_df(
            spark, [loan_row(k, overdue_amt=v) for k, v in arrears.items()]
        )

    delivered_df = create_arrears_df(same=50.5, flipped=100, more=90, unknown=0)
    extract_df = create_arrears_df(same=50, flipped=0, more=50, undelivered=100)
    assert collect_sorted(
        quality.find_delivery_mismatches(delivered_df, extract_df), "loan_id", "finding"
    ) == [
        ("flipped", "flags_differ"),
        ("more", "arrears_differ"),
        ("unknown", "not_in_extract"),
    ]


def test_population_drift_is_zero_until_distribution_changes(spark):
    tenures = {month(1): 10, month(2): 10, month(3): 24}
    silver_df = create_silver_df(
        spark, [loan_row(on=day, tenure=n) for day, n in tenures.items()] * 4
    )
    drift_df = monitoring.population_drift(
        silver_df, [*tenures, month(4)], baseline_months=1
    )
    assert collect_sorted(drift_df.filter("stability_index != 0")) == [
        (
            month(3),
            "tenure_group",
            4,
            pytest.approx(2 * (0.9 - 0.1) * math.log(0.9 / 0.1)),
        )
    ]
    assert drift_df.count() == 6


def test_top_borrower_share_is_relative_to_total_arrears(spark):
    arrears = [
        ("b", 30),
        ("a", 20),
        ("a", 10),
        ("c", 15),
        ("d", 25),
        ("e", 0.5),
        (None, 900),
    ]
    rows = [
        loan_row(str(n), customer_id=customer, overdue_amt=x)
        for n, (customer, x) in enumerate(arrears)
    ]
    assert collect_sorted(
        portfolio.top_overdue_borrowers(create_silver_df(spark, rows), top=2)
    ) == [
        (month(7), 1, "a", 2, 30, 0.3),
        (month(7), 2, "b", 1, 30, 0.3),
    ]


def test_borrower_history_excludes_loans_labelled_on_same_date(spark):
    rows = [
        loan_row("first", month(6)),
        loan_row("bad", month(7), overdue_amt=100),
        loan_row("beside it", month(7)),
        loan_row("after it", month(9)),
    ]
    assert collect_sorted(
        borrowers.repeat_borrower_bad_rate(gold.labels(create_silver_df(spark, rows)))
    ) == [
        (month(6), "none", 1, 0, 0),
        (month(7), "all_good", 2, 1, 0.5),
        (month(9), "some_bad", 1, 0, 0),
    ]


def test_unreliable_labels_report_first_matching_reason(spark):
    rows = [
        loan_row("a", overdue_amt="NaN", due_amt=0),
        loan_row("b", overdue_amt=5, due_amt=0),
        loan_row("c", month(3), overdue_amt=0.5),
        loan_row("d", overdue_amt=0.5),
        loan_row("sound", overdue_amt=100),
    ]
    unreliable_df = label_audit.doubtful_labels(
        with_snapshot_date(create_raw_df(spark, rows))
    )
    assert collect_sorted(unreliable_df, "loan_id", "label", "reason") == [
        ("a", 0, "overdue_unknown"),
        ("b", 0, "dpd_null"),
        ("c", 0, "short_february"),
        ("d", 1, "tiny_arrears"),
    ]


def test_change_lag_quantiles_are_not_interpolated(spark):
    changes = [
        change_row(day, f"2023-07-{day:02}T23:59", loan_row()) for day in range(1, 11)
    ]
    lag_stats_df = feed.compute_change_lag_stats(
        create_changes_df(spark, changes + changes[:1] * 20), [month(7)]
    )
    assert collect_sorted(lag_stats_df) == [(month(7), 10, 1, 4, 8, 9)]


def create_defaulting_loans(spark, default_mobs):
    """Create one loan per given month on book, missing all payments from that month onward."""
    arrears = (
        [100 * max(mob - default_mob + 1, 0) for mob in range(1, 11)]
        for default_mob in default_mobs
    )
    rows = [
        row
        for number, amounts in enumerate(arrears)
        for row in loan_history_rows(str(number), amounts)
    ]
    return create_silver_df(spark, [*rows, loan_row("0", month(1), installment_num=0)])


def test_recommends_definition_at_curve_knee_point(spark):
    pairs = [(30, 3), (30, 6), (30, 10), (90, 6), (30, 40)]
    silver_df = create_defaulting_loans(spark, [1, 3, 4, 5, 99])
    candidates = [LabelDefinition(*p) for p in pairs]
    chunk_dfs = (
        definitions.assess_definitions(silver_df, chunk)
        for chunk in (candidates[:1], candidates[1:])
    )
    ranked_df = definitions.rank_definitions(union_chunk_results(chunk_dfs))
    columns = "rank_no", "label_def", "requested", "maturity", "finding", "recommended"
    assert collect_sorted(ranked_df, *columns) == [
        (1, "30dpd_5mob", False, 1, "levelled_off", True),
        (2, "30dpd_6mob", True, 1, "levelled_off", False),
        (3, "90dpd_7mob", False, 1, "levelled_off", False),
        (4, "30dpd_10mob", True, 1, "end_of_curve", False),
        (5, "90dpd_6mob", True, pytest.approx(0.75), "still_rising", False),
        (6, "30dpd_3mob", True, 0.5, "still_rising", False),
        (7, "30dpd_40mob", True, None, "no_bad_rows", False),
    ]


@pytest.mark.parametrize("bad_from_the_start", [0, 11])
def test_linear_bad_rate_curve_never_levels_off(spark, bad_from_the_start):
    silver_df = create_defaulting_loans(
        spark, [*range(1, 11), *[1] * bad_from_the_start]
    )
    candidates = [LabelDefinition(1, mob) for mob in range(1, 11)]
    ranked_df = definitions.rank_definitions(
        definitions.assess_definitions(silver_df, candidates)
    )
    findings = collect_sorted(ranked_df, "finding", "recommended")
    assert findings == [("end_of_curve", False)] + [("still_rising", False)] * 9


def test_recommends_no_definition_without_bad_loans(spark):
    assessed_df = definitions.assess_definitions(
        create_defaulting_loans(spark, [99]), [LabelDefinition(30, 6)]
    )
    assert collect_sorted(definitions.rank_definitions(assessed_df), "recommended") == [
        (False,)
    ]


def test_cured_loan_remains_ever_bad(book):
    curve_df = curves.ever_bad_curves(book, [month(1), month(5)])
    assert collect_sorted(curve_df, "mob", "loans", "ever_bad_loans") == [
        (0, 3, 0),
        (1, 3, 1),
        (2, 3, 1),
        (3, 3, 2),
        (4, 3, 2),
    ]


def test_backtest_counts_distinct_loans_observed_at_both_mobs(spark):
    arrears_pairs = [(200, 200), (200, 0), (200, 0), (0, 200), (0, 0), (200, None)]
    rows = [
        row
        for number, (early, final) in enumerate(arrears_pairs)
        for row in loan_history_rows(
            str(number), [*[None] * 5, early, None, None, None, final]
        )
    ]
    candidates = [
        LabelDefinition(30, 6),
        LabelDefinition(30, 7),
        LabelDefinition(90, 6),
    ]
    assert collect_sorted(
        definitions.backtest(create_silver_df(spark, rows * 2), candidates)
    ) == [
        (30, 6, 1, 2, 1, 1, pytest.approx(1 / 3), 0.5),
        (30, 7, 0, 0, 0, 0, None, None),
        (90, 6, 0, 0, 2, 3, None, 0),
    ]


def test_cell_profile_classifies_data_quality_issues(spark):
    rows = [
        loan_row(balance=text) for text in (None, "", "N/A", "NaN", " 4e2", "0", "-1")
    ]
    profile_df = quality.profile_cells(
        create_raw_df(spark, [*rows, loan_row(on="July")])
    )
    assert collect_sorted(
        profile_df.filter("column_name IN ('balance', 'snapshot_date')")
    ) == [
        ("2023-07", "balance", 2, 1, 1, 3),
        ("2023-07", "snapshot_date", 0, 0, 0, 7),
        ("none", "balance", 0, 0, 0, 1),
        ("none", "snapshot_date", 0, 1, 0, 0),
    ]


def test_label_rate_trend_computes_pooled_and_prior_year_rates(spark):
    rows = [loan_row(on=month(1), overdue_amt=200), *[loan_row(on=month(3))] * 3]
    months = [month(number) for number in range(1, 14)]
    trend = collect_sorted(
        monitoring.label_rate_trend(gold.labels(create_silver_df(spark, rows)), months)
    )
    assert [*trend[:4], trend[-1]] == [
        (month(1), 1, 1, 1, 1, None),
        (month(2), 0, 0, None, 1, None),
        (month(3), 3, 0, 0, 0.25, None),
        (month(4), 0, 0, None, 0, None),
        (month(13), 0, 0, None, None, 1),
    ]


def test_bad_rate_by_segment_includes_all_subtotals(spark):
    rows = [
        loan_row(loan_amt=4999, overdue_amt=100),
        loan_row(loan_amt=5000, loan_start_date=None),
        loan_row(installment_num=7),
    ]
    by_size_and_quarter = [
        ("all", "2023Q1", 1, 1, 1),
        ("all", "all", 2, 1, 0.5),
        ("all", "none", 1, 0, 0),
        ("medium", "all", 1, 0, 0),
        ("medium", "none", 1, 0, 0),
        ("small", "2023Q1", 1, 1, 1),
        ("small", "all", 1, 1, 1),
    ]
    assert collect_sorted(
        monitoring.bad_rate_by_segment(create_silver_df(spark, rows))
    ) == [(tenure, *rest) for tenure in ("10", "all") for rest in by_size_and_quarter]


def test_branch_performance_is_adjusted_for_loan_age(spark):
    loans = [
        ("old", 10, 100),
        ("old", 10, 0),
        (None, 10, 100),
        (None, 10, 100),
        ("young", 1, 0),
    ]
    rows = [
        loan_row(branch=name, installment_num=mob, overdue_amt=x)
        for name, mob, x in loans
    ]
    assert collect_sorted(
        curves.age_adjusted_performance(create_silver_df(spark, rows), "branch")
    ) == [
        (None, 2, 2, 1.5, pytest.approx(4 / 3), 2, 2),
        ("old", 2, 1, 1.5, pytest.approx(2 / 3), 2, 1),
        ("young", 1, 0, 0, None, 0, 0),
    ]
