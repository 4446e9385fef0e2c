"""Check physical plans for performance regressions that small datasets would not reveal."""

import io
import re
from contextlib import redirect_stdout

import pytest

from duebook.jobs.layers import load_silver
from duebook.operators import gold
from duebook.plans.catalog import all_plans
from tests.support.rows import loan_row, month, create_raw_df
from tests.support.session import with_settings

PLANS = all_plans()

PROJECTIONS = [
    "silver_typed",
    "silver_interim_snapshots",
    "csv_files_read",
    "actual_bads",
    "doubtful_labels",
    "float_drift_audit",
    "mob_calendar_mismatches",
    "cohort_loan_sample",
]

GROUPED_BY_LOAN_OR_BORROWER = [
    "silver_loan_months",
    "one_label_per_loan",
    "borrower_labels",
    "repeated_loan_months",
    "loan_history_gaps",
    "delivery_reconciliation",
    "roll_rate_matrix",
    "loan_outcomes",
    "top_overdue_borrowers",
]


@pytest.fixture(scope="module")
def static(spark):
    """Return a session with AQE disabled, so physical plans are final before execution."""
    return with_settings(spark, {"spark.sql.adaptive.enabled": False})


def get_explain_output(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_within_jit_limit(df):
    """Assert that generated methods fit in 8000 bytes; the JVM won't JIT-compile larger ones."""
    method_sizes = re.findall(
        r"maxMethodCodeSize:(-?\d+)", get_explain_output(df, "codegen")
    )
    assert method_sizes and all(0 < int(size) <= 8000 for size in method_sizes)


@pytest.mark.parametrize("name", PROJECTIONS)
def test_projection_plans_have_no_shuffles_or_python_udfs(static, sample_dir, name):
    df = PLANS[name](static, sample_dir)
    assert not re.search("Exchange|Python", get_explain_output(df))
    assert_within_jit_limit(df)


@pytest.mark.parametrize("name", GROUPED_BY_LOAN_OR_BORROWER)
def test_partial_aggregation_precedes_first_shuffle(static, sample_dir, name):
    df = PLANS[name](static, sample_dir)
    scan_stages = [
        stage
        for stage in get_explain_output(df).split("Exchange")
        if "FileScan" in stage
    ]
    assert scan_stages and all(
        "Aggregate" in stage.splitlines()[1] for stage in scan_stages
    )
    assert_within_jit_limit(df)


def test_top_borrowers_plan_uses_partial_window_group_limit(static, sample_dir):
    plan = get_explain_output(PLANS["top_overdue_borrowers"](static, sample_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_report_scan_prunes_columns_and_pushes_down_year_filter(static, sample_dir):
    plan = get_explain_output(
        PLANS["loan_history_gaps"](static, sample_dir), "formatted"
    )
    assert "ReadSchema: struct<loan_id:string,snapshot_date:string>" in plan
    assert "StringContains(snapshot_date,2023-)" in plan


def test_labelling_pushes_down_mob_filter_to_silver_scan(spark, mart):
    load_silver(create_raw_df(spark, [loan_row()]), mart, [month(7)])
    plan = get_explain_output(gold.labels(mart.silver.read([month(7)])), "formatted")
    assert "EqualTo(mob,6)" in plan
    assert (
        "ReadSchema: struct<loan_id:string,customer_id:string,mob:int,dpd:int>" in plan
    )
