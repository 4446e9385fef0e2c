"""Test that reports built from a stored datamart match the plans computed from the extract."""

import pytest

from duebook.functions.dates import snapshot_in
from duebook.jobs.backfill import backfill
from duebook.jobs.reports import REPORTS, ReportContext
from duebook.plans import inputs, sql
from duebook.plans.corrections import AS_OF, RESTATED_DATES
from duebook.policy import LabelDefinition
from duebook.sources import tables
from tests.support.checks import assert_same_table, collect_sorted, run_sql
from tests.support.rows import month
from tests.support.session import started

INPUTS = {
    "restatement_label_diff": tables.LOAN_RESTATED,
    "delivery_reconciliation": tables.CSV_FILES,
}

RESTATED_EXTRACT_REPORTS = ("branch_performance", "bronze_column_types")


@pytest.fixture(scope="module")
def stored(spark, awkward_dir):
    return inputs.create_backfilled_mart(spark, awkward_dir)


@pytest.fixture(scope="module")
def results(spark, awkward_dir, stored, selected_cases):
    [complete_definitions] = inputs.definitions(spark, awkward_dir)

    def get_report_mart(name):
        if name in RESTATED_EXTRACT_REPORTS:
            return inputs.create_bronze_silver_mart(
                spark, awkward_dir, tables.LOAN_RESTATED
            )
        if name == "book_roll_forward":
            extended_mart = inputs.create_empty_mart(spark)
            months = [month(number) for number in range(-23, 25)]
            backfill(tables.load_extract(spark, awkward_dir), extended_mart, months)
            return extended_mart
        return stored

    def run_report(name):
        # This report also covers a threshold requested without a month on book.
        threshold_only = (
            [LabelDefinition(45, 0)] if name == "bad_rate_by_threshold" else []
        )
        path = tables.table_path(awkward_dir, INPUTS.get(name, tables.LOAN_CHANGES))
        options = {
            "candidates": complete_definitions + threshold_only,
            "as_of": AS_OF,
            "input_path": path,
        }
        context = ReportContext(get_report_mart(name), start=month(1), **options)
        report_df = REPORTS[name](context)
        if name == "restatement_label_diff":
            report_df = report_df.filter(snapshot_in(RESTATED_DATES))
        return report_df.toArrow()

    with started((case["name"] for case in selected_cases), run_report) as futures:
        yield futures


@pytest.mark.parametrize("name", [name for name in REPORTS if sql.exists(name)])
def test_report_matches_reference_sql(results, awkward_dir, name):
    assert_same_table(results[name].result(), run_sql(awkward_dir, sql.load(name)))


@pytest.mark.parametrize("name", [name for name in REPORTS if not sql.exists(name)])
def test_estimates_and_models_run_on_stored_layers(results, name):
    assert results[name].result().num_rows > 0


def test_date_range_prunes_snapshot_partitions(stored):
    ageing_df = REPORTS["arrears_ageing"](
        ReportContext(stored, start=month(7), end=month(7))
    )
    assert set(collect_sorted(ageing_df, "snapshot_date")) == {(month(7),)}
    assert all("snapshot_date=2023-07-01" in file for file in ageing_df.inputFiles())


def test_date_range_without_snapshots_raises(stored):
    with pytest.raises(FileNotFoundError, match="no monthly snapshots"):
        REPORTS["arrears_ageing"](ReportContext(stored, start=month(99)))


def test_change_feed_report_requires_input_path(stored):
    with pytest.raises(ValueError, match="needs an input"):
        REPORTS["label_history"](ReportContext(stored))
