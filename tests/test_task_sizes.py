"""Test that large aggregations are split into small tasks and match single-task results."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from duebook.cli import main
from duebook.jobs.layers import load_silver
from duebook.plans.catalog import all_plans
from duebook.policy import BACKFILL_DATES
from duebook.sources import sizing, tables
from tests.support.checks import assert_same_table
from tests.support.rows import loan_row, month, write_tables
from tests.support.session import with_settings
from tests.support.work import stages_run

LOANS, MONTHS, TASKS = 600, 10, 8
MAX_ROWS_PER_TASK = 1000

GROUPED_PLANS = [
    "borrower_labels",
    "silver_loan_months",
    "unusual_loan_histories",
    "early_label_model",
    "final_missed_model",
    "loan_outcomes",
    "next_month_bad_model",
]


@pytest.fixture(scope="module")
def book_dir(tmp_path_factory):
    rng = Random(0)
    rows = [
        loan_row(
            f"L{number}",
            month(number % 15 + mob),
            customer_id=f"C{number // 2}",
            installment_num=mob,
            overdue_amt=rng.choice([0, 0, 100, 300]),
        )
        for number in range(LOANS)
        for mob in range(1, MONTHS + 1)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("book"), {tables.LOAN_DAILY: rows + rows[:50]}
    )
    extract_path = tables.table_path(data_dir, tables.LOAN_DAILY)
    pq.write_table(pq.read_table(extract_path), extract_path, row_group_size=100)
    return data_dir


def simulate_large_table(monkeypatch, table_path):
    files = [Path(table_path), *Path(table_path).rglob("*")]
    total_bytes = sum(file.stat().st_size for file in files if file.is_file())
    monkeypatch.setattr(sizing, "SCANNED_BYTES_PER_TASK", total_bytes // TASKS + 1)
    monkeypatch.setattr(sizing, "SHUFFLED_BYTES_PER_TASK", 1024)


@pytest.mark.parametrize("name", GROUPED_PLANS)
def test_task_count_scales_with_input_size_in_every_stage(
    spark, book_dir, monkeypatch, name
):
    plan = all_plans()[name]
    expected = plan(spark, book_dir).toArrow()
    simulate_large_table(monkeypatch, tables.table_path(book_dir, tables.LOAN_DAILY))
    session = with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}
    )
    with stages_run(spark) as stages:
        actual = plan(session, book_dir).toArrow()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
    assert (
        0 < max(stage.rows_read / stage.tasks for stage in stages) <= MAX_ROWS_PER_TASK
    )


def test_tuned_session_inherits_caller_config_without_mutating_it(
    spark, book_dir, monkeypatch
):
    overrides = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.files.maxPartitionBytes": "2k",
    }
    session = with_settings(spark, overrides)
    extract_path = tables.table_path(book_dir, tables.LOAN_DAILY)
    original_conf = session.conf.getAll
    assert sizing.tune_session_for_table(session, extract_path) is session
    assert sizing.tune_session_for_table(session, f"{book_dir}/absent") is session

    simulate_large_table(monkeypatch, extract_path)
    tuned_session = sizing.tune_session_for_table(session, extract_path)
    assert [tuned_session.conf.get(key) for key in overrides] == ["Asia/Tokyo", "2048"]
    assert int(tuned_session.conf.get("spark.sql.shuffle.partitions")) == TASKS
    assert session.conf.getAll == original_conf


def test_report_scans_large_store_in_small_tasks(
    spark, book_dir, mart, tmp_path, monkeypatch
):
    load_silver(tables.load_extract(spark, book_dir), mart, BACKFILL_DATES)
    simulate_large_table(monkeypatch, mart.silver.root)
    with stages_run(spark) as stages:
        main(
            [
                "report",
                "silver_loan_months",
                "--mart",
                mart.root,
                "--output",
                f"{tmp_path}/out",
            ]
        )
    assert spark.read.parquet(f"{tmp_path}/out").count() == LOANS * MONTHS
    rows_per_task = [
        stage.rows_read / stage.tasks for stage in stages if stage.shuffled_bytes
    ]
    assert 0 < max(rows_per_task) <= MAX_ROWS_PER_TASK
