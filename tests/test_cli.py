"""Test the CLI end to end, from argument parsing to output files."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import duebook
from duebook.cli import main
from duebook.jobs.layers import MixedDefinitionsError
from duebook.sources import tables
from tests.support.checks import get_file_mtimes, collect_sorted
from tests.support.rows import change_row, csv_file_row, loan_row, month, write_tables

JULY, AUGUST = month(7), month(8)

ROWS = [
    loan_row("007", JULY, overdue_amt=100),
    loan_row("B", JULY, installment_num=3),
    loan_row("C", AUGUST, overdue_amt=200),
]


@pytest.fixture
def run(spark, mart, tmp_path):
    """Return a CLI runner that replaces {csv}, {mart} and {data} with this test's paths."""
    delivery = csv_file_row(1, ROWS)
    (tmp_path / "loans.csv").write_text(delivery["csv_text"])
    rows_by_table = {
        tables.LOAN_DAILY: ROWS,
        tables.LOAN_CHANGES: [change_row(1, "2023-09-01", loan_row("007", JULY))],
        tables.CSV_FILES: [delivery],
        tables.SNAPSHOT_REQUESTS: [{"request_id": 1, "snapshot_arg": "2023-8-1"}],
    }
    paths = {
        "csv": tmp_path / "loans.csv",
        "data": write_tables(tmp_path, rows_by_table),
    }
    return lambda line: main(
        [arg.format(mart=mart.root, **paths) for arg in line.split()]
    )


def read_labels(mart):
    return collect_sorted(mart.gold.read(), "loan_id", "label", "label_def")


def test_datamart_lifecycle_from_backfill_to_relabel(run, mart, caplog, capsys):
    backfill_command = "backfill --source {csv} --mart {mart} --start 2023-07-20 --end 2023-07-31 --resume"
    run(backfill_command)
    assert {"bronze 2023-07-01: 2 rows", "gold 2023-07-01: 1 rows"} <= set(
        caplog.messages
    )
    mtimes = get_file_mtimes(mart.root)
    run(backfill_command)
    assert get_file_mtimes(mart.root) == mtimes

    run(
        "run --source {data}/lms_loan_daily.parquet --mart {mart} --snapshot-date 2023-08-01"
    )
    assert read_labels(mart) == [("007", 1, "30dpd_6mob"), ("C", 1, "30dpd_6mob")]
    run("report label_store_inspect --mart {mart}")
    assert "label int, label_def string, snapshot_date date" in caplog.text
    assert "|007" in capsys.readouterr().out

    run("merge --input {data}/lms_loan_changes.parquet --mart {mart} --relabel")
    assert read_labels(mart) == [("007", 0, "30dpd_6mob"), ("C", 1, "30dpd_6mob")]
    changes_option = "--input {data}/lms_loan_changes.parquet"
    run("report label_store_as_of --mart {mart} --as-of 2023-09-01 " + changes_option)
    assert "|007|C1|1|" in capsys.readouterr().out.replace(" ", "")
    run("relabel --mart {mart} --dpd 90")
    assert read_labels(mart) == [("007", 0, "90dpd_6mob"), ("C", 0, "90dpd_6mob")]
    run("definitions --mart {mart} --definitions 1dpd_3mob 60dpd_6mob --end 2023-07-01")
    definition_rows = collect_sorted(mart.definitions.read(), "loan_id", "label_def")
    assert definition_rows == [("007", "60dpd_6mob"), ("B", "1dpd_3mob")]


def test_commands_use_stored_label_definition_after_relabel(run, mart):
    run("run --source {csv} --mart {mart} --snapshot-date 2023-07-01")
    run("relabel --mart {mart} --dpd 60")
    run("run --source {csv} --mart {mart} --snapshot-date 2023-08-01")
    merge_command = (
        "merge --input {data}/lms_loan_changes.parquet --mart {mart} --relabel"
    )
    with pytest.raises(MixedDefinitionsError):
        run(merge_command + " --dpd 30")
    run(merge_command)
    assert read_labels(mart) == [("007", 0, "60dpd_6mob"), ("C", 1, "60dpd_6mob")]


def test_extra_columns_propagate_to_inspect_and_reports(run, tmp_path, capsys):
    header, *lines = csv_file_row(1, [*ROWS, loan_row(installment_num=10)])[
        "csv_text"
    ].splitlines()
    lines_with_region = [f"{header},region", *(f"{line},north" for line in lines)]
    (tmp_path / "loans.csv").write_text("\n".join(lines_with_region))
    run("run --source {csv} --mart {mart} --snapshot-date 2023-07-01")
    for command in (
        "inspect --layer bronze --snapshot-date 2023-7-1",
        "inspect --layer silver --snapshot-date 2023-7-1",
        "report completed_loans",
        "report actual_bads",
        "report branch_performance --by region",
    ):
        run(command + " --mart {mart}")
        assert "|north" in capsys.readouterr().out, command
    run("audit --source {csv} --mart {mart} --start 2023-07-01 --end 2023-08-01")
    assert capsys.readouterr().out.count("|false") == 1


def test_compact_runs_on_streaming_output(run, capsys):
    with pytest.raises(FileNotFoundError):
        run("compact --store {mart}/streams/deliveries/silver")
    run("stream-deliveries --input {data}/lms_csv_files.parquet --mart {mart}")
    run("compact --store {mart}/streams/deliveries/silver --target-mib 1")
    assert "compacted 0 snapshots" in capsys.readouterr().out


def test_layers_run_individually(spark, run, mart, tmp_path, caplog):
    run("bronze --source {csv} --mart {mart} --snapshot-date 2023-7-1")
    run("silver --mart {mart} --snapshot-date 2023-7-1")
    run("gold --mart {mart} --snapshot-date 2023-7-1 --dpd 29")
    assert read_labels(mart) == [("007", 1, "29dpd_6mob")]
    assert "read from silver 2023-07-01: 2 rows" in caplog.messages

    run("report bad_rate_by_mob --mart {mart} --dpd 31 --output {data}/curve")
    assert collect_sorted(spark.read.parquet(str(tmp_path / "curve"))) == [
        (3, 0),
        (6, 0),
    ]
    run("stream-upserts --input {data}/lms_loan_changes.parquet --mart {mart} --dpd 29")
    assert read_labels(mart) == [("007", 0, "29dpd_6mob")]


def test_requests_quarantine_and_plan_commands_print_results(run, mart, capsys):
    run(
        "requests --input {data}/snapshot_requests.parquet --source {csv} --mart {mart}"
    )
    assert "|true" in capsys.readouterr().out and mart.bronze.dates() == [AUGUST]
    run("quarantine --source {csv} --mart {mart} --start 2023-08-01 --end 2023-08-01")
    assert "out_of_range|    2" in capsys.readouterr().out
    run("plan one_label_per_loan --input {data}")
    assert "|007" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("stream-labels --start 2023-08-01", tables.LOAN_DAILY, 1),
        ("stream-deliveries", tables.CSV_FILES, 3),
        ("stream-change-counts", tables.LOAN_CHANGES, 1),
        ("stream-bad-rate --start 2023-07-01 --end 2023-08-01", tables.LOAN_DAILY, 2),
        ("stream-watchlist --start 2023-07-01 --end 2023-07-01", tables.LOAN_DAILY, 1),
    ],
)
def test_streams_process_available_data_and_stop(
    spark, run, tmp_path, command, table, rows
):
    run(
        f"{command} --input {{data}}/{table}.parquet --mart {{mart}} --output {{data}}/result"
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == rows


@pytest.mark.parametrize(
    "line",
    [
        "bronze --source {csv} --mart {mart}",
        "bronze --source {csv} --mart {mart} --snapshot-date 2023-02-30",
        "run --source {csv} --mart {mart} --snapshot-date 2023-07-01 tomorrow",
        "backfill --source {csv} --mart {mart} --start 2023-08-01 --end 2023-07-31",
    ],
)
def test_invalid_arguments_fail_before_writing(run, mart, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code and not Path(mart.root).exists()


@pytest.mark.parametrize(
    "command",
    [
        "relabel",
        "report label_store_inspect",
        "merge --input {data}/lms_loan_changes.parquet",
        "stream-upserts --input {data}/lms_loan_changes.parquet",
    ],
)
def test_missing_datamart_raises(run, mart, command):
    with pytest.raises(FileNotFoundError, match="no snapshots are stored"):
        run(command + " --mart {mart}")
    assert not Path(mart.root).exists()


def test_standalone_process_starts_spark_and_cleans_up_checkpoints(run, tmp_path):
    checkpoint_dir = tmp_path / "shared"
    submit_arguments = f"--conf spark.checkpoint.dir={checkpoint_dir} pyspark-shell"
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "duebook",
            "plan",
            "csv_files_check",
            "--input",
            tmp_path,
        ],
        cwd=Path(duebook.__file__).parents[1],
        env={**os.environ, "PYSPARK_SUBMIT_ARGS": submit_arguments},
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    assert "|ok" in result.stdout
    assert checkpoint_dir.exists() and not list(checkpoint_dir.rglob("*.parquet"))
