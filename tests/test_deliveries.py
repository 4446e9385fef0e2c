"""Test parsing and validation of delivered CSV files. The malformed files are synthetic."""

import csv
import io
from random import Random

from duebook.operators.deliveries import check_files, read_files
from duebook.schema import DELIVERY_COLUMNS, LOAN_COLUMNS
from duebook.sources.local import create_local_df
from tests.support.checks import collect_sorted
from tests.support.rows import HEADER

LINE = "A,C1,2023-01-01,10,6,1000,100,100,0,400,2023-07-01"


def create_deliveries_df(spark, *texts):
    files = [
        (file_id, "branch.csv", text) for file_id, text in enumerate(texts, start=1)
    ]
    return create_local_df(spark, files, DELIVERY_COLUMNS)


def test_csv_writer_output_round_trips(spark):
    rng = Random(0)
    rows = [
        ["".join(rng.choices('a, "\\分', k=rng.randint(0, 5))) for _ in LOAN_COLUMNS]
        for _ in range(300)
    ]
    rows.append(['",' * 100_000] * len(LOAN_COLUMNS))
    buffer = io.StringIO()
    csv.writer(buffer).writerows([LOAN_COLUMNS, *rows])
    assert collect_sorted(
        read_files(create_deliveries_df(spark, buffer.getvalue()))
    ) == [
        (1, line_no, *(value or None for value in row))
        for line_no, row in enumerate(rows, start=2)
    ]


def test_each_file_is_parsed_with_its_own_header(spark):
    def reverse_fields(line):
        return ",".join(reversed(line.split(",")))

    files_df = create_deliveries_df(
        spark,
        f"\N{BYTE ORDER MARK}\r\n{reverse_fields(HEADER).upper()}\r\n\r\n{reverse_fields(LINE)}\r\n",
        f"balance,{HEADER}\n7,{LINE},surplus\n8,B\n{HEADER}",
        f" {HEADER}\n{LINE}",
        None,
    )
    assert collect_sorted(
        read_files(files_df), "file_id", "line_no", "loan_id", "tenure", "balance"
    ) == [
        (1, 4, "A", "10", "400"),
        (2, 2, "A", "10", "7"),
        (2, 3, "B", None, "8"),
        (2, 4, "customer_id", "installment_num", "loan_id"),
    ]


def test_malformed_quoting_does_not_affect_other_lines(spark):
    parsed_df = read_files(create_deliveries_df(spark, f'{HEADER}\n"{LINE}\n"\n{LINE}'))
    assert collect_sorted(parsed_df, "line_no") == [(2,), (3,), (4,)]
    assert collect_sorted(parsed_df)[-1] == (1, 4, *LINE.split(","))


def test_check_files_reports_status_and_duplicates(spark):
    ragged_csv = f"{HEADER},branch\n{LINE},north\n\n{LINE}\n"
    missing_columns_csv = (
        HEADER.replace("tenure", "term").replace(",balance", "") + f"\n{LINE}"
    )
    files_df = create_deliveries_df(
        spark,
        ragged_csv,
        missing_columns_csv,
        None,
        "\r\n",
        HEADER,
        ragged_csv,
        None,
        "",
    )
    assert collect_sorted(check_files(files_df)) == [
        (1, "ok", None, 2, 1, 1, 1),
        (2, "missing_columns", "tenure,balance", 1, None, None, 2),
        (3, "empty", None, 0, None, None, 3),
        (4, "empty", None, 0, None, None, 4),
        (5, "ok", None, 0, 0, 0, 5),
        (6, "ok", None, 2, 1, 1, 1),
        (7, "empty", None, 0, None, None, 3),
        (8, "empty", None, 0, None, None, 8),
    ]
