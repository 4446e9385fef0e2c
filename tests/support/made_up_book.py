"""Generate a small synthetic loan book with far more data quality issues than a real one."""

import csv
import io
from datetime import datetime, timedelta
from random import Random

from duebook.schema import LOAN_COLUMNS
from duebook.sources import tables
from tests.support.rows import HEADER, change_row, loan_row, month

# Deliberately malformed or unusual values, keyed by the column's target type.
_DIRTY_VALUES = {
    "string": [
        None,
        "",
        " L1",
        "l2",
        "007",
        "7",
        'a,"b"',
        "#c\\",
        "two\nlines",
        "Ø分",
        "😀",
        "～",
    ],
    "int": [
        None,
        "",
        "6.0",
        "6.9",
        " 10 ",
        "-1",
        "1e1",
        "n/a",
        "NaN",
        "99999999999",
        "400",
    ],
    "float": [
        None,
        "",
        "N/A",
        "nan",
        "1,200.50",
        "-0.0",
        "-80",
        " 5 ",
        "4.5E-13",
        "1e30",
        ".5",
    ],
    "date": [
        None,
        "",
        "2023-7-1",
        " 2024-03-01 ",
        "2024-12-01T08:30",
        "2023-02-30",
        "2023-03-31",
    ],
}

_HOT_LOAN = "L0"
_HOT_BORROWER = "C0"
_HOT_DATE = "2023-07-01"


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate every input table, with a third of rows and changes skewed to one loan and date."""
    rng = Random(seed)
    clean_rows = [
        row
        for loan_num in range(1, 150)
        for row in _generate_loan_rows(rng, f"L{loan_num}")
    ]
    clean_rows += [_generate_hot_key_row(rng) for _ in range(len(clean_rows) // 2)]
    rows_with_duplicates = clean_rows + rng.sample(clean_rows, 300)
    restated_rows = [
        row for row in rows_with_duplicates if row["snapshot_date"] != "2023-10-01"
    ]
    return {
        tables.LOAN_DAILY: [_corrupt_row(rng, row) for row in rows_with_duplicates],
        tables.LOAN_RESTATED: [
            _corrupt_row(rng, row) | _generate_extra_columns(rng)
            for row in restated_rows
        ],
        tables.LOAN_CHANGES: _generate_changes(rng, clean_rows),
        tables.CSV_FILES: _generate_deliveries(rng, clean_rows),
        tables.LABEL_DEFINITIONS: _make_numbered_rows(
            tables.LABEL_DEFINITIONS,
            (30, 6),
            (30, 6),
            (0, 3),
            (90, 10),
            (60, 99),
            (45, None),
        ),
        tables.SNAPSHOT_REQUESTS: _make_numbered_rows(
            tables.SNAPSHOT_REQUESTS,
            *zip([*_DIRTY_VALUES["date"], "2023-07-01", "1999-01-01"]),
        ),
        tables.BACKFILL_REQUESTS: _make_numbered_rows(
            tables.BACKFILL_REQUESTS,
            ("2023-1-31", "2024-02-29"),
            ("2024-05-20", "2024-05-10"),
            ("2024-06-01", "2024-05-31"),
            ("2024-01-01\n", "2024-03-01"),
            (None, "2024-01-01"),
        ),
    }


def _make_numbered_rows(table: str, *rows: tuple) -> list[dict]:
    columns = tables.DECLARED_COLUMNS[table]
    return [
        dict(zip(columns, (n, *row), strict=True))
        for n, row in enumerate(rows, start=1)
    ]


def _generate_loan_rows(rng: Random, loan_id: str) -> list[dict]:
    start_month = rng.randint(-6, 22)
    tenure = rng.choice([6, 10, 10, 12])
    installment = rng.choice([100, 333.33, 2500.1])
    customer_id = f"C{rng.randint(1, 90)}"
    rows, num_overdue = [], 0
    for mob in range(tenure + rng.choice([-4, 1, 1, 3])):
        is_due = 0 < mob <= tenure
        num_paid = rng.choice([0, is_due, is_due, num_overdue + is_due])
        num_overdue += is_due - num_paid
        if rng.random() < 0.03:
            customer_id = f"C{rng.randint(0, 90)}"
        values = {
            "customer_id": customer_id,
            "loan_start_date": month(start_month).replace(day=len(loan_id) ** 2),
            "tenure": tenure,
            "installment_num": mob,
            "loan_amt": f"{tenure * installment:.2f}",
            "due_amt": f"{is_due * installment:.2f}",
            "paid_amt": f"{num_paid * installment:.2f}",
            "overdue_amt": f"{num_overdue * installment:.2f}",
            "balance": f"{(max(tenure - mob, 0) + num_overdue) * installment:.2f}",
        }
        if rng.random() < 0.97:
            rows.append(loan_row(loan_id, month(start_month + mob), **values))
    return rows


def _generate_hot_key_row(rng: Random) -> dict:
    overdue = rng.choice([0, rng.randint(1, 500)])
    return loan_row(
        _HOT_LOAN, _HOT_DATE, customer_id=_HOT_BORROWER, overdue_amt=overdue
    )


def _corrupt_row(rng: Random, row: dict) -> dict:
    return {
        name: rng.choice(_DIRTY_VALUES[dtype]) if rng.random() < 0.03 else row[name]
        for name, dtype in LOAN_COLUMNS.items()
    }


def _generate_extra_columns(rng: Random) -> dict:
    dtypes = {
        "branch_code": "string",
        "late_fee_amt": "float",
        "collector_note": "string",
    }
    return {name: rng.choice(_DIRTY_VALUES[dtype]) for name, dtype in dtypes.items()}


def _generate_changes(rng: Random, rows: list[dict]) -> list[dict]:
    """Generate out-of-order change records with many tied timestamps and some duplicates."""
    changes = []
    for change_id in range(600):
        changed_at = datetime(2024, 7, 1) + timedelta(hours=250 * rng.randint(-20, 20))
        row = _corrupt_row(
            rng, {**rng.choice(rows), "overdue_amt": rng.choice(["0", "700"])}
        )
        changes.append(
            change_row(change_id, changed_at.isoformat(), row, rng.random() < 0.2)
        )
    return changes + rng.sample(changes, 60)


def _generate_deliveries(rng: Random, rows: list[dict]) -> list[dict]:
    csv_texts = [
        None,
        "",
        "\r\n\n",
        HEADER,
        HEADER.replace(",", ";"),
        "loan_id,balance\nL1,5",
    ]
    for _ in range(30):
        columns = rng.sample([*LOAN_COLUMNS, "branch"], 12)
        buffer = io.StringIO()
        buffer.write(rng.choice(["", "\N{BYTE ORDER MARK}", "\n"]))
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerow(map(rng.choice([str.upper, str.lower]), columns))
        for row in rng.sample(rows, 15):
            dirty_row = _corrupt_row(rng, row)
            fields = [
                (dirty_row.get(name) or "").replace("\n", " ")
                for name in [*columns, "surplus"]
            ]
            writer.writerow(fields[: rng.choice([0, 7, 12, 12, 12, 12, 13])])
        csv_texts.append(buffer.getvalue())
    texts_with_duplicates = csv_texts + rng.choices(csv_texts, k=20)
    return _make_numbered_rows(
        tables.CSV_FILES, *((rng.choice("ab"), text) for text in texts_with_duplicates)
    )
