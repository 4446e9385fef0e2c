"""Column names and SQL types for the loan extract and the bronze, silver and gold layers."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Declared columns of the loan extract and their types in silver.
LOAN_COLUMNS: Columns = {
    "loan_id": "string",
    "customer_id": "string",
    "loan_start_date": "date",
    "tenure": "int",
    "installment_num": "int",
    "loan_amt": "float",
    "due_amt": "float",
    "paid_amt": "float",
    "overdue_amt": "float",
    "balance": "float",
    "snapshot_date": "date",
}

RAW_COLUMNS: Columns = dict.fromkeys(LOAN_COLUMNS, "string")

BRONZE_COLUMNS: Columns = {**RAW_COLUMNS, "snapshot_date": "date"}

SILVER_COLUMNS: Columns = {
    **LOAN_COLUMNS,
    "mob": "int",
    "installments_missed": "int",
    "first_missed_date": "date",
    "dpd": "int",
}

LABEL_COLUMNS: Columns = {
    "loan_id": "string",
    "customer_id": "string",
    "label": "int",
    "label_def": "string",
    "snapshot_date": "date",
}

# Metadata columns that the source's change feed adds to the loan columns.
CHANGE_COLUMNS: Columns = {
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "is_deleted": "boolean",
}

# Columns needed to derive a label from a change, besides the loan id and snapshot date.
LABEL_INPUTS = ("customer_id", "mob", "dpd")

# Lineage column for stored rows and labels that were derived from a change.
CHANGE_ID: Columns = {"change_id": "bigint"}

DELIVERY_COLUMNS: Columns = {
    "file_id": "bigint",
    "file_name": "string",
    "csv_text": "string",
}

# Business key of a loan snapshot row. The source does not enforce uniqueness.
LOAN_MONTH_KEY = ["loan_id", "snapshot_date"]


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for safe use in SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())
