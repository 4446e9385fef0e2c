"""Builders for small test inputs. All IDs, amounts and text are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from duebook.operators.silver import to_silver_with_nulls, to_silver
from duebook.schema import LOAN_COLUMNS, RAW_COLUMNS, Columns
from duebook.sources import tables
from duebook.sources.local import create_local_df

HEADER = ",".join(LOAN_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def month(month_num: int) -> date:
    """Return the first day of the given month, where 1 is January 2023."""
    years, month_index = divmod(month_num - 1, 12)
    return date(2023 + years, month_index + 1, 1)


def loan_row(
    loan_id: str | None = "A", on: object = "2023-07-01", **cells: object
) -> dict:
    """Build a raw loan row. Defaults to month six with 100 due and nothing overdue."""
    row = {
        "loan_id": loan_id,
        "customer_id": "C1",
        "loan_start_date": "2023-01-01",
        "tenure": 10,
        "installment_num": 6,
        "loan_amt": 1000,
        "due_amt": 100,
        "paid_amt": 100,
        "overdue_amt": 0,
        "balance": 400,
        "snapshot_date": on,
        **cells,
    }
    return {name: None if value is None else str(value) for name, value in row.items()}


def loan_history_rows(
    loan_id: str, arrears: Sequence[float | None], **cells: object
) -> list[dict]:
    """Build a loan's monthly rows from MOB 1 (February 2023). A None entry skips that month."""
    return [
        loan_row(
            loan_id, month(mob + 1), installment_num=mob, overdue_amt=overdue, **cells
        )
        for mob, overdue in enumerate(arrears, start=1)
        if overdue is not None
    ]


def change_row(
    change_id: int, timestamp: str, row: dict, is_deleted: bool = False
) -> dict:
    """Build a change feed record."""
    changed_at = datetime.fromisoformat(timestamp)
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "is_deleted": is_deleted,
        **row,
    }


def csv_file_row(file_id: int, rows: Iterable[dict], name: str = "branch.csv") -> dict:
    """Build a CSV file delivery record. Values must not need quoting."""
    lines = [
        HEADER,
        *(",".join(row[column] or "" for column in LOAN_COLUMNS) for row in rows),
    ]
    return {"file_id": file_id, "file_name": name, "csv_text": "\n".join(lines)}


def table(spark: SparkSession, rows: Iterable[Mapping], columns: Columns) -> DataFrame:
    """Create a DataFrame from the given columns of the rows."""
    return create_local_df(
        spark, ([row.get(name) for name in columns] for row in rows), columns
    )


def create_raw_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Create a raw extract DataFrame, including any extra columns in the rows."""
    return table(
        spark, rows, {**RAW_COLUMNS, **{name: "string" for row in rows for name in row}}
    )


def create_silver_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Create a silver DataFrame from raw rows."""
    return to_silver(create_raw_df(spark, rows))


def create_silver_df_with_nulls(
    spark: SparkSession, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a silver DataFrame from raw rows, leaving unknown numeric values null."""
    return to_silver_with_nulls(create_raw_df(spark, rows))


def create_changes_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Create a change feed DataFrame, including any extra columns in the rows."""
    declared_columns = tables.DECLARED_COLUMNS[tables.LOAN_CHANGES]
    extra_columns = {
        name: "string" for row in rows for name in row if name not in declared_columns
    }
    return table(spark, rows, {**declared_columns, **extra_columns})


def write_table(path: Path | str, name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a single Parquet file using the input table's declared schema."""
    columns = tables.DECLARED_COLUMNS[name]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all input tables to a data directory. Omitted tables are written empty."""
    for name in tables.DECLARED_COLUMNS:
        write_table(
            tables.table_path(str(data_dir), name), name, rows_by_table.get(name, [])
        )
    return str(data_dir)
