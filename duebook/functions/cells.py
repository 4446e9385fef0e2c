"""Parse raw string columns into typed values. Invalid values become null and never raise.

Spark's casts do the conversion, but they accept more than the extract allows, such as signed or
six-digit years, and are slow on invalid input. Values are therefore validated with a regex first.
The regex costs more than the cast, so values that pass a cheap format check (nearly all of them)
skip it. The trade-off is that a few malformed numbers take this fast path and follow Spark's cast
rules, so ``5d`` parses as 5.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.schema import quoted

_NUMBER_PATTERN = (
    r"\A\s*(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan))\s*\z"
)
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_DATE_PREFIX_PATTERN = rf"\A\s*{_DATE_PATTERN}(?:[ T]|\s*\z)"
_STRICT_DATE_PATTERN = rf"\A{_DATE_PATTERN}\z"
_PLAIN_AMOUNT_PATTERN = r"\A *\d{1,12}(?:\.\d\d?)? *\z"


def _cast_if_matches_sql(
    column_sql: str, pattern: str, kind: str, fast_path_sql: str = "false"
) -> str:
    can_cast = f"{fast_path_sql} OR {column_sql} RLIKE r'{pattern}'"
    return f"CASE WHEN {can_cast} THEN try_cast({column_sql} AS {kind}) END"


def _parse_number_sql(column_sql: str, kind: str) -> str:
    starts_with_digit = f"{column_sql} >= '0' AND {column_sql} < ':'"
    return _cast_if_matches_sql(column_sql, _NUMBER_PATTERN, kind, starts_with_digit)


def text(column: str) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.expr(f"CASE WHEN {quoted(column)} != '' THEN {quoted(column)} END")


def ascii_lower(value: Column) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(value, ascii_uppercase, ascii_lowercase)


def number(column: str, kind: str) -> Column:
    """Parse a decimal string or NaN to the nearest ``float`` or ``double``, ignoring padding."""
    return F.expr(_parse_number_sql(quoted(column), kind))


def truncate_to_int(column: str) -> Column:
    """Parse a number and truncate it to an int; null for NaN or 32-bit overflow."""
    return F.expr(f"try_cast({_parse_number_sql(quoted(column), 'double')} AS int)")


def cents(column: str) -> Column:
    """Parse an unsigned amount with up to two decimal places into exact integer cents."""
    return F.expr(
        f"bigint(100 * {_cast_if_matches_sql(quoted(column), _PLAIN_AMOUNT_PATTERN, 'decimal(14,2)')})"
    )


def day(column: str) -> Column:
    """Parse a yyyy-m-d date, ignoring surrounding whitespace and any trailing time."""
    column_sql = quoted(column)
    # With both dashes and the last digit in place, the cast accepts only what the regex would.
    fast_path_sql = (
        f"octet_length({column_sql}) = 10 AND instr({column_sql}, '-') = 5 AND {column_sql} >= '0001'"
        f" AND substr({column_sql}, 8, 1) = '-' AND instr('0123456789', substr({column_sql}, 10)) > 0"
    )
    return F.expr(
        _cast_if_matches_sql(column_sql, _DATE_PREFIX_PATTERN, "date", fast_path_sql)
    )


def parse_date_argument(column: str) -> Column:
    """Parse a strict yyyy-m-d date with no surrounding text, as required for job arguments."""
    return F.expr(_cast_if_matches_sql(quoted(column), _STRICT_DATE_PATTERN, "date"))


def typed(column: str, kind: str) -> Column:
    """Parse a string column as the given SQL type."""
    match kind:
        case "string":
            return text(column)
        case "date":
            return day(column)
        case "int":
            return truncate_to_int(column)
        case "float" | "double":
            return number(column, kind)
    raise ValueError(f"no rule for reading cells as {kind}")
