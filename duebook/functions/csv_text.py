"""Parse CSV text stored in a column, for files whose schema is known only from their header."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# One field and its trailing comma. Possessive quantifiers avoid JVM stack overflows on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_lines(text: Column) -> Column:
    """Split file contents on LF or CRLF, stripping any leading byte-order mark."""
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    # A single-character split is much faster than a regex split, and searching for CR first is
    # much cheaper than always replacing it.
    normalized = F.when(
        text.contains("\r"), F.replace(body, F.lit("\r\n"), F.lit("\n"))
    )
    return F.split(normalized.otherwise(body), "\n")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields. Quoted fields may contain commas and doubled quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), F.lit(1)
    )
    unquoted_fields = F.transform(raw_fields, _unquote)
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )
