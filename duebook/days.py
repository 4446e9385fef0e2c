"""Helpers for snapshot dates passed as job arguments."""

import re
from datetime import date

_DATE_PATTERN = re.compile(r"(\d{4})-(\d\d?)-(\d\d?)", re.ASCII)


def parse_day(text: str) -> date:
    """Parse a date argument, which must be a valid date in strict yyyy-m-d format."""
    match = _DATE_PATTERN.fullmatch(text)
    if not match:
        raise ValueError(f"{text!r} is not a date written yyyy-m-d")
    try:
        return date(*map(int, match.groups()))
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real day") from error


def month_starts(start: date, end: date) -> tuple[date, ...]:
    """Return the first day of each month from the start month to the end month, inclusive."""
    first_month, last_month = (day.year * 12 + day.month - 1 for day in (start, end))
    return tuple(
        date(month // 12, month % 12 + 1, 1)
        for month in range(first_month, last_month + 1)
    )
