"""Test the handling of dates and label definitions passed as job arguments."""

from datetime import date

import pytest

from duebook.days import month_starts, parse_day
from duebook.operators.spine import expand_ranges
from duebook.policy import BACKFILL_DATES, LabelDefinition
from duebook.sources import tables
from duebook.sources.local import iter_argument_chunks, create_local_df
from tests.support.checks import collect_sorted
from tests.support.rows import month

MALFORMED = [
    "",
    "2023-02-29",
    "2023-13-01",
    "0000-01-01",
    "2023-07",
    "23-07-01",
    "20230701",
    "2023/07/01",
    " 2023-07-01",
    "2023-07-01\n",
    "2023-07-01T00:00:00",
    "２０２３-07-01",
]

RANGES = [
    ("2023-01-15", "2023-03-01", [month(1), month(2), month(3)]),
    ("2023-12-31", "2024-1-1", [month(12), month(13)]),
    ("2023-05-20", "2023-05-10", [month(5)]),
    ("2023-06-01", "2023-05-31", []),
]


def test_parse_day_accepts_unpadded_month_and_day():
    assert parse_day("2024-2-9") == parse_day("2024-02-09") == date(2024, 2, 9)


@pytest.mark.parametrize("text", MALFORMED)
def test_parse_day_rejects_invalid_dates(text):
    with pytest.raises(ValueError, match="not a"):
        parse_day(text)


@pytest.mark.parametrize(("start", "end", "expected"), RANGES)
def test_range_start_is_truncated_to_month(start, end, expected):
    assert list(month_starts(parse_day(start), parse_day(end))) == expected


def test_default_backfill_covers_two_years():
    assert list(BACKFILL_DATES) == [month(month_num) for month_num in range(1, 25)]


def test_expand_ranges_matches_python_date_rules(spark):
    ranges = [*RANGES, *((text, "2024-01-01", []) for text in [*MALFORMED, None])]
    requests = [
        (request_id, start, end) for request_id, (start, end, _) in enumerate(ranges)
    ]
    columns = tables.DECLARED_COLUMNS[tables.BACKFILL_REQUESTS]
    assert collect_sorted(expand_ranges(create_local_df(spark, requests, columns))) == [
        (request_id, day, position)
        for request_id, (_, _, days) in enumerate(ranges)
        for position, day in enumerate(days, start=1)
    ]


def test_label_definition_round_trips_through_name():
    assert LabelDefinition(60, 3).name == "60dpd_3mob"
    assert LabelDefinition.parse("60dpd_3mob") == LabelDefinition(dpd=60, mob=3)
    with pytest.raises(ValueError, match="30dpd_6mob"):
        LabelDefinition.parse("60/3")


@pytest.mark.parametrize(("count", "chunks"), [(0, 1), (1_000, 1), (10_500, 11)])
def test_distinct_arguments_are_yielded_in_chunks(spark, count, chunks):
    actual_chunks = list(
        iter_argument_chunks(spark.range(2 * count).selectExpr("id DIV 2 AS argument"))
    )
    assert len(actual_chunks) == chunks
    assert [argument for chunk in actual_chunks for (argument,) in chunk] == list(
        range(count)
    )
