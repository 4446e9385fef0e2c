"""Test parsing raw strings into typed values. The malformed values are synthetic."""

import math
import re
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.functions import cells
from duebook.operators.bronze import select_snapshots
from duebook.sources.local import create_local_df
from tests.support.checks import collect_sorted
from tests.support.rows import loan_row, month, create_raw_df
from tests.support.session import with_settings

UNPARSEABLE = dict.fromkeys(
    [None, "", " ", "N/A", "NULL", "1,200.50", "$80", "1 2", "٣", "--1"]
)

EXPECTED = {
    "string": {None: None, "": None, " a ": " a ", "00123": "00123", "NULL": "NULL"},
    "int": {
        **UNPARSEABLE,
        **dict.fromkeys(["3", "3.0", "3.9", " 3\t", "+3", "003", "3.", "0.3e1"], 3),
        **dict.fromkeys(["NaN", "2147483648", "-2147483649", "1e99"]),
        "-3.9": -3,
        "2147483647": 2**31 - 1,
    },
    "float": {
        **UNPARSEABLE,
        **dict.fromkeys(["0.5", ".5", "5E-1", "\n+0.50 "], 0.5),
        "-80": -80.0,
        "333.33": float(np.float32(333.33)),
    },
    "date": {
        **UNPARSEABLE,
        **dict.fromkeys(
            [
                "2023-07-01",
                "2023-7-1",
                " 2023-07-01\t",
                "2023-07-01 23:59:59",
                "2023-7-1Tnoon",
            ],
            date(2023, 7, 1),
        ),
        **dict.fromkeys(
            ["2023/07/01", "01/07/2023", "2023-02-30", "2023-07-01x", "20230701"]
        ),
        **dict.fromkeys(
            ["0000-01-01", "+2023-07-01", "12023-07-01", "-2023-7-01", "2023-007-1"]
        ),
        "0001-01-01": date.min,
    },
}


def read(spark, texts, parser, *args):
    df = create_local_df(spark, zip(texts), {"odd `name`.": "string"})
    return df.select(parser("odd `name`.", *args)).toArrow()[0].to_pylist()


def day_by_hand(text):
    date_part = re.split("[ T]", text.strip())[0]
    if not re.fullmatch(r"\d{4}-\d\d?-\d\d?", date_part):
        return None
    try:
        return date(*map(int, date_part.split("-")))
    except ValueError:
        return None


def number_by_hand(text):
    try:
        return float(text)
    except ValueError:
        return None


def text_list_strategy(*fragments):
    text = st.lists(st.sampled_from(fragments), max_size=5).map("".join)
    return st.lists(text, min_size=200, max_size=300)


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("kind", EXPECTED)
def test_parses_known_values(spark, kind, ansi):
    session = with_settings(spark, {"spark.sql.ansi.enabled": ansi})
    values = read(session, EXPECTED[kind], cells.typed, kind)
    assert dict(zip(EXPECTED[kind], values, strict=True)) == EXPECTED[kind]


def test_nan_parsing_is_case_insensitive(spark):
    assert all(
        map(math.isnan, read(spark, ["NaN", "nan", " NAN "], cells.number, "float"))
    )


def test_only_plain_decimal_amounts_parse_as_cents(spark):
    texts = [
        "999.99",
        " 7 ",
        "0.5",
        "999999999999.99",
        "1.234",
        "-1",
        "1e2",
        "1.",
        "1" * 13,
    ]
    assert read(spark, texts, cells.cents) == [99999, 700, 50, 10**14 - 1, *[None] * 5]


def test_unsupported_type_raises():
    with pytest.raises(ValueError, match="decimal"):
        cells.typed("cell", "decimal")


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    text_list_strategy(
        "2023-07-", "2024-2-", "2023", "29", "1", "0", "-", " ", "\t", "T", "+", "x"
    )
)
def test_date_parsing_matches_reference_on_random_text(spark, texts):
    assert read(spark, texts, cells.day) == list(map(day_by_hand, texts))


@settings(max_examples=8, deadline=None, derandomize=True)
@given(text_list_strategy("0", "17", ".", "-", "+", "e", "E", " ", "\t", ","))
def test_number_parsing_matches_reference_on_random_text(spark, texts):
    assert read(spark, texts, cells.number, "double") == list(
        map(number_by_hand, texts)
    )


@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("0177-- T\t\0", min_size=5, max_size=5), min_size=200, max_size=300
    )
)
def test_snapshot_rows_do_not_depend_on_number_of_requested_dates(spark, suffixes):
    texts = [
        f"2023-{suffix}"
        for suffix in (*suffixes, "07   ", "7    ", "07-01", "7-1 x", "07-1\0")
    ]
    raw_df = create_raw_df(spark, [loan_row(text, text) for text in texts])
    expected = sorted((text,) for text in texts if day_by_hand(text) == month(7))
    for num_months in (1, 5, 24, 120):
        snapshots_df = select_snapshots(
            raw_df, [month(7 + offset) for offset in range(num_months)]
        )
        assert (
            collect_sorted(
                snapshots_df.filter("snapshot_date = '2023-07-01'"), "loan_id"
            )
            == expected
        )
