"""Tests for parsing feed lines. The malformed lines are synthetic."""

from datetime import datetime
from math import inf, nan

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapewise.operators.parsing import (
    MalformedLineError,
    parse_lines,
    parse_and_materialize,
    parse_ticks,
)
from tests.compare import assert_same_rows, collect_rows
from tests.tables import create_lines_df

TIME = "2024-05-06 07:08:09"

VALID_PRICES = {
    "12": 12.0,
    "12.": 12.0,
    ".5": 0.5,
    "+1.25E3": 1250.0,
    "-1e-2": -0.01,
    "1e999": inf,
    "\x00\t 7\x1f": 7.0,
    " NaN ": nan,
    "+Infinity": inf,
    "-Infinity\n": -inf,
}
INVALID_PRICES = [
    "",
    ".",
    "1e",
    "1.5d",
    "0x1p3",
    "nan",
    "-NaN",
    "inf",
    "infinity",
    "1 2",
    '"1"',
    "1\u00a0",
    "\u0661",
]

VALID_TIMES = {
    "2024-5-6 7:8:9": datetime(2024, 5, 6, 7, 8, 9),
    "\x01 2024-02-29 23:59:59.999999999\r": datetime(2024, 2, 29, 23, 59, 59, 999999),
    "2024-03-10 02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500000),
    "0001-01-01 00:00:00": datetime.min,
    "9999-12-31 23:59:59.999999": datetime.max,
}
INVALID_TIMES = [
    *(
        "",
        "2024-05-06",
        "2024-05-06 07:08",
        "2024-05-06T07:08:09",
        "2024-05-06  07:08:09",
        "24-05-06 07:08:09",
    ),
    *(
        "2023-02-29 00:00:00",
        "2024-13-01 00:00:00",
        "2024-05-06 24:00:00",
        "2024-05-06 07:08:60",
    ),
    *(f"{TIME}{suffix}" for suffix in ("Z", "+01:00", ".", ".0123456789", "\x7f")),
]


def parse_and_collect(spark, lines, *columns) -> list[tuple]:
    return collect_rows(
        parse_lines(create_lines_df(spark, lines)).select("seq", *columns)
    )


def test_parses_valid_prices(any_spark):
    assert_same_rows(
        parse_and_collect(
            any_spark, (f"A,{price},{TIME}" for price in VALID_PRICES), "price"
        ),
        enumerate(VALID_PRICES.values()),
    )


def test_parses_valid_timestamps(any_spark):
    assert_same_rows(
        parse_and_collect(any_spark, (f"A,1,{time}" for time in VALID_TIMES), "ts"),
        enumerate(VALID_TIMES.values()),
    )


def test_preserves_raw_symbol_and_ignores_extra_fields(spark):
    lines = [f",1,{TIME}", f' "a" ,1,{TIME},', f"A,1,{TIME},x,y\nz"]
    assert parse_and_collect(spark, lines, "symbol", "reason") == [
        (0, "", None),
        (1, ' "a" ', None),
        (2, "A", None),
    ]


def test_reports_first_applicable_rejection_reason(any_spark):
    expected_reasons = {
        None: "no_value",
        **dict.fromkeys(["", "A", "A,x", f"A;1;{TIME}"], "too_few_fields"),
        **dict.fromkeys(
            [
                ",,",
                f'"A,B",1,{TIME}',
                *(f"A,{price},{TIME}" for price in INVALID_PRICES),
            ],
            "bad_price",
        ),
        **dict.fromkeys([f"A,1,{time}" for time in INVALID_TIMES], "bad_time"),
    }
    assert {
        line: reason
        for _, line, reason in parse_and_collect(
            any_spark, expected_reasons, "value", "reason"
        )
    } == expected_reasons


def test_fail_fast_reports_first_malformed_line(spark):
    with pytest.raises(MalformedLineError, match="line 1 is malformed: bad_time"):
        parse_and_materialize(
            create_lines_df(spark, [f"A,1,{TIME}", "A,1,", None]), fail_fast=True
        )


@given(
    st.lists(
        st.tuples(
            st.text(st.characters(codec="utf-8", exclude_characters=",")),
            st.floats(),
            st.datetimes(),
        )
    )
)
def test_ticks_round_trip_through_text(spark, ticks):
    def format_line(symbol: str, price: float, ts: datetime) -> str:
        return f"{symbol},{repr(price).replace('inf', 'Infinity').replace('nan', 'NaN')},{ts}"

    lines = [format_line(*tick) for tick in ticks]
    parsed_ticks = collect_rows(
        parse_ticks(create_lines_df(spark, lines)).select("symbol", "price", "ts")
    )
    assert [format_line(*tick) for tick in parsed_ticks] == lines
