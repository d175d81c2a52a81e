"""Tests that column arithmetic follows IEEE 754 semantics with ANSI mode on or off."""

from itertools import permutations, product
from math import inf, nan

import numpy as np

from tapewise.functions.numeric import (
    ieee_divide,
    median_of_five,
    classify_number,
    select_report_columns,
    round_down,
)
from tapewise.operators.signals import relative_change
from tapewise.schemas import NUMBER, struct
from tests import brute_force
from tests.compare import collect_rows
from tests.tables import create_df

NUMBERS = [0.0, -0.0, 0.5, 1.0, -2.5, 5e-324, 2.0**52 - 0.5, -1e300, inf, -inf, nan]
PAIRS = list(product(NUMBERS, repeat=2))


def evaluate_as_strings(spark, column, rows) -> list[str]:
    """Evaluate the column and return its values as strings, so 0.0 differs from -0.0 and NaN equals NaN."""
    schema = struct(**dict.fromkeys("abcde"[: len(rows[0])], NUMBER))
    return [
        repr(value)
        for (value,) in collect_rows(create_df(spark, schema, rows).select(column))
    ]


def test_division_follows_ieee_semantics(any_spark):
    assert evaluate_as_strings(any_spark, ieee_divide("a", "b"), PAIRS) == [
        repr(brute_force.divide(*pair)) for pair in PAIRS
    ]


def test_relative_change_is_zero_when_equal_to_price(any_spark):
    changes = [(brute_force.divide(price - mean, mean), price) for price, mean in PAIRS]
    expected = [repr(0.0 if change == price else change) for change, price in changes]
    assert evaluate_as_strings(any_spark, relative_change("a", "b"), PAIRS) == expected


def test_round_down_preserves_large_and_non_finite_values(any_spark):
    expected = [repr(float(np.floor(number)) + 0.0) for number in NUMBERS]
    assert (
        evaluate_as_strings(any_spark, round_down("a"), list(zip(NUMBERS))) == expected
    )


def test_median_of_five(spark):
    rows = [*permutations([1.0, 2.0, 3.0, 4.0, 5.0]), *product([1.0, 2.0], repeat=5)]
    assert evaluate_as_strings(spark, median_of_five(*"abcde"), rows) == [
        repr(sorted(row)[2]) for row in rows
    ]


def test_reports_nullify_and_classify_non_finite_values(spark):
    numbers_df = create_df(spark, struct(a=NUMBER), zip([1.5, inf, -inf, nan]))
    expected = [(1.5, "finite"), (None, "+inf"), (None, "-inf"), (None, "nan")]
    assert (
        collect_rows(select_report_columns(numbers_df, "a", classify_number("a")))
        == expected
    )
