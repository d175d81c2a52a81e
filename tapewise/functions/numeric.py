"""Column expressions for IEEE double arithmetic that behave the same with ANSI mode on or off.

Spark treats NaN as greater than every number and equal to itself. The trading rules rely on that ordering.
"""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    isnan,
    least,
    lit,
    rint,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

# Every finite double of at least this magnitude is an integer.
DOUBLE_INTEGER_THRESHOLD = 2.0**52


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input yields null."""
    return F.abs(value) < math.inf


def is_integer(value: Column | str) -> Column:
    return is_finite(value) & (rint(value) == as_column(value))


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), as_column(value))


def classify_number(column: str) -> Column:
    """Return a ``<column>_class`` label that distinguishes the non-finite values reported as null."""
    value = col(column)
    return (
        when(isnan(value), "nan")
        .when(value == math.inf, "+inf")
        .when(value == -math.inf, "-inf")
        .otherwise("finite")
        .alias(f"{column}_class")
    )


def ieee_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide, returning infinity or NaN for a zero divisor where Spark would raise or return null."""
    return coalesce(
        try_divide(dividend, divisor), as_column(dividend) * F.pow(divisor, -1.0)
    )


def round_down(value: Column | str) -> Column:
    """Return the floor as a double, leaving very large and non-finite values unchanged."""
    return when(
        F.abs(value) < DOUBLE_INTEGER_THRESHOLD, floor(value).cast("double")
    ).otherwise(as_column(value))


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_in_order(terms: Iterable[Column]) -> Column:
    """Sum from left to right. A fixed order keeps batch and streaming results bitwise identical."""
    return reduce(add, terms)


def median_of_five(*values: Column | str) -> Column:
    """Return the median of five non-null values.

    This equals the median of the fifth value and the middle two of the first four.
    """
    a, b, c, d, e = values
    max_of_mins = greatest(least(a, b), least(c, d))
    min_of_maxes = least(greatest(a, b), greatest(c, d))
    return greatest(
        least(max_of_mins, min_of_maxes), least(greatest(max_of_mins, min_of_maxes), e)
    )


def sum_finite(value: Column | str, where: Column | None = None) -> Column:
    """Return an aggregate that sums the finite values, or yields 0 if there are none."""
    condition = is_finite(value) if where is None else is_finite(value) & where
    return or_zero(F.sum(when(condition, as_column(value))))


def select_report_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select report columns, replacing non-finite doubles with null."""
    selected = df.select(*columns) if columns else df
    replacements = {}
    for field in selected.schema:
        if isinstance(field.dataType, DoubleType):
            replacements[field.name] = finite_or_null(field.name)
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, DoubleType
        ):
            replacements[field.name] = transform(field.name, finite_or_null)
    return selected.withColumns(replacements)
