"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod

from tapewise.functions.numeric import as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


def time_literal(moment: datetime | None) -> Column:
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def micros_sql(column: str) -> str:
    """Return SQL that converts a timestamp column to microseconds since the Unix epoch."""
    return f"((`{column}` - TIMESTAMP_NTZ '{EPOCH}') div INTERVAL '0.000001' SECOND)"


def micros(column: str) -> Column:
    return expr(micros_sql(column))


def from_micros(column: Column | str) -> Column:
    return time_literal(EPOCH) + as_column(column) * interval(MICROSECOND)


def exceeds_duration(
    start: Column | str, end: Column | str, duration: timedelta
) -> Column:
    """Check whether ``end`` is more than ``duration`` after ``start``."""
    return as_column(end) - as_column(start) > interval(duration)


def truncate_to_period(column: str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    remainder_micros = pmod(micros(column), lit(period // MICROSECOND))
    return col(column) - remainder_micros * interval(MICROSECOND)


def day_of(column: Column | str) -> Column:
    return as_column(column).cast("date")
