"""Compare results as multisets of rows, with a small tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tapewise.schemas import INPUT_SCHEMAS

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-12

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def collect_rows(result: Rows) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(column.to_pylist() for column in table.columns))
        if isinstance(table, pa.Table)
        else table
    )


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the output of ``sql``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    with duckdb.connect() as connection:
        got = connection.from_arrow(actual)
        wanted = connection.from_arrow(expected)
        assert list(zip(got.columns, got.types)) == list(
            zip(wanted.columns, wanted.types)
        )
        got.create_view("got")
        wanted.create_view("wanted")
        extra_rows = pa.table(connection.sql("FROM got EXCEPT ALL FROM wanted"))
        missing_rows = pa.table(connection.sql("FROM wanted EXCEPT ALL FROM got"))
    assert_same_rows(extra_rows, missing_rows)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _is_close(
            got, wanted
        ), f"got {got}, expected {wanted} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"unmatched rows: {actual[len(expected) :][:3]}, {expected[len(actual) :][:3]}"


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact fields first, so that floating-point error rarely changes the row order."""
    exact_fields = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_fields, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return got == wanted
