"""Skew-aware window functions that spread each hot key across multiple tasks.

A standard window sorts all rows of a key in one task. ``KeyedOrder`` makes each split of a hot key
its own window partition and adds the context it needs from the other splits: a few overlapping
rows, or one row of running aggregates. Without hot keys, the plan is a single standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tapewise.functions.numeric import as_column
from tapewise.operators.hot_keys import IS_OVERLAP, SPLIT_ID, HotKeys
from tapewise.sources.scratch import materialize

RUNNING_FUNCTIONS = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "last": lambda column: last(column, ignorenulls=True),
}


@dataclass(frozen=True, eq=False)
class KeyedOrder:
    """Partition keys and sort columns for a window, with a plan for splitting hot keys.

    Skew is measured on one DataFrame, and the result can be reused for DataFrames derived from it, such
    as signals computed from ticks. If any key is hot, derived DataFrames are materialized first because
    they are read more than once.

    Sort columns must not contain nulls. Rows that tie on the first sort column stay in the same split,
    so pre-aggregate large groups of ties.
    """

    keys: tuple[str, ...]
    columns: tuple[str, ...]
    hot: HotKeys = HotKeys()
    measured: DataFrame | None = None
    descending: bool = False

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        column: str,
        sample_from: DataFrame | None = None,
    ) -> "KeyedOrder":
        """Detect hot keys and order by a numeric or timestamp ``column`` within ``keys``, or globally without keys.

        Pass ``sample_from`` to sample a DataFrame that is cheaper to read than ``df``. ``with_neighbours``
        requires each of its combinations of ``keys`` and ``column`` to also exist in ``df``.
        """
        hot_keys = HotKeys.measure(
            df if sample_from is None else sample_from, keys, column
        )
        return cls(tuple(keys), (column,), hot_keys, df)

    def along(
        self, df: DataFrame, column: str, sample_from: DataFrame | None = None
    ) -> "KeyedOrder":
        """Order the same keys by another column. Skew is measured again only if there were hot keys."""
        return (
            self.measure(df, self.keys, column, sample_from)
            if self.hot
            else KeyedOrder(self.keys, (column,))
        )

    def within(self, *keys: str) -> "KeyedOrder":
        """Add partition keys, keeping the sort order and the existing hot key splits."""
        return replace(self, keys=self.keys + keys)

    def then_by(self, *columns: str) -> "KeyedOrder":
        return replace(self, columns=self.columns + columns)

    def reversed(self) -> "KeyedOrder":
        return replace(self, descending=not self.descending)

    def with_neighbours(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        behind: int = 0,
        ahead: int = 0,
    ) -> DataFrame:
        """Add window columns that read at most ``behind`` preceding rows and ``ahead`` following rows."""
        if not self.hot:
            return df.withColumns(dict(build_columns(self._window())))
        df = self._stored(df)
        hot_keys = (
            self.hot
            if df is self.measured
            else HotKeys.measure(df, self.keys, self.columns[0])
        )
        padded = hot_keys.with_overlap(
            df, *((ahead, behind) if self.descending else (behind, ahead))
        )
        return _drop_overlap_rows(
            padded.withColumns(dict(build_columns(self._window(SPLIT_ID))))
        )

    def with_running(
        self,
        df: DataFrame,
        *,
        inclusive: bool = True,
        **aggregates: tuple[str, Column | str]
    ) -> DataFrame:
        """Add running aggregates, each specified as ``name=(function, value)``.

        Supported functions are ``sum``, ``min``, ``max`` and ``last``; all ignore nulls. The frame covers
        all preceding rows, plus the current row if ``inclusive``.
        """
        functions = {name: function for name, (function, _) in aggregates.items()}
        inputs = {name: as_column(value) for name, (_, value) in aggregates.items()}
        if not self.hot:
            return df.withColumns(inputs).withColumns(
                _running_aggregates(functions, self._window(), inclusive)
            )
        split_df = self.hot.with_piece(self._stored(df)).withColumns(
            {**inputs, IS_OVERLAP: lit(False)}
        )
        padded = split_df.unionByName(
            self._totals_of_earlier_pieces(split_df, functions),
            allowMissingColumns=True,
        )
        return _drop_overlap_rows(
            padded.withColumns(
                _running_aggregates(functions, self._window(SPLIT_ID), inclusive)
            )
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        return df if df is self.measured else materialize(df)

    def _totals_of_earlier_pieces(
        self, split_df: DataFrame, functions: Mapping[str, str]
    ) -> DataFrame:
        """Return one row per split aggregating all preceding splits. Its sort columns are null, so it sorts first."""
        agg_exprs = (
            self._total(column, function) for column, function in functions.items()
        )
        split_totals = (
            split_df.filter(self.hot.is_hot())
            .groupBy(*self.keys, SPLIT_ID)
            .agg(*agg_exprs)
        )
        split_window = replace(self, columns=(SPLIT_ID,))._window()
        return split_totals.withColumns(
            {
                **_running_aggregates(functions, split_window, inclusive=False),
                IS_OVERLAP: lit(True),
            }
        )

    def _total(self, column: str, function: str) -> Column:
        if function != "last":
            return RUNNING_FUNCTIONS[function](column).alias(column)
        sort_key = (
            struct(*self.columns) if len(self.columns) > 1 else col(self.columns[0])
        )
        last_by = min_by if self.descending else max_by
        return last_by(column, when(col(column).isNotNull(), sort_key)).alias(column)

    def _window(self, *extra_keys: str) -> WindowSpec:
        direction = desc_nulls_first if self.descending else asc_nulls_first
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *map(direction, self.columns)
        )


def union_with_flag(left: DataFrame, right: DataFrame, flag_column: str) -> DataFrame:
    """Union two DataFrames, flagging the rows from ``right``. As a tiebreaker, ``flag_column`` sorts those last."""
    flagged = right.withColumn(flag_column, lit(True))
    return left.withColumn(flag_column, lit(False)).unionByName(
        flagged, allowMissingColumns=True
    )


def _running_aggregates(
    functions: Mapping[str, str], window: WindowSpec, inclusive: bool
) -> dict[str, Column]:
    frame = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    return {
        name: RUNNING_FUNCTIONS[function](name).over(frame)
        for name, function in functions.items()
    }


def _drop_overlap_rows(padded: DataFrame) -> DataFrame:
    return padded.filter(~col(IS_OVERLAP)).drop(SPLIT_ID, IS_OVERLAP)
