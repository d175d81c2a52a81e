"""Range-join signals to accounts on ``buy < diff`` and ``funds > price``, avoiding a cross join.

The condition has no equi-join key, so one is derived by binning. Each signal maps to one cell of a grid over
diff and price, and each account is replicated to every cell where it could match. Bin boundaries lie at
the 1st, 2nd, 4th, 8th ... lowest threshold and highest funds. Each account is therefore replicated about four
times, and on either axis a signal joins at most about twice as many accounts as satisfy that predicate.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnan,
    lit,
    percentile_approx,
)

from tapewise.functions.bands import Bands, compute_quantile_boundaries
from tapewise.functions.numeric import finite_or_null
from tapewise.functions.times import micros_sql
from tapewise.operators.joins import (
    estimate_size_bytes,
    fits_broadcast,
    skew_aware_join_large,
)

# Account quantiles used as the grid's bin boundaries.
GRID_QUANTILES = [0.0] + [2.0**-power for power in range(16, 0, -1)]
GRID_ACCURACY = 2**17

MAX_PERIODS = 65_535
PERIOD_SAMPLE_ROWS = 8 * MAX_PERIODS

VALID_FROM_SQL = f"coalesce({micros_sql('valid_from')}, {np.iinfo(np.int64).min})"
VALID_TO_SQL = f"coalesce({micros_sql('valid_to')}, {np.iinfo(np.int64).max})"


@dataclass(frozen=True)
class RangeJoinKey:
    """A binned join key. An account matches signals whose ``value`` is in the half-open range [``start``, ``end``).

    All three are SQL expressions, and a missing bound means unbounded. ``start_excluded`` makes ``start`` exclusive.
    """

    key: str
    lines: Bands
    value: str
    start: str | None = None
    end: str | None = None
    start_excluded: bool = False

    def place(self, signals: DataFrame) -> DataFrame:
        return self.lines.with_band(
            signals, self.key, self.value, inclusive=not self.start_excluded
        )

    def enlist(self, accounts: DataFrame) -> DataFrame:
        """Explode each account into one row per band that its range overlaps."""
        with_bounds = accounts
        first_band = "0"
        last_band = str(len(self.lines))
        if self.start:
            with_bounds = self.lines.with_band(with_bounds, "_first", self.start)
            first_band = "_first"
        if self.end:
            with_bounds = self.lines.with_band(
                with_bounds, "_last", self.end, inclusive=False
            )
            last_band = "_last"
        return with_bounds.select(
            *accounts.columns,
            expr(f"explode(sequence({first_band}, {last_band})) AS {self.key}"),
        )


class AccountGrid:
    """A grid index of accounts for range joins against signals.

    If ``as_of`` names a timestamp column of the signals, the join is point-in-time: account rows are
    versions valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), where null means unbounded.
    """

    def __init__(self, accounts: DataFrame, as_of: str | None = None):
        accounts = accounts.filter(can_buy())
        row_count, size_bytes, min_buy, thresholds, negated_funds = accounts.agg(
            count("*"),
            estimate_size_bytes(accounts),
            F.min("buy"),
            _grid_quantiles(col("buy")),
            _grid_quantiles(-col("funds")),
        ).first()
        self._may_match = col("diff") > lit(min_buy)
        self._passes = (col("buy") < col("diff")) & (col("funds") > col("price"))
        self._axes = [
            RangeJoinKey(
                "_change",
                Bands.of(thresholds or []),
                "diff",
                start="buy",
                start_excluded=True,
            ),
            RangeJoinKey(
                "_price",
                Bands.of(-amount for amount in negated_funds or []),
                "price",
                end="funds",
            ),
        ]
        if as_of:
            self._passes &= _is_valid_at(as_of)
            self._axes.append(
                RangeJoinKey(
                    "_period",
                    _build_time_bands(accounts, row_count),
                    micros_sql(as_of),
                    VALID_FROM_SQL,
                    VALID_TO_SQL,
                )
            )

        self._keys = [axis.key for axis in self._axes]
        self._listed = accounts
        for axis in self._axes:
            self._listed = axis.enlist(self._listed)
        num_cells = math.prod(len(axis.lines) + 1 for axis in self._axes)
        self.is_broadcast = fits_broadcast(self._listed, at_most=size_bytes * num_cells)

    def matches(self, signals: DataFrame) -> DataFrame:
        """Return one row per signal and account that satisfy both predicates, regardless of side. Nulls never match."""
        binned_signals = self._placed(signals.filter(self._may_match))
        if self.is_broadcast:
            candidates = binned_signals.join(broadcast(self._listed), self._keys)
        else:
            candidates = skew_aware_join_large(binned_signals, self._listed, self._keys)
        return candidates.filter(self._passes).drop(*self._keys)

    def unmatched(self, signals: DataFrame) -> DataFrame:
        """Return the signals with no matching account."""
        if not self.is_broadcast:
            return signals.join(
                self.matches(signals).select("seq").distinct(), "seq", "left_anti"
            )
        key_conditions = [
            col(f"signal.{key}") == col(f"account.{key}") for key in self._keys
        ]
        binned_signals = self._placed(signals).alias("signal")
        binned_accounts = broadcast(self._listed.alias("account"))
        return binned_signals.join(
            binned_accounts, [*key_conditions, self._passes], "left_anti"
        ).drop(*self._keys)

    def _placed(self, signals: DataFrame) -> DataFrame:
        for axis in self._axes:
            signals = axis.place(signals)
        return signals


def can_buy() -> Column:
    """Check that the account has the ``buy`` and ``funds`` values required to match any signal."""
    return col("buy").isNotNull() & ~isnan("buy") & col("funds").isNotNull()


def _is_valid_at(timestamp_col: str) -> Column:
    start = col("valid_from")
    end = col("valid_to")
    return (start.isNull() | (start <= col(timestamp_col))) & (
        end.isNull() | (col(timestamp_col) < end)
    )


def _grid_quantiles(value: Column) -> Column:
    return percentile_approx(
        finite_or_null(value), expr(f"array{tuple(GRID_QUANTILES)}"), GRID_ACCURACY
    )


def _build_time_bands(versions: DataFrame, row_count: int) -> Bands:
    """Build time bands about as long as a typical validity interval, so each version is replicated about twice."""
    sample = versions.sample(
        fraction=min(1.0, PERIOD_SAMPLE_ROWS / max(row_count, 1)), seed=0
    )
    starts, ends = (
        bounds.to_numpy()
        for bounds in sample.selectExpr(VALID_FROM_SQL, VALID_TO_SQL).toArrow().columns
    )
    endpoints = np.unique([starts, ends])
    total_span = np.sum(
        np.searchsorted(endpoints, ends) - np.searchsorted(endpoints, starts)
    )
    return Bands.of(
        compute_quantile_boundaries(
            endpoints,
            min(MAX_PERIODS, len(endpoints) * len(starts) // max(total_span, 1)),
        )
    )
